"""Tests for the command-line interface. All records are synthetic."""

from __future__ import annotations

import json

import pytest

from starloom import cli
from tests.odd_rows import LABEL_TEXT, LOGS, SONG_FILES
from tests.support import to_multiset, write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_warehouse_commands_end_to_end(spark, run, tmp_path):
    logs = write_files(
        tmp_path / "logs", {key: "\n".join(lines) for key, lines in LOGS.items()}
    )
    songs = write_files(tmp_path / "songs", {key: body for key, _, body in SONG_FILES})
    warehouse_dir = tmp_path / "warehouse"
    schedule_args = [
        "--log-prefix",
        "log_data/{year}/{month}/",
        "--run-time",
        "2025-01-31",
    ]
    assert "|songplays|6|" in run(
        "build", warehouse_dir, logs.root, songs.root, *schedule_args
    )
    assert "|staging_songs|bad_value|duration|1|" in run("rejects", warehouse_dir)

    run(
        "load",
        warehouse_dir,
        "songplays",
        "SELECT DISTINCT * FROM songplays",
        "--mode",
        "replace",
    )
    play_json = json.dumps({"page": "NextSong", "userId": 9, "sessionId": 9, "ts": 0})
    run(
        "catch-up",
        warehouse_dir,
        write_files(tmp_path / "inbox", {"new.json": play_json}).root,
    )
    run(
        "sql",
        warehouse_dir,
        "SELECT userid FROM songplays",
        "--output",
        tmp_path / "out",
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1,), (2,), (9,)]
    )

    run("check", warehouse_dir, "songplays", "users")
    run("truncate", warehouse_dir, "users")
    with pytest.raises(SystemExit, match="table users is empty"):
        run("check", warehouse_dir, "songplays", "users")


def test_creates_and_stages_custom_table(run, tmp_path):
    fields = [
        {"name": "n", "type": "LONG", "required": True},
        {"name": "w", "type": "string"},
    ]
    spec_files = {"t.json": json.dumps({"name": "t", "fields": fields})}
    write_files(
        tmp_path,
        {**spec_files, "2025/a.txt": "x\ny\n1|one\n", "b/b.json": '{\n"n": 2}'},
    )
    stage_args = [
        "stage",
        tmp_path / "w",
        "t",
        tmp_path,
        "--run-time",
        "2025-01-01",
        "--prefix",
    ]
    run("create", tmp_path / "w", tmp_path / "t.json")
    run(
        *stage_args,
        "{year}/",
        "--format",
        "delimited",
        "--delimiter",
        "|",
        "--header-lines",
        2,
    )
    assert "|1|one|" in run("sql", tmp_path / "w", "SELECT * FROM t")
    run(*stage_args, "b/", "--format", "json-files")
    assert "|2|NULL|" in run("sql", tmp_path / "w", "SELECT * FROM t")


def test_malformed_labels_fail_only_in_strict_mode(run, tmp_path):
    files = write_files(tmp_path / "in", {"edition.sas": LABEL_TEXT})
    assert "|i94model|2|Ship|" in run("labels", tmp_path / "w", files.root)
    with pytest.raises(Exception, match="unclosed"):
        run("labels", tmp_path / "w", files.root, "--strict")


def test_profiles_csv_and_reports_revenue(run, tmp_path):
    write_files(
        tmp_path, {"p.csv": "a;b;c;d;amount;at\n1;1;1;;4.99;2024-03-01 01:00:00+02\n"}
    )
    assert "|amount|double|0|1|" in run(
        "profile", tmp_path / "p.csv", "--delimiter", ";"
    )
    assert "|2024|2|1|4.99|" in run("revenue", tmp_path)


def test_lists_and_runs_queries(run, odd_dir):
    assert "star_build" in run("queries")
    assert "|song_catalog|16|" in run("query", "row_count", odd_dir)
