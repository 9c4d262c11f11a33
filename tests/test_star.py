"""Tests for the star schema job and table maintenance. All records are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom import Warehouse
from starloom.operators.quality import EmptyTableError, require_non_empty
from starloom.plans import fact_upkeep, recovery, star, star_run
from starloom.plans.star_tables import EVENT_FEED, SONGPLAYS
from starloom.session import settings
from starloom.sources.files import FileSet
from starloom.sources.json_records import write_path_file
from tests.odd_rows import ECHO_TRACK, EVENTS, SONGS, make_event, create_df, song
from tests.support import to_multiset, write_files


def _make_play_line(user_id: int, **overrides) -> str:
    track = {"song": "Tide", "artist": "Mara", "length": 200.5, "page": "NextSong"}
    return (
        json.dumps(
            {
                **track,
                "userId": user_id,
                "sessionId": user_id,
                "ts": 10**12,
                **overrides,
            }
        )
        + "\n"
    )


@pytest.fixture
def sources(tmp_path):
    logs = {
        "2025/01/a.json": _make_play_line(1) + _make_play_line(2),
        "2025/02/a.json": _make_play_line(3) + "cut {",
    }
    songs = {"A/1.json": json.dumps(song(), default=float, indent=2)}
    return write_files(tmp_path / "logs", logs), write_files(tmp_path / "songs", songs)


def _get_table_sizes(warehouse) -> dict[str, int]:
    return dict(star_run.count_table_rows(warehouse).collect())


def test_songplay_rows_match_expected_values(spark):
    event_time = "2023-11-14 22:13:20.796"
    events = [
        make_event(event_time),
        make_event(event_time, userid=2, length=Decimal("200.49")),
        make_event(event_time, userid=3, **ECHO_TRACK),
        make_event(event_time, userid=4, song="tide"),
        make_event(event_time, userid=5, page="Home"),
    ]
    fact_df = star.songplay_rows(
        create_df(spark, "listen_events", events),
        create_df(spark, "song_catalog", SONGS[:5]),
    )
    assert to_multiset(fact_df.select("userid", "songid")) == to_multiset(
        [(1, "S1"), (2, None), (3, "S2"), (3, "S2"), (3, "S3"), (4, None)]
    )
    assert to_multiset(fact_df.select("playid")) == {
        ("2c6a098f41ff7f5341a81915297be96b",): 6
    }


def test_resumed_run_skips_completed_loads(warehouse, sources):
    star_run.run_star(warehouse, *sources, run_id="night", stop_after="fact")
    assert (
        _get_table_sizes(warehouse).items()
        >= {"songplays": 3, "users": 0, "time": 0}.items()
    )
    # Staging is complete, so the resumed run must not access the source files.
    missing_sources = [replace(files, root=files.root + "-gone") for files in sources]
    star_run.run_star(warehouse, *missing_sources, run_id="night")
    assert (
        _get_table_sizes(warehouse).items()
        >= {"songplays": 3, "users": 3, "time": 3}.items()
    )
    assert [len(warehouse.table(name).loads()) for name in warehouse.table_names()] == [
        1
    ] * 7


@pytest.mark.parametrize("rebuild_time", [True, False])
def test_scheduled_runs_append_to_fact_table_idempotently(
    warehouse, sources, rebuild_time
):
    logs = replace(sources[0], prefix="{year}/{month}/")
    songs = sources[1]
    for month in (1, 2, 2):
        run_time = dt.date(2025, month, 1)
        star_run.run_star(
            warehouse, logs, songs, run_time=run_time, rebuild_time=rebuild_time
        )
    assert (
        _get_table_sizes(warehouse).items()
        >= {"songplays": 3, "users": 1, "time": 3}.items()
    )
    with pytest.raises(FileNotFoundError, match="2025/03/"):
        star_run.run_star(warehouse, logs, songs, run_time=dt.date(2025, 3, 1))
    assert warehouse.table("users").read().count() == 1
    write_files(Path(logs.root), {"2025/03/a.json": _make_play_line(4, page="Home")})
    with pytest.raises(EmptyTableError, match="users"):
        star_run.run_star(warehouse, logs, songs, run_time=dt.date(2025, 3, 1))


def test_quarantine_replay_is_idempotent_after_failure(warehouse, sources, monkeypatch):
    write_files(
        Path(sources[0].root),
        {"late.json": _make_play_line(8, status="ok") + _make_play_line("n/a")},
    )
    star_run.run_star(warehouse, *sources, stop_after="fact")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(star, "songplay_rows", None)
        recovery.replay_quarantine(warehouse)
    for _ in range(2):
        replay_table = recovery.replay_quarantine(warehouse)
    assert to_multiset(
        replay_table.read().select(*recovery.REPLAY_REPORT_TYPES)
    ) == to_multiset(
        [
            ("2025/02/a.json", 2, "malformed", None, 0),
            ("late.json", 1, "loaded", "status", 1),
            ("late.json", 2, "incomplete", "sessionid,userid", 0),
        ]
    )
    assert to_multiset(warehouse.sql("SELECT userid FROM songplays")) == to_multiset(
        zip([1, 2, 3, 8])
    )


def test_run_resumed_after_later_run_uses_its_own_staged_rows(warehouse, sources):
    logs = replace(sources[0], prefix="{year}/{month}/")
    songs = sources[1]
    january = dt.date(2025, 1, 1)
    february = dt.date(2025, 2, 1)
    star_run.run_star(warehouse, logs, songs, run_time=january, stop_after="staging")
    star_run.run_star(warehouse, logs, songs, run_time=february, stop_after="fact")
    star_run.run_star(warehouse, logs, songs, run_time=january, stop_after="fact")
    assert to_multiset(warehouse.sql("SELECT userid FROM songplays")) == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_run_supports_filesystem_uri_with_scheme_and_host(spark, sources, tmp_path):
    with settings(spark, {"fs.viewfs.mounttable.lake.link./data": tmp_path.as_uri()}):
        warehouse = Warehouse(spark, "viewfs://lake/data/warehouse")
        logs, songs = (
            FileSet(f"viewfs://lake/data/{name}") for name in ("logs", "songs")
        )
        star_run.run_star(warehouse, replace(logs, prefix="2025/0"), songs)
        assert _get_table_sizes(warehouse)["songplays"] == 3
        assert (
            warehouse.table("staging_events").quarantine().first().file_key
            == "2025/02/a.json"
        )


def test_strict_run_fails_on_malformed_record(warehouse, sources):
    with pytest.raises(Exception, match="malformed"):
        star_run.run_star(warehouse, *sources, strict=True)
    assert (
        _get_table_sizes(warehouse).items()
        >= {"staging_events": 0, "songplays": 0}.items()
    )


def test_path_file_overrides_log_column_mapping(warehouse, sources):
    path_file = write_path_file(
        warehouse.folder, "paths.json", [*EVENT_FEED.paths[:-1], "$.ts"]
    )
    star_run.run_star(warehouse, *sources, path_file=path_file, stop_after="staging")
    assert to_multiset(warehouse.sql("SELECT userid FROM staging_events")) == {
        (10**12,): 3
    }


def test_require_non_empty_reports_first_empty_table(spark):
    all_null_df = spark.range(1).select(F.lit(None))
    empty_df = spark.range(0)
    assert require_non_empty({}) == {}
    assert require_non_empty({"nulls": all_null_df}) == {"nulls": 1}
    with pytest.raises(EmptyTableError, match="table zebra is empty"):
        require_non_empty({"nulls": all_null_df, "zebra": empty_df, "ant": empty_df})


@pytest.fixture
def events(spark):
    return create_df(spark, "listen_events", EVENTS).coalesce(2)


@pytest.fixture
def catalog(spark):
    return create_df(spark, "song_catalog", SONGS).coalesce(2)


def test_backfill_is_idempotent_and_preserves_unaffected_partitions(
    warehouse, events, catalog
):
    is_new = F.year("arrived_at") >= 2025
    fact_table = warehouse.create(fact_upkeep.DAILY_SONGPLAYS)
    fact_table.load(fact_upkeep.build_daily_songplays(events.filter(~is_new), catalog))
    unaffected_days = [dt.date(2024, 12, 26)]
    files_before = fact_table.read(unaffected_days).inputFiles()
    for _ in range(2):
        backfilled_days = fact_upkeep.backfill_days(fact_table, events, catalog, is_new)
    assert (
        dt.date(1970, 1, 1) in backfilled_days
        and dt.date(2024, 12, 28) not in backfilled_days
    )
    assert (
        files_before and fact_table.read(unaffected_days).inputFiles() == files_before
    )

    full_load_table = warehouse.create(replace(fact_table.spec, name="at_once"))
    full_load_table.load(fact_upkeep.build_daily_songplays(events, catalog))
    assert to_multiset(fact_table.read()) == to_multiset(full_load_table.read())
    assert to_multiset(fact_table.quarantine().drop("load")) == to_multiset(
        full_load_table.quarantine().drop("load")
    )


def test_rematch_updates_only_ids_of_newly_matched_plays(
    spark, warehouse, events, catalog
):
    fact_table = warehouse.create(fact_upkeep.REMATCHABLE_SONGPLAYS)
    fact_table.load(fact_upkeep.build_rematchable_songplays(events, catalog))
    before_df = fact_table.read().select(*SONGPLAYS.columns)
    late_songs = [
        song(song_id, title="Late", duration=Decimal(60)) for song_id in ("N2", "N1")
    ]
    for _ in range(2):
        fact_upkeep.rematch_plays(
            fact_table, create_df(spark, "song_catalog", [*late_songs, song("N0")])
        )
    after_df = fact_table.read().select(*SONGPLAYS.columns)
    assert to_multiset(after_df.drop("songid", "artistid")) == to_multiset(
        before_df.drop("songid", "artistid")
    )
    assert to_multiset(after_df.exceptAll(before_df).select("userid", "songid")) == {
        (5, "N1"): 2
    }


def test_deduplicate_fact_removes_duplicates_after_double_load(
    warehouse, events, catalog
):
    fact_table = warehouse.create(SONGPLAYS)
    for _ in range(2):
        fact_table.load(star.songplay_rows(events, catalog))
    duplicated_rows = to_multiset(fact_table.read())
    for _ in range(2):
        fact_upkeep.deduplicate_fact(fact_table)
    assert to_multiset(fact_table.read()) == dict.fromkeys(duplicated_rows, 1)
