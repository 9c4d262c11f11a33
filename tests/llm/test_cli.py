"""CLI tests for the training-data operators. All pages, texts and chat turns are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from starloom.llm import cli, queries
from starloom.llm.token_files import read_token_files
from tests.llm.support import create_df, prose
from tests.support import to_multiset


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Provide a CLI runner that resolves paths under `tmp_path` and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(name, source, target, *options) -> str:
        cli.main([name, *map(str, [tmp_path / source, tmp_path / target, *options])])
        return str(tmp_path / target)

    return run_command


def test_commands_convert_documents_to_persistent_token_files(spark, run, tmp_path):
    texts = [prose(0, 60), prose(1, 60), prose(0, 60), "too short", prose("item", 60)]
    rows = [(n, text, "en", "books" if n else "web") for n, text in enumerate(texts)]
    labels_path = str(tmp_path / "labels")
    benchmark_path = str(tmp_path / "items")
    create_df(spark, rows).write.parquet(str(tmp_path / "raw [1]"))
    create_df(spark, [(0, 1)], "doc_id bigint, quality int").write.parquet(labels_path)
    create_df(
        spark, [(1, prose("item", 20))], "item_id bigint, text string"
    ).write.parquet(benchmark_path)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)

    run("quality", "raw [1]", "good", "--labels", labels_path)
    run("dedup", "good", "distinct")
    run("decontaminate", "distinct", "clean", "--benchmark", benchmark_path)
    run("licenses", "clean", "scanned")
    run(
        "mix",
        "scanned",
        "mix",
        "--weight",
        "books=3",
        "--weight",
        "web=1",
        "--share",
        2,
    )
    shards = spark.read.parquet(run("shard", "mix", "shards", "--shards", 2))
    tokens_path = run(
        "encode", "shards", "tokens", "--tokenizer", tokenizer_path, "--end-id", 2
    )

    assert sorted(to_multiset(shards.select("doc_id", "shard")).values()) == [1, 3]
    encoded = read_token_files(spark, tokens_path).orderBy("position").collect()
    assert [(row.doc_id, row.ids[-1]) for row in encoded] == [
        (0, 2),
        (1, 2),
        (1, 2),
        (1, 2),
    ]
    report_path = run(
        "decontaminate", "distinct", "report", "--benchmark", benchmark_path, "--report"
    )
    hits = spark.read.parquet(report_path).select("doc_id", "n_hit")
    assert dict(hits.collect()) == {0: 0, 1: 0, 4: 20}


def test_archives_and_extracts_pages_without_overwriting_output(spark, run, tmp_path):
    pages = [(n, f"https://example.org/{n}", "<p>Hello</p>") for n in (1, 2)]
    create_df(spark, pages, "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/in"
    )
    run("archive", "in", "warc")
    captures = spark.read.parquet(run("captures", "warc", "captures"))
    assert to_multiset(captures.select("response.record_type")) == to_multiset(
        [("response",), ("revisit",)]
    )
    texts = spark.read.parquet(run("extract", "in", "texts"))
    assert to_multiset(texts) == to_multiset((n, url, "Hello") for n, url, _ in pages)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("extract", "in", "texts")
    with pytest.raises(FileExistsError):
        run("archive", "in", "warc")


def test_groups_messages_into_chats(spark, run, tmp_path):
    messages = [(1, 0, "user", "Coming?"), (1, 1, "assistant", "> Coming?\nYes.")]
    schema = "conv_id bigint, turn int, role string, text string"
    create_df(spark, messages, schema).write.parquet(f"{tmp_path}/in")
    (chat,) = spark.read.parquet(run("chats", "in", "chats")).collect()
    assert [(m.content, m.parent_turn) for m in chat.messages] == [
        ("Coming?", None),
        ("Yes.", 0),
    ]
