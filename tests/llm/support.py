"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tasks import arrow_type
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Disable broadcast joins and partition coalescing to simulate a large input.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, arrow_type(schema)))
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal and output names, plus an unhashable map column."""
    columns = [
        F.lit("mine").alias(name) for name in ("row", "row_key", "copy", "a.b", *names)
    ]
    return df.select("*", *columns, F.create_map(F.lit(1), F.lit(2)).alias("notes"))


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprsté", k=5)) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate IDs/rows."""
    duplicate_row = (9001, prose("twice", 70), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (9001, prose("same id", 60), "en", "web"),
        (None, prose("no id", 80), None, None),
        (None, None, None, None),
        (-(2**63), None, "en", "web"),
        (2**63 - 1, "", "fr", "books"),
        (9002, " \t\r\n\x0b\x0c", "fr", "books"),
        (9003, "Één word only\x00 😀", "nl", "Ω"),
        (9004, prose("long", 60_000), "en", "web"),
    ]


def assert_equals_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(r.values() for r in actual.to_pylist()) == to_multiset(
        r.values() for r in expected.to_pylist()
    )
