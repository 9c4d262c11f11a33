"""Shared test helpers, including DataFrame comparisons against expected rows and DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.queries.datasets import SCHEMAS
from starloom.sources.files import FileSet


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows


def write_files(root: Path, files: Mapping[str, str | bytes]) -> FileSet:
    root.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return FileSet(str(root))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
