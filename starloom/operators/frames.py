"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import quoted


def empty_frame(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    columns = [
        F.lit(None).cast(type_name).alias(name)
        for name, type_name in column_types.items()
    ]
    return spark.range(1).select(*columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def having(rows: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this is pushed down to Parquet."""
    return rows.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names) or "true"
    )


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | bool]],
) -> Column:
    """Explode each input row into one row per record. Non-Column values are treated as literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter that it pushes through the
    projection. Filters on a generator's output are never pushed below the generator.
    """
    return F.inline(F.array(struct))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame without evaluating it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
