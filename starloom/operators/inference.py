"""Infer the types of string columns from a full scan of their values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.functions.parsing import narrowest_type, parse_as

# Ordered from narrowest to widest: each type can be widened to any later one.
_NUMBER_TYPES = ("int", "bigint", "double")


def _common_type(observed_types: set[str]) -> str:
    if len(observed_types) == 1:
        return next(iter(observed_types))
    if observed_types and observed_types <= set(_NUMBER_TYPES):
        return max(observed_types, key=_NUMBER_TYPES.index)
    return "string"


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each column's type: the first of int, bigint, double, timestamp_ntz to fit all values.

    Other columns, including those with no values, remain string. The accepted formats are
    stricter than Spark's schema inference. At most five rows per column are collected to the driver.
    """
    positions = [str(i) for i in range(len(df.columns))]
    unpivoted_df = (
        df.toDF(*positions).unpivot([], positions, "position", "text").dropna()
    )
    types_df = unpivoted_df.select("position", narrowest_type(F.col("text"))).distinct()
    observed_types = defaultdict(set)
    for position, type_name in types_df.collect():
        observed_types[position].add(type_name)
    return {
        name: _common_type(observed_types[i]) for i, name in zip(positions, df.columns)
    }


def with_inferred_types(df: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Cast string columns to their inferred types, except those in `keep_text`."""
    inferred_types = infer_types(df.drop(*keep_text))
    typed_cols = (
        parse_as(column(name), inferred_types.get(name, "string"))
        for name in df.columns
    )
    return df.select(*typed_cols).toDF(*df.columns)
