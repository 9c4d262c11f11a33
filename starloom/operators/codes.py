"""Decode coded columns using a (format, code, label) lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from starloom.functions.columns import nan_to_null
from starloom.operators.frames import explode_records
from starloom.operators.joins import HotKeys, salted_join

FRACTIONAL = "fractional"


class CodedColumn(NamedTuple):
    """A source column, the format that defines its codes, and the output label column name."""

    name: str
    format: str
    label: str


def to_code(field: StructField) -> Column:
    """Convert a column to string codes: text as is, whole numbers as digits, other numbers null."""
    value = nan_to_null(field)
    if not isinstance(field.dataType, FractionalType):
        return value.cast("string")
    digits = F.when(F.abs(value) < 1e18, value.cast("bigint").cast("string"))
    digits = digits.otherwise(F.format_string("%.0f", value.cast("double")))
    return F.when(value % 1 == 0, digits)


def decode(
    df: DataFrame, labels: DataFrame, columns: Sequence[CodedColumn]
) -> DataFrame:
    """Add a label column for each coded column, null for unknown codes. Row count is preserved.

    `labels` must be unique on (format, code).
    """
    decoded_df = df
    for coded_col in columns:
        lookup_df = labels.filter(F.col("format") == coded_col.format)
        lookup_df = lookup_df.select(
            F.col("code").alias("_code"), F.col("label").alias(coded_col.label)
        )
        code = to_code(df.schema[coded_col.name]).alias("_code")
        hot_keys = HotKeys(df.select(code), ["_code"])
        decoded_df = salted_join(
            decoded_df.select("*", code), lookup_df, ["_code"], hot=hot_keys
        ).drop("_code")
    return decoded_df


def find_unknown_codes(
    df: DataFrame, labels: DataFrame, columns: Sequence[CodedColumn]
) -> DataFrame:
    """Return (column_name, code, row_count) for codes missing from `labels`, in a single scan.

    Missing values are skipped. Non-integer numbers are grouped under the code 'fractional'.
    """
    unpivoted_codes = explode_records(
        {
            "column_name": coded_col.name,
            "format": coded_col.format,
            "code": to_code(df.schema[coded_col.name]),
            "present": nan_to_null(df.schema[coded_col.name]).isNotNull(),
        }
        for coded_col in columns
    )
    counts = (
        df.select(unpivoted_codes)
        .filter("present")
        .groupBy("column_name", "format", "code")
        .count()
    )
    # An anti join would be pushed below the aggregate, where hot codes still cause skew.
    known_codes = labels.select("format", "code", F.lit(True).alias("known"))
    unknown_codes = counts.join(known_codes, ["format", "code"], "left").filter(
        F.isnull("known")
    )
    return unknown_codes.select(
        "column_name",
        F.coalesce("code", F.lit(FRACTIONAL)).alias("code"),
        F.col("count").alias("row_count"),
    )
