"""Exact data profiling. A value is *missing* if it is null or NaN."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starloom.functions.columns import any_of, column, is_missing, nan_to_null, total
from starloom.operators.frames import explode_records, union_all
from starloom.operators.inference import with_inferred_types
from starloom.operators.ranking import top_n_per_key
from starloom.scratch import materialize


def report_per_table(
    tables: Mapping[str, DataFrame],
    report_fn: Callable[[DataFrame], DataFrame],
    label: str = "table_name",
) -> DataFrame:
    """Apply `report_fn` to each table and union the results so they run as one Spark query."""
    reports = (
        report_fn(df).select(F.lit(name).alias(label), "*")
        for name, df in tables.items()
    )
    return union_all(reports)


def preview(rows: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows. The scan stops once the limit is reached."""
    return rows.limit(num_rows)


def count_rows(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("row_count"))


def _type_name(field: StructField) -> str:
    return field.dataType.simpleString().removesuffix("_ntz")


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return (column_position, column_name, data_type, nullable) for each column.

    All timestamp types are reported as 'timestamp'.
    """
    columns = (
        {
            "column_position": position,
            "column_name": field.name,
            "data_type": _type_name(field),
            "nullable": field.nullable,
        }
        for position, field in enumerate(rows.schema, 1)
    )
    return rows.sparkSession.range(1, numPartitions=1).select(explode_records(columns))


def unpivot_non_null(rows: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Unpivot columns of the same type into (column_name, value), dropping missing values."""
    cleaned_df = rows.select(
        *(nan_to_null(field).alias(field.name) for field in fields)
    )
    return cleaned_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def null_check(rows: DataFrame) -> DataFrame:
    """Return one row of (row_count, complete_rows, no_nulls) in one scan, shuffling no raw rows."""
    complete_count = F.count_if(~any_of(map(is_missing, rows.schema)))
    counts_df = rows.agg(
        F.count("*").alias("row_count"), complete_count.alias("complete_rows")
    )
    return counts_df.withColumn("no_nulls", F.expr("complete_rows = row_count"))


def row_checks(rows: DataFrame, *also: Column) -> DataFrame:
    """Check for duplicate rows and missing values in a single scan.

    Returns one row of (row_count, distinct_rows, complete_rows, no_duplicates, no_nulls). `also`
    adds aggregates over the distinct rows; they can read each row's frequency from `_copies`.
    """
    distinct_df = rows.groupBy(*map(column, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts_df = distinct_df.agg(
        total("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total("_copies", ~any_of(map(is_missing, rows.schema))).alias("complete_rows"),
        *also,
    )
    return counts_df.selectExpr(
        "*",
        "distinct_rows = row_count AS no_duplicates",
        "complete_rows = row_count AS no_nulls",
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Return (column_name, row_count, missing_count, missing_share) per column in a single scan."""
    missing_counts = F.array(*(F.count_if(is_missing(field)) for field in rows.schema))
    missing_by_column = F.map_from_arrays(F.lit(rows.columns), "missing")
    return (
        rows.agg(F.count("*").alias("row_count"), missing_counts.alias("missing"))
        .select(
            "row_count",
            F.explode(missing_by_column).alias("column_name", "missing_count"),
        )
        .select("column_name", "row_count", "missing_count")
        .withColumn("missing_share", F.try_divide("missing_count", "row_count"))
    )


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the exact (column_name, distinct_count) per column, excluding missing values.

    Multiple `count_distinct` calls in one aggregation would expand every row at full width once
    per column. Instead, columns of the same type are unpivoted into narrow rows, and each column
    is read once.
    """
    fields_by_type = defaultdict(list)
    for field in rows.schema:
        fields_by_type[field.dataType].append(field)
    distinct_dfs = [
        unpivot_non_null(rows, fields)
        .distinct()
        .select("column_name", F.lit(1).alias("found"))
        for fields in fields_by_type.values()
    ]
    column_names_df = describe_schema(rows).select("column_name")
    grouped = union_all([column_names_df, *distinct_dfs]).groupBy("column_name")
    return grouped.agg(F.count("found").alias("distinct_count"))


def value_frequencies(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent values and the distinct count of each string column."""
    string_fields = [
        field for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    if not string_fields:
        raise ValueError("the data set has no text column")
    value_counts = unpivot_non_null(rows, string_fields).groupBy("column_name", "value")
    value_counts = value_counts.agg(F.count("*").alias("row_count"))
    # Both branches use `row_count`, so they share one scan and one shuffle.
    cardinality_df = value_counts.groupBy("column_name").agg(
        F.expr("count_if(row_count > 0) AS distinct_count")
    )
    top_values_df = top_n_per_key(
        value_counts, ["column_name"], [F.desc("row_count"), "value"], top_n
    )
    return top_values_df.join(cardinality_df, "column_name").select(
        "column_name", "place", "value", "row_count", "distinct_count"
    )


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Return (pattern, missing_columns, row_count) for each combination of missing columns."""
    missing_flags = [
        is_missing(field).alias(f"_{i}") for i, field in enumerate(rows.schema)
    ]
    name_exprs = [F.when(F.col(f"_{i}"), name) for i, name in enumerate(rows.columns)]
    missing_names = F.array_compact(F.array(*name_exprs))
    counts_df = rows.groupBy(*missing_flags).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        F.array_join(missing_names, ",").alias("pattern"),
        F.size(missing_names).alias("missing_columns"),
        "row_count",
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type, null count and distinct count, with the table-level checks."""
    null_counts = F.array(
        *(total("_copies", is_missing(field)) for field in rows.schema)
    )
    checks_df = row_checks(rows, null_counts.alias("nulls")).select(F.struct("*"))
    col_index = (F.array_position(F.lit(rows.columns), F.col("column_name")) - 1).cast(
        "int"
    )
    profile_df = distinct_counts(rows).withColumn("checks", checks_df.scalar())
    return profile_df.select(
        "column_name",
        F.lit([_type_name(field) for field in rows.schema])[col_index].alias(
            "data_type"
        ),
        F.col("checks.nulls")[col_index].alias("null_count"),
        "distinct_count",
        *(f"checks.{name}" for name in ("row_count", "no_duplicates", "no_nulls")),
    )


def text_profile(raw_df: DataFrame) -> DataFrame:
    """Infer types for string columns and return their `column_profile`, parsing the source once."""
    return column_profile(with_inferred_types(materialize(raw_df)))
