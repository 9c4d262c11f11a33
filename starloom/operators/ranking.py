"""Select and rank rows within groups without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import quoted
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize


def _ordering_columns(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return `order_by` followed by the other non-key columns as deterministic tiebreakers."""
    return [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]


def _best_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    columns = [
        quoted(name) if name in key_cols else f"_best.{quoted(name)}"
        for name in df.columns
    ]
    return (
        df.groupBy(*map(quoted, key_cols))
        .agg(agg_expr.alias("_best"))
        .selectExpr(*columns)
    )


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest."""
    struct_fields = ", ".join(map(quoted, _ordering_columns(df, key_cols, order_by)))
    return _best_per_key(df, key_cols, F.expr(f"max(struct({struct_fields}))"))


def min_struct(order_by: Sequence[str]) -> Column:
    """Build an aggregate for the minimum struct of the `order_by` columns. Nulls sort last."""
    struct_fields = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, order_by)
    )
    return F.expr(f"min(struct({struct_fields}))")


def least_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. Nulls sort last."""
    return _best_per_key(
        df, key_cols, min_struct(_ordering_columns(df, key_cols, order_by))
    )


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based row number in `place`.

    Spark limits each task's rows to the first `n` per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def row_number_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each key as `position`. Safe for heavily skewed keys.

    Rows are range-partitioned and numbered within each partition, then offset by the number of
    rows with the same key in earlier partitions.
    """
    partitioned_df = df.repartitionByRange(*key_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    partition_cols = [*key_cols, "_range"]
    running_count = F.sum("count").over(Window.partitionBy(*key_cols).orderBy("_range"))
    counts_df = partitioned_df.groupBy(*partition_cols).count()
    offsets_df = counts_df.select(
        *partition_cols, (running_count - F.col("count")).alias("_before")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    numbered_df = lookup_join(
        partitioned_df.withColumn("_within", local_row_number),
        offsets_df,
        partition_cols,
        "inner",
    )
    return numbered_df.select(
        *df.columns, F.expr("_before + _within").alias("position")
    )
