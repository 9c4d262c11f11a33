"""Approximate profiling with mergeable sketches, in a single scan and without shuffling raw rows.

Each scan task emits its own sketches. They are merged in two stages, so the final task receives at
most `_MERGE_GROUPS` sketches regardless of the number of scan tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starloom.functions.columns import column, nan_to_null

MIN_SHARE = 1e-4

_MERGE_GROUPS = 256
# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# A KLL sketch of this size has a rank error of about 0.1%.
_KLL_SIZE = 4096


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def _column_sketches(
    rows: DataFrame, column_exprs: dict[str, Column], sketch_fn: Callable[[str], Column]
) -> DataFrame:
    """Return (column_name, sketch) per column and merge group, plus a null sketch per column.

    Sketch aggregates evaluate their input without code generation, so it is projected first.
    """
    inputs = {f"_{i}": expr for i, expr in enumerate(column_exprs.values())}
    projected_df = rows.select(
        _merge_group(), *(expr.alias(name) for name, expr in inputs.items())
    )
    partial_df = projected_df.groupBy("_merge_group").agg(
        F.array(*map(sketch_fn, inputs)).alias("sketches")
    )
    column_names = F.lit(list(column_exprs))
    sketches_df = partial_df.select(
        F.explode(F.map_from_arrays(column_names, "sketches"))
    )
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(column_names), F.lit(None)
    )
    return sketches_df.union(placeholder_df).toDF("column_name", "sketch")


def _hash_non_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _quantile_sketch(name: str) -> Column:
    return F.kll_sketch_agg_double(name, _KLL_SIZE)


def distinct_sketch(name: str) -> Column:
    """Aggregate the non-null values of an integer column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(name, _HLL_LOG_SIZE)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate a column of HyperLogLog sketches into an estimate of the overall distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate each column's distinct count as (column_name, estimate), excluding null and NaN."""
    hashes = {field.name: _hash_non_null(nan_to_null(field)) for field in rows.schema}
    grouped = _column_sketches(rows, hashes, distinct_sketch).groupBy("column_name")
    return grouped.agg(distinct_estimate("sketch").alias("estimate"))


def approx_percentiles(
    rows: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return (column_name, percent, value_count, estimate) for each double column.

    Null and NaN are excluded. Each estimate is a value from the column, or null if it has none.
    """
    double_cols = {
        f.name: nan_to_null(f)
        for f in rows.schema
        if isinstance(f.dataType, DoubleType)
    }
    if not double_cols:
        raise ValueError("the data set has no double column")
    sketches_df = _column_sketches(rows, double_cols, _quantile_sketch)
    grouped = sketches_df.groupBy("column_name")
    merged_df = grouped.agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    value_count = F.kll_sketch_get_n_double("sketch")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    return merged_df.select(
        "column_name",
        F.posexplode(F.lit(list(percentiles))).alias("i", "percent"),
        value_count.alias("value_count"),
        F.when(value_count > 0, quantiles).alias("quantiles"),
    ).select(
        "column_name",
        "percent",
        "value_count",
        F.get("quantiles", "i").alias("estimate"),
    )


def heavy_hitters(rows: DataFrame, threshold: float) -> DataFrame:
    """Return distinct rows with a relative frequency of at least `threshold`.

    Adds the columns (estimate, share). The frequent-items sketch is sized so that it never
    underestimates a count, and overestimates by less than `threshold` / 4 of the total row count.
    There are therefore no false negatives, and no row below 3/4 of `threshold` is reported.
    """
    if not MIN_SHARE <= threshold <= 1:
        raise ValueError(f"the share must lie between {MIN_SHARE} and 1")
    max_tracked = math.ceil(16 / threshold)
    top_k = math.ceil(2 / threshold)
    items_df = rows.select(
        F.to_json(F.struct(*map(column, rows.columns))).alias("item")
    )
    partial_df = items_df.groupBy(_merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        F.count("*").alias("size"),
    )
    # Group by a constant: a global aggregate runs on empty input, which Spark cannot combine.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("size").alias("size"),
    )
    top_items_df = merged_df.selectExpr(
        "size", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    parsed_df = top_items_df.withColumn("row", F.from_json("item", rows.schema))
    estimates_df = parsed_df.selectExpr(
        "row.*", "count AS estimate", "count / size AS share"
    )
    return estimates_df.filter(F.col("share") >= threshold)
