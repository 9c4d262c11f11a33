"""Operators over time-ordered events per key. Timestamps are epoch milliseconds.

A window partitioned by key alone would send a hot key to one task. These operators process each
key in time buckets, then combine the buckets using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.clock import HOUR_MS
from starloom.operators.frames import having
from starloom.scratch import materialize


def build_value_history(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive equal values.

    Returns (key columns, version, value column, valid_from, valid_to). If several values share a
    timestamp, the greatest is used. `version` numbers each key's runs from 1, and `valid_to` is
    the start of the next run. Rows with a null key, timestamp or value are ignored.
    """
    partition_cols = [*key_cols, "_slice"]
    bucket_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    key_window = Window.partitionBy(*key_cols).orderBy("_slice")
    # Treat each bucket's first row as a run start until it is compared with the previous bucket.
    candidate_starts_df = materialize(
        having(df, *key_cols, time_col, value_col)
        .groupBy(*key_cols, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_slice", F.floor(F.col(time_col) / bucket_ms))
        .withColumn("_previous", F.lag(value_col).over(bucket_window))
        .filter(~F.col(value_col).eqNullSafe(F.col("_previous")))
    )
    summaries_df = candidate_starts_df.groupBy(*partition_cols).agg(
        F.count("*").alias("starts"),
        F.min_by(value_col, time_col).alias("first_value"),
        F.max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_time"),
        F.min(F.when(F.col("_previous").isNotNull(), F.col(time_col))).alias(
            "second_time"
        ),
    )
    continues_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    boundaries_df = (
        summaries_df.withColumn("_continues", continues_run)
        .withColumn("starts", F.expr("starts - CAST(_continues AS int)"))
        .filter("starts > 0")
        .select(
            *partition_cols,
            "_continues",
            (F.sum("starts").over(key_window) - F.col("starts")).alias("_runs_before"),
            F.lead(F.expr("IF(_continues, second_time, first_time)"))
            .over(key_window)
            .alias("_next"),
        )
    )
    run_starts_df = candidate_starts_df.join(boundaries_df, partition_cols).filter(
        "_previous IS NOT NULL OR NOT _continues"
    )
    return run_starts_df.select(
        *key_cols,
        (F.col("_runs_before") + F.row_number().over(bucket_window)).alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(bucket_window), "_next").alias("valid_to"),
    )


def transitions(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Count value changes between consecutive events of a key as (source, target, weight).

    Events are deduplicated, and timestamp ties are ordered by value. Rows with a null key,
    timestamp or value are ignored.
    """
    partition_cols = [*key_cols, "_slice"]
    events_df = (
        having(df, *key_cols, time_col, value_col)
        .select(*key_cols, time_col, value_col)
        .distinct()
    )
    bucket_window = Window.partitionBy(*partition_cols).orderBy(time_col, value_col)
    within_bucket_df = events_df.withColumn(
        "_slice", F.floor(F.col(time_col) / bucket_ms)
    ).select(
        *partition_cols,
        F.lag(value_col).over(bucket_window).alias("source"),
        F.col(value_col).alias("target"),
        F.isnull(F.lead(value_col).over(bucket_window)).alias("closes"),
    )
    boundaries_df = within_bucket_df.withColumn("opens", F.isnull("source")).filter(
        "opens OR closes"
    )
    key_window = Window.partitionBy(*key_cols).orderBy("_slice", "closes")
    cross_bucket_df = boundaries_df.withColumn(
        "source", F.lag("target").over(key_window)
    ).filter("opens")
    pairs_df = within_bucket_df.select("source", "target").union(
        cross_bucket_df.select("source", "target")
    )
    changes_df = pairs_df.filter("source <> target")
    return changes_df.groupBy("source", "target").agg(F.count("*").alias("weight"))


def merge_intervals(
    intervals_df: DataFrame, key_cols: Sequence[str], gap_ms: int
) -> DataFrame:
    """Merge each key's (start, end, weight) intervals that are at most `gap_ms` apart.

    Intervals that start in the same `gap_ms`-wide bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    ]
    buckets_df = intervals_df.groupBy(
        *key_cols, F.floor(F.col("start") / gap_ms).alias("_slice")
    ).agg(*agg_exprs)
    key_window = Window.partitionBy(*key_cols).orderBy("_slice")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("_breaks", F.col("start") - max_previous_end > gap_ms)
        .withColumn("_group", F.count_if("_breaks").over(key_window))
        .groupBy(*key_cols, "_group")
        .agg(*agg_exprs)
        .drop("_group")
    )
