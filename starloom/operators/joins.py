"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

None of them forces a broadcast: Spark broadcasts a side if it is small enough and otherwise shuffles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.frames import estimated_bytes, union_all
from starloom.operators.sketches import MIN_SHARE, heavy_hitters
from starloom.session import default_settings, settings

_SAMPLE_FRACTION = 0.01
# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
_SALT_PARTITION_FRACTION = 1 / 8


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup_df` aggregated by the join keys, letting AQE handle skew.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys, so it gets no extra shuffle, which
    disables skew join handling. Wrapping its keys in an identity expression re-enables it.
    """
    return rows.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in on}), list(on), how
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the broadcast threshold."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the context, choose broadcast joins only from runtime shuffle statistics.

    The planner's estimate is based on compressed file sizes and assumes one element per array, so
    an exploded table can be many times larger. The session's threshold still applies, but to
    actual sizes.
    """
    adaptive_conf = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(
            get_broadcast_threshold(spark)
        )
    }
    with default_settings(spark, adaptive_conf), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


class HotKeys:
    """The join keys of `rows` that would fill at least half a shuffle partition.

    They are detected lazily from a sample. There are at most about two per partition.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        self._rows, self._on = rows, on

    @cached_property
    def pieces(self) -> Column | None:
        """The number of salt buckets for each row's key, or None if there are no hot keys."""
        df = self._rows
        if df.isStreaming or is_broadcastable(df):
            return None
        n_partitions = (
            df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
        )
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(df.schema[name].dataType) for name in self._on)
        )
        sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
        keys_by_bucket_count = defaultdict(list)
        for hot_key in heavy_hitters(
            sample_df, max(0.5 / n_partitions, MIN_SHARE)
        ).collect():
            min_buckets = hot_key.share * n_partitions / _SALT_PARTITION_FRACTION
            keys_by_bucket_count[4 ** math.ceil(math.log(min_buckets, 4))].append(
                hot_key.key
            )
        cases = [
            F.when(key_hash.isin(keys), n_buckets)
            for n_buckets, keys in keys_by_bucket_count.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Salting is skipped if `lookup_df` is small enough to broadcast. Otherwise only its hot-key rows
    are replicated. Pass `hot` to reuse a sample, or to sample a cheaper DataFrame than `rows`; it
    affects only partition balance, never the result. The salt is derived from a row's partition ID
    and `spread_by` columns, so it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies that salting makes")
    n_buckets = (
        None if is_broadcastable(lookup_df) else (hot or HotKeys(rows, on)).pieces
    )
    if n_buckets is None:
        return lookup_join(rows, lookup_df, on, how)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), n_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def nearest_join(
    rows: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    position: str,
    tolerance: float,
    value: str,
) -> DataFrame:
    """Add the `value` and `distance` of the nearest candidate with the same join keys to each row.

    Both DataFrames need a numeric `position` column. Rows with no candidate within `tolerance` are
    dropped; ties are broken by the smallest value. Rows and candidates are sorted together and each
    row is compared only with the preceding and following candidate, which avoids a pairwise join.
    Hot keys are distributed across range buckets of `position`.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    position_col = F.col(position)
    bucket = F.floor(position_col / tolerance)
    candidate_points = candidates.dropna(subset=[*on, position, value]).groupBy(
        *on, position
    )
    candidate_points = candidate_points.agg(
        F.struct(position, F.min(value).alias("value")).alias("_point")
    )
    combined_df = union_all(
        [
            rows.dropna(subset=[*on, position]).withColumn("_band", bucket),
            candidate_points.withColumn(
                "_band", F.explode(F.array(bucket - 1, bucket, bucket + 1))
            ),
        ]
    )

    def find_neighbour(sort_order: Column) -> Column:
        window = Window.partitionBy(*on, "_band").orderBy(
            sort_order, F.isnull("_point")
        )
        return F.last("_point", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def build_match(neighbour_col: str) -> Column:
        distance = F.abs(F.col(neighbour_col)[position] - position_col).alias(
            "distance"
        )
        return F.when(
            F.col(neighbour_col).isNotNull(),
            F.struct(distance, F.col(neighbour_col).value.alias(value)),
        )

    neighbours_df = combined_df.withColumns(
        {
            "_below": find_neighbour(position_col.asc()),
            "_above": find_neighbour(position_col.desc()),
        }
    )
    return (
        neighbours_df.filter(F.isnull("_point"))
        .withColumn("_best", F.least(build_match("_below"), build_match("_above")))
        .filter(F.col("_best.distance") <= tolerance)
        .select(*rows.columns, "_best.*")
    )
