"""SparkSession configuration tuned for the library's jobs. Results do not depend on it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Defaults applied during loads unless the session already sets them.
LOAD_SETTINGS = {
    # A load writes accepted and rejected rows in one pass; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Pack more small input files into each partition, since every task writes its own files.
    "spark.sql.files.openCostInBytes": "128k",
    # Prefer shuffled hash join to sort-merge join when AQE finds every partition small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

SETTINGS = {
    **LOAD_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep per-user streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression dominates planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only the settings that are not already set on the session."""
    return settings(
        spark, {k: v for k, v in values.items() if spark.conf.get(k, None) is None}
    )


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to about one task per core, not one per path."""
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}
