"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.session import (
    LOAD_SETTINGS,
    default_settings,
    get_listing_settings,
    settings,
)
from starloom.warehouse import StoredTable

BatchLoader = Callable[[DataFrame, str], None]


def run_available_now(
    stream_df: DataFrame,
    table: StoredTable,
    load_batch: BatchLoader,
    *,
    name: str = "stream",
    stateful: bool = False,
    partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run with `load_batch`, then stop.

    `load_batch(batch_df, load_id)` must make its final write to `table` using that load ID. If the
    job fails between that write and Spark's checkpoint commit, the retried batch is skipped.
    The checkpoint is stored under `name` in the table's folder to keep the two in sync.

    Batches of a `stateful` stream contain only the updated aggregates. The number of state store
    `partitions` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{name}-{batch_id}"
        if not table.has_load(load_id):
            load_batch(batch_df, load_id)
        elif stateful:
            # Force evaluation: the state store is only updated if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", table.folder.child(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    # A streaming query copies the session settings at startup, but file listing still uses the
    # original session's settings.
    with default_settings(spark, LOAD_SETTINGS | get_listing_settings(spark)):
        with settings(spark, shuffle_settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
