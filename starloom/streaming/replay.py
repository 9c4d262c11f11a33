"""Replay historical data through a job in batches to backfill or rebuild its table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.scratch import create_scratch_folder
from starloom.session import LOAD_SETTINGS, default_settings
from starloom.sources.archive import restore_lines
from starloom.sources.files import FileSet


def _arrival_month() -> Column:
    return F.trunc(F.col("arrived_at").cast("date"), "month").alias("month")


def deliveries(events_df: DataFrame, period: str = "month") -> list[DataFrame]:
    """Split events into one DataFrame per calendar month or ISO week of `arrived_at`, oldest first.

    Spark does not push `timestamp_ntz` filters down to Parquet, so the events are written once,
    partitioned by period, and each DataFrame reads its own partition. Pass only the rows and
    columns needed.
    """
    spark = events_df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "deliveries"))
    dated_df = events_df.withColumn(
        "delivery", F.trunc(F.col("arrived_at").cast("date"), period)
    )
    with default_settings(spark, LOAD_SETTINGS):
        dated_df.write.mode("append").partitionBy("delivery").parquet(folder.uri)
    paths = [escape_glob(folder.child(name)) for name in folder.glob("delivery=*")]
    return [spark.read.schema(events_df.schema).parquet(path) for path in paths]


def replay_events(
    events_df: DataFrame,
    columns: Sequence[str],
    job: Callable[[DataFrame], None],
    batch_count: int = 3,
) -> None:
    """Replay `columns` of all events to a Parquet inbox, ordered by arrival month.

    The months are split into at most `batch_count` batches. After each batch, `job` is called with
    a new stream over the inbox.
    """
    spark = events_df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    staging_df = events_df.select(*columns, _arrival_month())
    with default_settings(spark, LOAD_SETTINGS):
        staging_df.write.partitionBy("month").parquet(folder.child("outbox"))
    month_dirs = folder.glob("outbox/month=*")
    folder.make("inbox")
    inbox = FileSet(folder.child("inbox"))
    for i in range(batch_count):
        batch_dirs = month_dirs[
            i
            * len(month_dirs)
            // batch_count : (i + 1)
            * len(month_dirs)
            // batch_count
        ]
        for month_dir in batch_dirs:
            folder.move(month_dir, month_dir.replace("outbox/month=", "inbox/"))
        if batch_dirs:
            job(
                inbox.scan(
                    spark, "parquet", events_df.select(*columns).schema, streaming=True
                )
            )


def replay_files(
    archive_df: DataFrame,
    boundary_keys: Sequence[str],
    job: Callable[[FileSet], None],
    header_lines: int = 0,
) -> None:
    """Restore a line archive's files to an inbox in key order, in batches split at `boundary_keys`.

    `job` is called with the inbox after each batch.
    """
    inbox = create_scratch_folder(archive_df.sparkSession, "replay")
    remaining_df = archive_df
    for boundary_key in sorted(boundary_keys):
        job(
            restore_lines(
                remaining_df.filter(F.col("file_key") < boundary_key),
                inbox,
                header_lines,
            )
        )
        remaining_df = archive_df.filter(F.col("file_key") >= boundary_key)
    job(restore_lines(remaining_df, inbox, header_lines))
