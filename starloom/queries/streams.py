"""Streaming queries that replay the full history in batches, stopping the job after each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.star import TRACK
from starloom.plans.star_tables import SONGPLAYS
from starloom.queries.datasets import (
    dataset,
    load_events_and_catalog,
    create_scratch_warehouse,
)
from starloom.schema import TableSpec
from starloom.streaming import listening, payments
from starloom.streaming.replay import replay_events, replay_files
from starloom.warehouse import StoredTable


def _run_streaming_job(
    events_df: DataFrame,
    columns: Sequence[str],
    spec: TableSpec,
    job: Callable[[StoredTable, DataFrame], None],
) -> DataFrame:
    """Stream the selected `columns` of all events through `job` and read the output table."""
    table = create_scratch_warehouse(events_df.sparkSession).create(spec)
    replay_events(events_df, columns, partial(job, table))
    return table.read()


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    split_keys: Sequence[str] = ("log_data/2025/02/",),
) -> DataFrame:
    """Incrementally load all logs into the fact table, stopping before each of `split_keys`."""
    fact_table = create_scratch_warehouse(spark).create(SONGPLAYS)
    job = partial(
        listening.load_new_logs,
        fact_table,
        catalog=dataset(spark, data_dir, "song_catalog"),
    )
    replay_files(dataset(spark, data_dir, "event_lines"), split_keys, job)
    return fact_table.read()


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    split_keys: Sequence[str] = ("payment/2024-01", "payment/2024-07"),
) -> DataFrame:
    """Stream all payment files, deduplicate lines and aggregate revenue by calendar month."""
    revenue_table = create_scratch_warehouse(spark).create(payments.MONTHLY_REVENUE)
    job = partial(payments.update_monthly_revenue, revenue_table)
    replay_files(
        dataset(spark, data_dir, "payment_lines"), split_keys, job, header_lines=1
    )
    return revenue_table.read()


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and matched plays per hour and level, including late-arriving events."""
    events_df, catalog_df = load_events_and_catalog(spark, data_dir)
    job = partial(listening.update_hourly_plays, catalog=catalog_df)
    return _run_streaming_job(
        events_df, ["page", "ts", "level", *TRACK], listening.HOURLY_PLAYS, job
    )


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events regardless of how often or how late they arrive."""
    events_df = dataset(spark, data_dir, "listen_events")
    columns = events_df.drop("arrived_at").columns
    spec = listening.unique_events_spec(events_df)
    return _run_streaming_job(
        events_df, columns, spec, listening.store_unique_events
    ).select(*columns)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current level, first and last play, and play count."""
    events_df = dataset(spark, data_dir, "listen_events")
    columns = ["page", "userid", "ts", "level"]
    job = partial(
        listening.update_user_state, partitions=spark.sparkContext.defaultParallelism
    )
    return _run_streaming_job(events_df, columns, listening.USER_STATE, job).drop(
        "bucket"
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays using a 30-minute inactivity gap."""
    events_df = dataset(spark, data_dir, "listen_events")
    spec = listening.LISTENING_SPELLS
    sessions_df = _run_streaming_job(
        events_df, ["page", "userid", "ts"], spec, listening.update_listening_spells
    )
    return sessions_df.drop(spec.partition_by)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each arrival hour has plays and whether all are valid for the fact table."""
    events_df = dataset(spark, data_dir, "listen_events")
    columns = ["arrived_at", "page", "userid", "sessionid", "ts"]
    return _run_streaming_job(
        events_df, columns, listening.DELIVERY_CHECKS, listening.update_delivery_checks
    )
