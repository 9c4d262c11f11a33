"""Streaming jobs that incrementally update tables from listening events.

Events may arrive weeks late and must still be counted, so no job uses a watermark. Per-user and
per-hour aggregates are kept in Spark's state store. Where state would grow with event volume, the
target table serves as the state, and each batch reads and writes only the affected days.

Each job processes the available data and returns; call it again to process new data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    date_of,
    timestamp_to_millis,
    millis_to_timestamp,
)
from starloom.functions.columns import total
from starloom.operators.merge import (
    upsert_totals,
    append_new_rows,
    partition_row_counts,
    upsert,
)
from starloom.operators.sequences import merge_intervals
from starloom.plans import star
from starloom.plans.matching import count_plays_and_matches
from starloom.plans.star_tables import EVENT_FEED
from starloom.schema import Field, TableSpec
from starloom.scratch import materialize
from starloom.sources.files import FileSet, read_lines
from starloom.sources.json_records import validate_records
from starloom.streaming.runner import run_available_now
from starloom.warehouse import Mode, StoredTable

SESSION_GAP_MS = 30 * MINUTE_MS
# Columns that must be non-null for a play to be loaded into the fact table.
_REQUIRED_FACT_COLUMNS = ("userid", "sessionid", "ts")
# Hourly state stays small regardless of cluster size, and each extra partition writes more files.
_HOURLY_STATE_PARTITIONS = 4

STREAMED_EVENTS = replace(EVENT_FEED.spec, name="streamed_events")

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("level", "string"),
        Field("plays", "bigint"),
        Field("matched_plays", "bigint"),
    ),
    key=("hour_start", "level"),
)

USER_STATE = TableSpec(
    "user_state",
    (
        Field("userid", "bigint"),
        Field("level", "string"),
        Field("first_play", "timestamp_ntz"),
        Field("last_play", "timestamp_ntz"),
        Field("plays", "bigint"),
        Field("bucket", "int"),
    ),
    key=("userid",),
    partition_by="bucket",
)

# One row per listening session ("spell"). Sessions that end by the next day are partitioned by
# start date, and the few longer ones go in the null partition. This allows partition pruning when
# looking up the sessions that overlap a given day.
LISTENING_SPELLS = TableSpec(
    "listening_spells",
    (
        Field("userid", "bigint"),
        Field("started_at", "timestamp_ntz"),
        Field("ended_at", "timestamp_ntz"),
        Field("plays", "bigint"),
        Field("stored_day", "date"),
    ),
    key=("userid", "started_at"),
    partition_by="stored_day",
)

DELIVERY_CHECKS = TableSpec(
    "delivery_checks",
    (
        Field("arrival_hour", "timestamp_ntz"),
        Field("row_count", "bigint"),
        Field("plays", "bigint"),
        *(Field(f"null_{name}", "bigint") for name in _REQUIRED_FACT_COLUMNS),
        Field("passed", "boolean"),
    ),
    key=("arrival_hour",),
)


def load_new_logs(fact: StoredTable, logs: FileSet, catalog: DataFrame) -> None:
    """Append plays from unprocessed log files to `songplays`.

    Each batch is staged in STREAMED_EVENTS, where invalid records are quarantined.
    """
    staging_table = fact.warehouse.create(STREAMED_EVENTS)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        staging_table.store(
            validate_records(batch_df, EVENT_FEED), Mode.REPLACE, load_id=load_id
        )
        fact.load(
            star.songplay_rows(staging_table.read_load(load_id), catalog),
            load_id=load_id,
        )

    lines_df = read_lines(fact.warehouse.spark, logs, streaming=True)
    run_available_now(lines_df, fact, load_batch, name=f"{fact.spec.name}_logs")


def update_hourly_plays(
    totals: StoredTable, events: DataFrame, catalog: DataFrame
) -> None:
    """Add new plays to HOURLY_PLAYS.

    Each batch is pre-aggregated by track before it is joined to the catalog. A stream-static join
    could neither pre-aggregate nor split the skewed partition of a popular song.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        hour_start = millis_to_timestamp(F.col("ts"), HOUR_MS).alias("hour_start")
        by_hour_and_level = count_plays_and_matches(
            batch_df, catalog, hour_start, "level"
        ).groupBy("hour_start", "level")
        matched_plays = total("plays", F.col("matches") > 0).alias("matched_plays")
        upsert_totals(
            totals,
            by_hour_and_level.agg(total("plays").alias("plays"), matched_plays),
            load_id=load_id,
        )

    run_available_now(
        star.prepare_plays_for_join(events, "ts").select(*star.TRACK, "ts", "level"),
        totals,
        load_batch,
    )


def unique_events_spec(events: DataFrame) -> TableSpec:
    """Build the table spec for `store_unique_events`.

    The table has every event column except `arrived_at` and is partitioned by the date of `ts`.
    """
    column_types = {**dict(events.drop("arrived_at").dtypes), "event_date": "date"}
    return TableSpec.of_types("unique_events", column_types, partition_by="event_date")


def store_unique_events(table: StoredTable, events: DataFrame) -> None:
    """Append deduplicated events, regardless of how often or how late they are redelivered.

    Duplicates share the same `ts`, so a batch is compared only with its own date partitions.
    """
    dated_df = events.withColumn("event_date", date_of(F.col("ts"))).select(
        *table.spec.columns
    )
    run_available_now(
        dated_df,
        table,
        lambda batch_df, load_id: append_new_rows(table, batch_df, load_id=load_id),
    )


def update_user_state(
    users: StoredTable,
    events: DataFrame,
    partitions: int | None = None,
    buckets: int = 32,
) -> None:
    """Update USER_STATE, taking `level` from the latest play by event time, not arrival time.

    A batch reads and rewrites only its users' buckets. The number of `buckets` must never change.
    """
    plays_by_user = star.plays(events, "userid", "ts").groupBy("userid")
    state_df = plays_by_user.agg(
        F.max(F.struct("ts", "level")).level.alias("level"),
        millis_to_timestamp(F.min("ts")).alias("first_play"),
        millis_to_timestamp(F.max("ts")).alias("last_play"),
        F.count("*").alias("plays"),
    )
    bucket = F.pmod(F.hash("userid"), F.lit(buckets))
    _write_state_to_table(state_df.withColumn("bucket", bucket), users, partitions)


def update_delivery_checks(checks: StoredTable, events: DataFrame) -> None:
    """Update the hourly data quality checks in DELIVERY_CHECKS.

    An arrival hour passes if it has plays and none of them has a null in a required fact column.
    """
    arrival_hour = millis_to_timestamp(
        timestamp_to_millis(F.col("arrived_at")), HOUR_MS
    ).alias("arrival_hour")
    play_count = F.count_if(star.is_play())
    null_counts = {
        f"null_{name}": F.count_if(star.is_play() & F.isnull(name))
        for name in _REQUIRED_FACT_COLUMNS
    }
    state_df = events.groupBy(arrival_hour).agg(
        F.count("*").alias("row_count"),
        play_count.alias("plays"),
        *(count.alias(name) for name, count in null_counts.items()),
        ((play_count > 0) & (F.greatest(*null_counts.values()) == 0)).alias("passed"),
    )
    _write_state_to_table(state_df, checks, _HOURLY_STATE_PARTITIONS)


def _write_state_to_table(
    state_df: DataFrame, table: StoredTable, partitions: int | None
) -> None:
    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        # A partitioned upsert reads its input twice. Materialize it so state is updated only once.
        updates_df = materialize(batch_df) if table.spec.partition_by else batch_df
        upsert(table, updates_df, load_id=load_id)

    run_available_now(state_df, table, load_batch, stateful=True, partitions=partitions)


def update_listening_spells(
    spells: StoredTable, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Sessionize new plays into LISTENING_SPELLS. A late play may extend a session or merge two."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        new_sessions_df = materialize(merge_intervals(batch_df, ["userid"], gap_ms))
        candidate_days = (
            _get_candidate_session_days(new_sessions_df, gap_ms)
            if spells.has_files()
            else set()
        )
        existing_sessions_df = spells.read(candidate_days).select(
            "userid",
            timestamp_to_millis(F.col("started_at")),
            timestamp_to_millis(F.col("ended_at")),
            "plays",
        )
        start, end = F.col("start"), F.col("end")
        partition_day = F.when(
            F.datediff(date_of(end), date_of(start)) <= 1, date_of(start)
        )
        merged_df = merge_intervals(
            new_sessions_df.union(existing_sessions_df), ["userid"], gap_ms
        ).select(
            "userid",
            millis_to_timestamp(start),
            millis_to_timestamp(end),
            "weight",
            partition_day,
        )
        sessions_df = merged_df.toDF(*spells.spec.columns)
        spells.store(
            sessions_df,
            Mode.REPLACE_PARTITIONS,
            load_id=load_id,
            partitions=candidate_days,
        )

    interval_exprs = ["userid", "ts AS start", "ts AS end", "1L AS weight"]
    run_available_now(
        star.plays(events, "userid", "ts").selectExpr(*interval_exprs),
        spells,
        load_batch,
    )


def _get_candidate_session_days(
    new_sessions_df: DataFrame, gap_ms: int
) -> set[dt.date | None]:
    """Return the `stored_day` partitions that may hold a session within `gap_ms` of a new one."""
    start, end = F.col("start"), F.col("end")
    first_day = F.coalesce(date_of(start - gap_ms - DAY_MS), date_of(start))
    last_day = F.coalesce(date_of(end + gap_ms), date_of(end))
    candidate_days_df = new_sessions_df.select(
        F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    return {None, *partition_row_counts(candidate_days_df, "day")}
