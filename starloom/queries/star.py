"""Star schema queries: individual table loads, full pipeline runs and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.conform import conform
from starloom.operators.quality import EmptyTableError, row_counts
from starloom.plans import recovery, star, star_run
from starloom.plans.star_tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from starloom.queries.datasets import (
    dataset,
    load_events_and_catalog,
    restored,
    create_scratch_warehouse,
)
from starloom.schema import TableSpec
from starloom.sources.files import FileSet
from starloom.warehouse import Mode, Warehouse


def _overwrite_and_read(spec: TableSpec, df: DataFrame) -> DataFrame:
    table = create_scratch_warehouse(df.sparkSession).create(spec)
    table.load(df, Mode.REPLACE)
    return table.read()


def _restore_log_and_song_files(spark: SparkSession, data_dir: str) -> list[FileSet]:
    return run_concurrently(
        spark, partial(restored, spark, data_dir), ["event_lines", "song_files"]
    )


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    star_run.run_star(warehouse, *_restore_log_and_song_files(spark, data_dir))
    return warehouse


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with each play's ID, start time, and matching song and artist."""
    table = create_scratch_warehouse(spark).create(SONGPLAYS)
    table.load(
        star.songplay_rows(*load_events_and_catalog(spark, data_dir)), Mode.APPEND
    )
    return table.read()


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `users` with the distinct user records from play events."""
    return _overwrite_and_read(
        USERS, star.user_rows(dataset(spark, data_dir, "listen_events"))
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `songs` with the distinct songs from the catalog."""
    return _overwrite_and_read(
        SONGS, star.song_rows(dataset(spark, data_dir, "song_catalog"))
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `artists` with the distinct artist records from the catalog."""
    return _overwrite_and_read(
        ARTISTS, star.artist_rows(dataset(spark, data_dir, "song_catalog"))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `time` with the calendar attributes of each fact table row."""
    return _overwrite_and_read(TIME, star.time_rows(fact_songplays(spark, data_dir)))


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after one pipeline run over all log and song files."""
    return star_run.count_table_rows(_build_warehouse(spark, data_dir))


def star_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    template: str = "log_data/{year}/{month}/",
    run_dates: Sequence[dt.date] = (dt.date(2025, 1, 1), dt.date(2025, 2, 1)),
) -> DataFrame:
    """Return table row counts after monthly runs that append facts and overwrite other tables."""
    warehouse = create_scratch_warehouse(spark)
    log_files, song_files = _restore_log_and_song_files(spark, data_dir)
    for run_date in run_dates:
        star_run.run_star(
            warehouse,
            replace(log_files, prefix=template),
            song_files,
            run_time=run_date,
        )
    return star_run.count_table_rows(warehouse)


def star_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the fact load, resume it, and return table row counts."""
    location = create_scratch_warehouse(spark).folder.uri
    sources = _restore_log_and_song_files(spark, data_dir)
    star_run.run_star(
        Warehouse(spark, location), *sources, run_id="nightly", stop_after="fact"
    )
    reopened_warehouse = Warehouse(spark, location)
    star_run.run_star(reopened_warehouse, *sources, run_id="nightly")
    return star_run.count_table_rows(reopened_warehouse)


def star_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and count the fact rows each dimension join would drop or duplicate."""
    return star_run.audit_dimension_joins(_build_warehouse(spark, data_dir))


def star_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and count rejected rows by table and reason."""
    return star_run.summarize_quarantine(_build_warehouse(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, repair and replay quarantined log records twice, and report outcomes."""
    warehouse = create_scratch_warehouse(spark)
    # The non-empty check can fail if every play was quarantined, which replay is meant to fix.
    with suppress(EmptyTableError):
        star_run.run_star(warehouse, *_restore_log_and_song_files(spark, data_dir))
    recovery.replay_quarantine(warehouse)
    return (
        recovery.replay_quarantine(warehouse)
        .read()
        .select(*recovery.REPLAY_REPORT_TYPES)
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts of all seven tables after staging the catalog and rerunning creation."""
    warehouse = create_scratch_warehouse(spark)
    tables = star_run.create_tables(warehouse)
    tables["staging_songs"].load(dataset(spark, data_dir, "song_catalog"))
    star_run.create_tables(warehouse)
    return star_run.count_table_rows(warehouse)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-empty check results for three source datasets and two tables not yet loaded."""
    warehouse = create_scratch_warehouse(spark)
    return row_counts(
        {
            "listen_events": dataset(spark, data_dir, "listen_events"),
            "song_catalog": dataset(spark, data_dir, "song_catalog"),
            "songplays": warehouse.create(SONGPLAYS).read(),
            "arrivals": dataset(spark, data_dir, "arrivals"),
            "users": warehouse.create(USERS).read(),
        }
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each catalog row to the `songs` schema and add its rejection reason, if any."""
    catalog_df = dataset(spark, data_dir, "song_catalog")
    source_df = catalog_df.select("song_id", "title", "artist_id", "year", "duration")
    return conform(source_df, SONGS).drop("raw_record")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary key and NOT NULL violations the five star schema tables would have."""
    return star.audit_star_constraints(*load_events_and_catalog(spark, data_dir))


def star_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table with exactly one row per fact row."""
    return star.denormalize_plays(*load_events_and_catalog(spark, data_dir))
