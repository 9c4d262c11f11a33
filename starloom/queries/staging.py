"""Queries that load source files into typed staging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import staging
from starloom.plans.arrivals import STAGING_AIRPORTS
from starloom.plans.star_tables import (
    EVENT_FEED,
    SONG_FEED,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from starloom.queries.datasets import dataset, restored, create_scratch_warehouse
from starloom.sources.archive import strip_byte_order_marks
from starloom.sources.files import FileSet
from starloom.sources.json_records import (
    JsonFeed,
    validate_records,
    read_path_file,
    write_path_file,
)


def stage_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `staging_events` from the JSON logs, mapping columns with a JSONPaths file."""
    warehouse = create_scratch_warehouse(spark)
    path_file = write_path_file(warehouse.folder, "event_paths.json", EVENT_FEED.paths)
    feed = JsonFeed(STAGING_EVENTS, read_path_file(spark, path_file))
    table = warehouse.create(STAGING_EVENTS)
    staging.stage_json(
        table, restored(spark, data_dir, "event_lines"), feed, allow_empty=True
    )
    return table.read()


def stage_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `staging_songs` from one JSON file per song, mapping columns by field name."""
    table = create_scratch_warehouse(spark).create(STAGING_SONGS)
    staging.stage_json(
        table, restored(spark, data_dir, "song_files"), SONG_FEED, allow_empty=True
    )
    return table.read()


def stage_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `staging_airports` from CSV files, mapping columns by position."""
    table = create_scratch_warehouse(spark).create(STAGING_AIRPORTS)
    files = restored(spark, data_dir, "airport_lines", header_lines=1)
    staging.stage_delimited(table, files, allow_empty=True)
    return table.read()


def stage_templated_prefix(
    spark: SparkSession,
    data_dir: str,
    template: str = "log_data/{year}/{month}/{day}",
    run_date: dt.date = dt.date(2025, 2, 1),
) -> DataFrame:
    """Stage only the logs under the prefix for `run_date`, with each record's source file key."""
    prefix = FileSet(data_dir, template).for_run(run_date).prefix
    log_files = restored(spark, data_dir, "event_lines", prefix=prefix)
    table = create_scratch_warehouse(spark).create(
        staging.with_file_key(STAGING_EVENTS)
    )
    staging.stage_json(table, log_files, EVENT_FEED, allow_empty=True)
    return table.read()


def stage_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `staging_events` after a rerun overwrites the first load."""
    log_files = restored(spark, data_dir, "event_lines")
    table = create_scratch_warehouse(spark).create(STAGING_EVENTS)
    for load_id in ("run", "rerun"):
        staging.stage_json(
            table, log_files, EVENT_FEED, load_id=load_id, allow_empty=True
        )
    return table.read()


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source location and reason for each JSON record rejected during staging."""
    songs_df = dataset(spark, data_dir, "song_files").withColumn("line_no", F.lit(1))
    validated_feeds = {
        "events": validate_records(
            strip_byte_order_marks(dataset(spark, data_dir, "event_lines")), EVENT_FEED
        ),
        "songs": validate_records(songs_df, SONG_FEED),
    }
    return (
        staging.record_rejects(create_scratch_warehouse(spark), validated_feeds)
        .read()
        .drop("raw_text")
    )


def stage_strict_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each log file, rejecting any file with an invalid record."""
    table = create_scratch_warehouse(spark).create(
        staging.with_file_key(STAGING_EVENTS)
    )
    lines_df = strip_byte_order_marks(dataset(spark, data_dir, "event_lines"))
    return staging.stage_valid_files(table, lines_df, EVENT_FEED)
