"""The warehouse ETL job: load JSON logs and song files into a validated star schema."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.conform import conform
from starloom.operators.frames import union_all
from starloom.operators.quality import audit_foreign_key, require_non_empty, row_counts
from starloom.plans import star
from starloom.plans.star_tables import ALL_TABLES, EVENT_FEED, SONG_FEED, STAR_TABLES
from starloom.session import LOAD_SETTINGS, default_settings
from starloom.sources.files import FileSet
from starloom.sources.json_records import read_path_file, read_records
from starloom.warehouse import Mode, StoredTable, Warehouse

log = logging.getLogger(__name__)

# Tables within a phase are independent of each other and are loaded concurrently.
PHASES = {
    "staging": ("staging_events", "staging_songs"),
    "fact": ("songplays",),
    "dimensions": ("users", "songs", "artists", "time"),
}

# The builder function and input tables for each star table.
_TABLE_BUILDERS = {
    "songplays": (star.songplay_rows, ["staging_events", "staging_songs"]),
    "users": (star.user_rows, ["staging_events"]),
    "songs": (star.song_rows, ["staging_songs"]),
    "artists": (star.artist_rows, ["staging_songs"]),
    "time": (star.time_rows, ["songplays"]),
}

# The fact table's foreign key to each dimension.
_DIMENSION_JOIN_KEYS = {
    "users": "userid",
    "songs": "songid",
    "artists": "artistid",
    "time": "start_time",
}


def create_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Create any of the seven tables that don't exist. Existing tables keep their rows."""
    return {spec.name: warehouse.create(spec) for spec in ALL_TABLES}


def run_star(
    warehouse: Warehouse,
    logs: FileSet,
    songs: FileSet,
    *,
    run_time: dt.date | None = None,
    run_id: str | None = None,
    path_file: str | None = None,
    strict: bool = False,
    rebuild_time: bool = True,
    stop_after: str | None = None,
) -> None:
    """Stage both feeds, append fact rows, overwrite the dimensions, and check for empty tables.

    `run_time` fills in the prefix templates of `logs` and `songs` and sets the default `run_id`.
    Every load is stored under the run ID, so a rerun skips the loads that already completed.
    `path_file` overrides the built-in JSON paths of the logs. With `strict`, an invalid record
    fails the run instead of being quarantined. `stop_after` ends the run after one of PHASES.

    `time` is the only table whose load cost grows with the full history. If only this job writes
    the fact table, `rebuild_time=False` gives the same result by appending just this run's rows.

    Raises FileNotFoundError, before any table changes, if a prefix matches no files, and
    EmptyTableError if a star table ends up empty.
    """
    if stop_after is not None and stop_after not in PHASES:
        raise ValueError(f"stop_after must be one of {', '.join(PHASES)}")
    if run_time is not None:
        logs = logs.for_run(run_time)
        songs = songs.for_run(run_time)
    run_id = run_id or (
        f"{run_time:%Y%m%dT%H%M%S}" if run_time else uuid.uuid4().hex[:12]
    )
    spark = warehouse.spark
    log_feed = EVENT_FEED
    if path_file:
        log_feed = replace(EVENT_FEED, paths=read_path_file(spark, path_file))
    feeds = {"staging_events": (logs, log_feed), "staging_songs": (songs, SONG_FEED)}
    tables = create_tables(warehouse)
    append_tables = {"songplays"} if rebuild_time else {"songplays", "time"}

    def read_input(name: str) -> DataFrame:
        # Read this run's own load: a later run may have overwritten it since this one stopped.
        read_full_table = name == "songplays" and rebuild_time
        return (
            tables[name].read() if read_full_table else tables[name].read_load(run_id)
        )

    def load_table(name: str) -> None:
        if name in feeds:
            conformed_df = read_records(spark, *feeds[name])
        else:
            builder, input_tables = _TABLE_BUILDERS[name]
            conformed_df = conform(
                builder(*map(read_input, input_tables)), tables[name].spec
            )
        mode = Mode.APPEND if name in append_tables else Mode.REPLACE
        tables[name].store(conformed_df, mode, load_id=run_id, strict=strict)

    completed = {name for name, table in tables.items() if table.has_load(run_id)}
    if completed:
        log.info("run %s has already loaded %s", run_id, ", ".join(sorted(completed)))
    for name in feeds.keys() - completed:
        feeds[name][0].require_files(spark)
    for phase, names in PHASES.items():
        # Apply settings once for all threads, so the first to finish can't reset them for the rest.
        with default_settings(spark, LOAD_SETTINGS):
            run_concurrently(
                spark, load_table, [name for name in names if name not in completed]
            )
        if phase == stop_after:
            return
    require_non_empty({spec.name: tables[spec.name].read() for spec in STAR_TABLES})


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, row_count) for each of the seven tables."""
    tables = {spec.name: warehouse.table(spec.name).read() for spec in ALL_TABLES}
    return row_counts(tables).select("table_name", "row_count")


def audit_dimension_joins(warehouse: Warehouse) -> DataFrame:
    """Report, per dimension, the stored fact rows that a join would drop or duplicate."""
    fact_df = warehouse.table("songplays").read()

    def audit_dimension(name: str) -> DataFrame:
        audit = audit_foreign_key(
            fact_df, warehouse.table(name).read(), _DIMENSION_JOIN_KEYS[name]
        )
        return audit.select(F.lit(name).alias("dimension"), "*")

    return union_all(map(audit_dimension, _DIMENSION_JOIN_KEYS))


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, problem, problem_column, row_count) for all tables' quarantined rows."""
    quarantined_df = union_all(
        warehouse.table(name)
        .quarantine()
        .select(F.lit(name).alias("table_name"), "problem", "problem_column")
        for name in warehouse.table_names()
    )
    return quarantined_df.groupBy(*quarantined_df.columns).agg(
        F.count("*").alias("row_count")
    )
