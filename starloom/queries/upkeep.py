"""Incremental loads into existing tables: appends, overwrites, merges and backfills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import accepted
from starloom.operators.merge import describe_changes
from starloom.operators.profile import count_rows, report_per_table
from starloom.plans import dimension_upkeep, fact_upkeep, space, star
from starloom.plans.star_tables import SONG_FEED, SONGPLAYS, SONGS, TIME, USERS
from starloom.queries.datasets import (
    dataset,
    load_events_and_catalog,
    restored,
    create_scratch_warehouse,
)
from starloom.schema import TableSpec
from starloom.sources.json_records import validate_records, read_records
from starloom.streaming.replay import deliveries
from starloom.warehouse import Mode

NEW_YEAR = "2025-01-01"
_USER_COLUMNS = ("userid", "firstname", "lastname", "gender", "level")
_FACT_COLUMNS = (
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
    "ts",
    *star.TRACK,
)


def _arrived_since(day: str) -> Column:
    return F.col("arrived_at") >= F.lit(day).cast("timestamp_ntz")


def _split_plays_into_batches(events: DataFrame, *columns: str) -> list[DataFrame]:
    return deliveries(star.plays(events).select("arrived_at", "page", *columns))


def load_fact_append(
    spark: SparkSession,
    data_dir: str,
    first_until: str = NEW_YEAR,
    second_from: str = "2024-12-25",
) -> DataFrame:
    """Append two arrival-time ranges to the fact table. Rows in the overlap are duplicated."""
    events, catalog = load_events_and_catalog(spark, data_dir)
    fact = create_scratch_warehouse(spark).create(SONGPLAYS)
    for arrival_filter in (~_arrived_since(first_until), _arrived_since(second_from)):
        fact.load(
            star.songplay_rows(events.filter(arrival_filter), catalog), Mode.APPEND
        )
    return fact.read()


def load_dim_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly batches to `users` without deduplicating against existing rows."""
    users = create_scratch_warehouse(spark).create(USERS)
    for batch_df in _split_plays_into_batches(
        dataset(spark, data_dir, "listen_events"), *_USER_COLUMNS
    ):
        users.load(star.user_rows(batch_df), Mode.APPEND)
    return users.read()


def load_dim_replace(
    spark: SparkSession, data_dir: str, cutoff: str = NEW_YEAR
) -> DataFrame:
    """Load `users`, then overwrite it with the records that arrived on or after the cutoff."""
    events = dataset(spark, data_dir, "listen_events")
    users = create_scratch_warehouse(spark).create(USERS)
    for arrival_filter in (~_arrived_since(cutoff), _arrived_since(cutoff)):
        users.load(star.user_rows(events.filter(arrival_filter)), Mode.REPLACE)
    return users.read()


def truncate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and columns of `arrivals` after a load, a truncate and a reload."""
    arrivals = dataset(spark, data_dir, "arrivals")
    table = create_scratch_warehouse(spark).create(
        TableSpec.of_types("arrivals", dict(arrivals.dtypes))
    )
    table.load(arrivals)
    snapshots = {"loaded": table.read()}
    table.truncate()
    snapshots["emptied"] = table.read()
    table.load(arrivals)
    snapshots["reloaded"] = table.read()

    def summarize(df: DataFrame) -> DataFrame:
        return count_rows(df).withColumn("column_names", F.lit(",".join(df.columns)))

    return report_per_table(snapshots, summarize, label="phase")


def fact_backfill_days(
    spark: SparkSession, data_dir: str, cutoff: str = NEW_YEAR
) -> DataFrame:
    """Report daily fact row counts before and after backfilling arrivals since the cutoff."""
    events, catalog = load_events_and_catalog(spark, data_dir)
    fact = create_scratch_warehouse(spark).create(fact_upkeep.DAILY_SONGPLAYS)
    fact.load(
        fact_upkeep.build_daily_songplays(
            events.filter(~_arrived_since(cutoff)), catalog
        )
    )
    counts_before = (
        fact.read().groupBy("play_date").agg(F.count("*").alias("rows_before"))
    )
    rebuilt_dates = fact_upkeep.backfill_days(
        fact, events, catalog, _arrived_since(cutoff)
    )
    counts_after = (
        fact.read().groupBy("play_date").agg(F.count("*").alias("rows_after"))
    )
    daily_counts = counts_before.join(counts_after, "play_date", "right").fillna(0)
    return daily_counts.withColumn("rebuilt", F.col("play_date").isin(rebuilt_dates))


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly batches into the fact table, one row per playid, replaying the last batch."""
    events, catalog = load_events_and_catalog(spark, data_dir)
    fact = create_scratch_warehouse(spark).create(fact_upkeep.DAILY_SONGPLAYS)
    monthly_batches = _split_plays_into_batches(events, *_FACT_COLUMNS)
    for batch_df in monthly_batches + monthly_batches[-1:]:
        fact_upkeep.merge_plays(fact, batch_df, catalog)
    return fact.read().select(*SONGPLAYS.columns)


def fact_rematch_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays whose song and artist ids were resolved from late-arriving song files."""
    fact = create_scratch_warehouse(spark).create(fact_upkeep.REMATCHABLE_SONGPLAYS)
    fact.load(
        fact_upkeep.build_rematchable_songplays(
            *load_events_and_catalog(spark, data_dir)
        )
    )
    new_songs = accepted(
        validate_records(dataset(spark, data_dir, "song_files"), SONG_FEED)
    )
    fact_upkeep.rematch_plays(fact, new_songs)
    rematched = fact.read().filter("matched_late")
    return rematched.select("playid", "start_time", "userid", "songid", "artistid")


def warehouse_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly batches, then report row counts and file counts before and after a vacuum.

    The first week's append is retried after the vacuum and is still recognized as committed.
    """
    events, catalog = load_events_and_catalog(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    staging = warehouse.create(TableSpec.of_types("staging", dict(events.dtypes)))
    fact = warehouse.create(SONGPLAYS)
    time_dim = warehouse.create(TIME)
    weekly_batches = deliveries(events, "week")
    for batch_id, batch_df in enumerate(weekly_batches):
        staging.store(batch_df, Mode.REPLACE)
        fact.load(
            star.songplay_rows(staging.read(), catalog), load_id=f"week-{batch_id}"
        )
        time_dim.store(star.time_rows(fact.read()), Mode.REPLACE)
    staging.truncate()
    parts = {
        table.spec.name: space.TablePart(table) for table in (staging, fact, time_dim)
    }
    parts["quarantine"] = space.TablePart(fact, quarantined=True)
    files_before = {name: part.count_files() for name, part in parts.items()}
    warehouse.reclaim()
    if weekly_batches:
        fact.load(star.songplay_rows(weekly_batches[0], catalog), load_id="week-0")
    return space.build_storage_report(parts, files_before)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches and return the current record for each user."""
    users = create_scratch_warehouse(spark).create(dimension_upkeep.CURRENT_USERS)
    events = dataset(spark, data_dir, "listen_events")
    for batch_df in _split_plays_into_batches(events, *_USER_COLUMNS, "ts"):
        dimension_upkeep.upsert_users(users, batch_df)
    return users.read()


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new song files and return one row per song with its merge action."""
    songs = create_scratch_warehouse(spark).create(SONGS)
    dimension_upkeep.seed_songs(songs, dataset(spark, data_dir, "song_catalog"))
    before_df = songs.read()
    records = read_records(spark, restored(spark, data_dir, "song_files"), SONG_FEED)
    arrival_times = dataset(spark, data_dir, "song_files").select(
        "file_key", "arrived_at"
    )
    dimension_upkeep.upsert_songs(songs, records.join(arrival_times, "file_key"))
    return describe_changes(before_df, songs.read(), SONGS.key)


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the SCD Type 2 history of each user's subscription level."""
    history = create_scratch_warehouse(spark).create(dimension_upkeep.USER_LEVELS)
    events = dataset(spark, data_dir, "listen_events")
    history.load(dimension_upkeep.build_level_history(events), Mode.REPLACE)
    return history.read()


def artists_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the artist dimension, keeping each artist's most frequent record."""
    return dimension_upkeep.deduplicate_artists(
        dataset(spark, data_dir, "song_catalog")
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names to identify merge candidates."""
    return dimension_upkeep.artist_identity_groups(
        dataset(spark, data_dir, "song_catalog")
    )
