"""Build the fact and dimension tables of the listening star schema from events and a song catalog.

Events and catalog have the columns of the two staging tables, but their decimals may not be
rounded yet. A *track* is the join key: song title, artist name and length rounded to seconds.
A play *matches* the catalog rows with exactly the same track.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import (
    SECOND_MS,
    calendar_fields,
    millis_to_timestamp,
    weekday,
)
from starloom.functions.text import surrogate_key
from starloom.operators.conform import accepted, conform
from starloom.operators.frames import having, union_all
from starloom.operators.joins import HotKeys, salted_join
from starloom.operators.quality import audit_constraints
from starloom.plans.star_tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    INTEGRAL_DECIMAL,
)
from starloom.scratch import materialize

PLAY_PAGE = "NextSong"
TRACK = ["song", "artist", "length"]

# The fact table spec keyed on the columns that `playid` hashes, for reports that don't need it.
_UNHASHED_FACT = replace(
    SONGPLAYS,
    fields=tuple(
        replace(field, required=True) if field.name == "sessionid" else field
        for field in SONGPLAYS.fields
        if field.name != "playid"
    ),
    key=("sessionid", "start_time"),
)


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Filter events to plays with no nulls in `required_columns`."""
    return having(events.filter(is_play()), *required_columns)


def whole(name: str) -> Column:
    """Round a decimal column to the nearest integer, with ties rounded away from zero."""
    return F.col(name).cast(INTEGRAL_DECIMAL)


def start_time() -> Column:
    """Return the event timestamp truncated to the second."""
    return millis_to_timestamp(F.col("ts"), SECOND_MS)


def play_id() -> Column:
    """Return a play's surrogate key, a hash of `sessionid` and `start_time`."""
    return surrogate_key(F.col("sessionid"), F.col("start_time"))


def prepare_plays_for_join(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return plays with `length` rounded to seconds, ready to join on TRACK."""
    return plays(events, *required_columns).withColumn("length", whole("length"))


def prepare_catalog_for_join(catalog: DataFrame, *also: Column | str) -> DataFrame:
    """Select TRACK, songid, artistid and `also` from catalog rows with non-null join keys."""
    tracks = catalog.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        whole("duration").alias("length"),
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        *also,
    )
    return having(tracks, *TRACK)


def count_catalog_matches(catalog: DataFrame) -> DataFrame:
    """Count the catalog rows per TRACK as `matches`."""
    return (
        prepare_catalog_for_join(catalog)
        .groupBy(*TRACK)
        .agg(F.count("*").alias("matches"))
    )


def matched_plays(events: DataFrame, tracks: DataFrame, how: str = "left") -> DataFrame:
    """Join plays to `tracks`, one row per match, salting popular songs to handle skew."""
    return salted_join(
        prepare_plays_for_join(events), tracks, TRACK, how, spread_by=["ts"]
    )


def select_fact_columns(matched_df: DataFrame, *also: Column | str) -> DataFrame:
    """Project matched plays to the `songplays` columns, followed by `also`."""
    timestamped_df = matched_df.withColumn("start_time", start_time())
    fact_df = timestamped_df.withColumns(
        {"playid": play_id(), "user_agent": F.col("useragent")}
    )
    return fact_df.select(*SONGPLAYS.columns, *also)


def songplay_rows(
    events: DataFrame, catalog: DataFrame, *also: Column | str
) -> DataFrame:
    """Build fact rows by left joining plays to the catalog for their song and artist IDs."""
    return select_fact_columns(
        matched_plays(events, prepare_catalog_for_join(catalog)), *also
    )


def select_valid_facts_without_playid(fact_rows: DataFrame) -> DataFrame:
    """Return fact rows that pass load validation, dropping `playid` to avoid the hashing cost."""
    extra_columns = [
        name for name in fact_rows.columns if name not in SONGPLAYS.columns
    ]
    return accepted(
        conform(fact_rows.drop("playid"), _UNHASHED_FACT, keep=extra_columns)
    )


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user records from plays. A change of level or name adds a row."""
    users_df = plays(events).select(
        "userid", "firstname", "lastname", "gender", "level"
    )
    return users_df.distinct().toDF(*USERS.columns)


def select_song_columns(catalog: DataFrame, *also: str) -> DataFrame:
    """Project the catalog to the `songs` columns, followed by `also`."""
    songs_df = catalog.select(
        "song_id", "title", "artist_id", "year", whole("duration"), *also
    )
    return songs_df.toDF(*SONGS.columns, *also)


def song_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct song records."""
    return select_song_columns(catalog).distinct()


def select_artist_columns(catalog: DataFrame) -> DataFrame:
    """Project the catalog to the `artists` columns."""
    coordinates = [whole("artist_latitude"), whole("artist_longitude")]
    artists_df = catalog.select(
        "artist_id", "artist_name", "artist_location", *coordinates
    )
    return artists_df.toDF(*ARTISTS.columns)


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct artist records. An artist may have more than one."""
    return select_artist_columns(catalog).distinct()


def time_rows(songplays: DataFrame) -> DataFrame:
    """Derive calendar fields for every fact row. Plays in the same second produce duplicates."""
    return songplays.select("start_time").withColumns(
        calendar_fields(F.col("start_time"))
    )


def audit_star_constraints(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report key and not-null violations in the five star tables before validation.

    A play with multiple matches is weighted by its match count to avoid join fan-out.
    """
    fact_df = matched_plays(events, count_catalog_matches(catalog)).withColumns(
        {"start_time": start_time(), "copies": F.coalesce("matches", F.lit(1))}
    )
    return union_all(
        [
            audit_constraints(fact_df, _UNHASHED_FACT, "copies"),
            audit_constraints(user_rows(events), USERS),
            audit_constraints(song_rows(catalog), SONGS),
            audit_constraints(artist_rows(catalog), ARTISTS),
            audit_constraints(fact_df, TIME, "copies"),
        ]
    )


def denormalize_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one wide row per valid fact row, with user gender, song title and artist name.

    If an ID has conflicting values, the minimum is used so that the joins don't duplicate plays.
    Titles and names are joined to the catalog first, saving two joins on the much larger fact.
    """
    titles = catalog.groupBy("song_id").agg(F.min("title").alias("song_title"))
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    # min() on strings uses a sort aggregate, so shrink its input with a hash-based distinct first.
    user_genders = plays(events, "userid").select("userid", "gender").distinct()
    genders = (
        materialize(user_genders).groupBy("userid").agg(F.min("gender").alias("gender"))
    )
    enriched = salted_join(catalog, titles, ["song_id"])
    enriched = salted_join(
        enriched, names, ["artist_id"], hot=HotKeys(catalog, ["artist_id"])
    )
    label_cols = ["song_title", "name"]
    matched_df = matched_plays(
        events, materialize(prepare_catalog_for_join(enriched, *label_cols))
    )
    fact_df = select_valid_facts_without_playid(
        select_fact_columns(matched_df, *label_cols)
    )
    hot_users = HotKeys(events, ["userid"])
    wide_df = salted_join(
        fact_df, genders, ["userid"], spread_by=["start_time"], hot=hot_users
    )
    return wide_df.select(
        "userid",
        "start_time",
        weekday(F.col("start_time")).cast("string").alias("weekday"),
        "songid",
        "artistid",
        "gender",
        F.col("song_title").alias("title"),
        F.col("name").alias("artist_name"),
    )
