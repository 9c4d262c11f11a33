"""Listening activity reports. Dates and hours are derived from `ts` in UTC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.clock import (
    HOUR_MS,
    date_of,
    millis_to_hour,
    timestamp_to_millis,
    millis_to_timestamp,
    weekday,
)
from starloom.functions.columns import total
from starloom.operators.frames import explode_records, having, union_all
from starloom.operators.graph import page_rank
from starloom.operators.joins import lookup_join, salted_join
from starloom.operators.ranking import top_n_per_key
from starloom.operators.sequences import transitions
from starloom.operators.sketches import distinct_estimate, distinct_sketch
from starloom.plans.star import (
    TRACK,
    is_play,
    prepare_catalog_for_join,
    matched_plays,
    prepare_plays_for_join,
    plays,
)
from starloom.schema import Field, TableSpec
from starloom.scratch import materialize

DAILY_LISTENERS = TableSpec(
    "daily_listeners",
    (Field("play_date", "date"), Field("plays", "bigint"), Field("sketch", "binary")),
)


def rank_weekly_top_songs(
    events: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` most played songs with play and distinct listener counts.

    Songs are ranked from per-track play counts. Distinct listener counts are not additive, so
    they are computed afterwards for the top songs only.
    """
    week = F.trunc(date_of(F.col("ts")), "week")
    play_events = prepare_plays_for_join(events, "ts").withColumn("week_start", week)
    songs = (
        prepare_catalog_for_join(catalog).select(*TRACK, "songid").dropna().distinct()
    )
    track_counts = play_events.groupBy("week_start", *TRACK).count()
    by_song = lookup_join(track_counts, songs, TRACK, "inner").groupBy(
        "week_start", "songid"
    )
    song_counts = by_song.agg(F.sum("count").alias("plays"))
    top_songs = top_n_per_key(
        song_counts, ["week_start"], [F.desc("plays"), "songid"], top_n
    )
    top_tracks = materialize(top_songs.join(songs, "songid"))
    return (
        salted_join(
            play_events,
            top_tracks,
            ["week_start", *TRACK],
            "inner",
            spread_by=["userid"],
        )
        .groupBy("week_start", "place", "songid", "plays")
        .agg(F.count_distinct("userid").alias("listeners"))
    )


def aggregate_plays_by_time(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and seconds played by weekday, hour and subscription level."""
    ts = F.col("ts")
    group_cols = [
        weekday(date_of(ts)).alias("weekday"),
        millis_to_hour(ts).alias("hour"),
        "level",
    ]
    grouped = plays(events, "ts").groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.sum("length").alias("play_seconds"),
    )


def artist_audience(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songs, plays, paid plays and listeners per catalog artist, including unplayed ones."""
    tracks = (
        prepare_catalog_for_join(catalog).select(*TRACK, "artistid").dropna().distinct()
    )
    plays_by_artist = matched_plays(events, tracks, "inner").groupBy("artistid")
    audience = plays_by_artist.agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_distinct("userid").alias("listeners"),
    )
    songs_by_artist = catalog.filter("artist_id IS NOT NULL").groupBy(
        F.col("artist_id").alias("artistid")
    )
    song_counts = songs_by_artist.agg(F.count_distinct("song_id").alias("songs"))
    return song_counts.join(audience, "artistid", "left").fillna(0)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return the start, end, event count, play count and last page of each user session."""
    by_session = having(events, "userid", "sessionid", "ts").groupBy(
        "userid", "sessionid"
    )
    return by_session.agg(
        millis_to_timestamp(F.min("ts")).alias("started_at"),
        millis_to_timestamp(F.max("ts")).alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_if(is_play()).alias("plays"),
        F.max(F.struct("ts", "iteminsession", "page")).page.alias("last_page"),
    )


def count_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active user counts over each trailing window, for every day with plays.

    On any date, a user is counted only through their most recent active day. Users are therefore
    aggregated by active day and the gap to their next one, and only these few counts are exploded
    across dates. Each user's window partition has one row per active day.
    """
    user_days = plays(events, "userid", "ts").select(
        "userid", date_of(F.col("ts")).alias("day")
    )
    next_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    gap_days = F.least(F.datediff(next_day, "day"), F.lit(max(window_days)))
    gap_counts = (
        user_days.distinct()
        .withColumn("pause", gap_days)
        .groupBy("day", "pause")
        .count()
    )
    return (
        gap_counts.withColumn("age", F.expr("explode(sequence(0, pause - 1))"))
        .groupBy(F.date_add("day", "age").alias("play_date"))
        .agg(
            F.min("age").alias("age"),
            *(
                total("count", F.col("age") < days).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .filter("age = 0")
        .drop("age")
    )


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build DAILY_LISTENERS rows. They are mergeable, so later batches can simply be appended."""
    by_day = plays(events, "userid", "ts").groupBy(
        date_of(F.col("ts")).alias("play_date")
    )
    return by_day.agg(
        F.count("*").alias("plays"), distinct_sketch("userid").alias("sketch")
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up DAILY_LISTENERS into exact plays and estimated listeners per day, week and month."""
    day = F.col("play_date")
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    periods = explode_records(
        {"grain": grain, "period_start": start} for grain, start in starts.items()
    )
    return (
        daily_sketches.select(periods, "plays", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            distinct_estimate("sketch").alias("listeners"),
        )
    )


def build_delivery_report(events: DataFrame, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Count duplicate rows, late rows and rows without an event time per arrival date."""
    arrival_date = F.col("arrived_at").cast("date").alias("arrival_date")
    delay_ms = timestamp_to_millis(F.col("arrived_at")) - F.col("ts")
    event_cols = [name for name in events.columns if name != "arrived_at"]
    deduplicated = events.groupBy(*event_cols).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    count_inputs = [
        events.select(arrival_date, delay_ms.alias("delay"), F.lit(True).alias("row")),
        deduplicated.select(arrival_date, F.lit(True).alias("original")),
    ]
    by_day = union_all(count_inputs).groupBy("arrival_date")
    return by_day.agg(
        F.count("row").alias("row_count"),
        (F.count("row") - F.count("original")).alias("repeated_rows"),
        F.count_if(F.col("delay") > late_after_ms).alias("late_rows"),
        F.max("delay").alias("max_delay_ms"),
        (F.count("row") - F.count("delay")).alias("undated_rows"),
    )


def compute_artist_pagerank(events: DataFrame) -> DataFrame:
    """Return (artist, score) from PageRank over artist-to-artist transitions within sessions."""
    play_events = plays(events, "userid", "sessionid", "ts", "artist")
    edges = materialize(
        transitions(play_events, ["userid", "sessionid"], "ts", "artist")
    )
    ranked = page_rank(play_events.select("artist").distinct(), edges)
    return ranked.withColumnRenamed("node", "artist")
