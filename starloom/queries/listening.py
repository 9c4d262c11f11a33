"""Reports and models over the listening events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import listener_models, listening, matching, recommend
from starloom.queries.datasets import (
    dataset,
    load_events_and_catalog,
    create_scratch_warehouse,
)

# Models are trained on events before this cutoff and evaluated on later events.
CUTOFF_MS = int(dt.datetime(2025, 1, 1, tzinfo=dt.UTC).timestamp()) * 1000


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset(spark, data_dir, "listen_events")


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per day with zero, one or multiple catalog matches."""
    return matching.compute_daily_match_rate(*load_events_and_catalog(spark, data_dir))


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that have no catalog match, with the reason for each."""
    return matching.unmatched_reasons(*load_events_and_catalog(spark, data_dir))


def loose_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches for tracks that differ only in spelling or by up to two seconds."""
    return matching.find_fuzzy_matches(*load_events_and_catalog(spark, data_dir))


def hot_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that account for approximately 0.2% or more of all plays."""
    return matching.find_hot_tracks(_load_events(spark, data_dir))


def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played catalog songs of each week."""
    return listening.rank_weekly_top_songs(*load_events_and_catalog(spark, data_dir))


def artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs, plays and listeners of each catalog artist."""
    return listening.artist_audience(*load_events_and_catalog(spark, data_dir))


def plays_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by weekday and hour for free and paid users."""
    return listening.aggregate_plays_by_time(_load_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per user and session."""
    return listening.summarize_sessions(_load_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners for each day over rolling 1-, 7- and 28-day windows."""
    return listening.count_rolling_active_users(_load_events(spark, data_dir))


def listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, week and month from stored daily sketches."""
    sketch_table = create_scratch_warehouse(spark).create(listening.DAILY_LISTENERS)
    sketch_table.load(
        listening.build_daily_listener_sketches(_load_events(spark, data_dir))
    )
    return listening.estimate_listeners_by_period(sketch_table.read())


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate events per day."""
    return listening.build_delivery_report(_load_events(spark, data_dir))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return listening.compute_artist_pagerank(_load_events(spark, data_dir))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists per listener and flag those the listener later played."""
    return recommend.backtest_recommendations(_load_events(spark, data_dir), CUTOFF_MS)


def listener_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listener's churn risk and store the model's metrics on held-out users."""
    churn_result = listener_models.score_churn_risk(
        _load_events(spark, data_dir), CUTOFF_MS
    )
    listener_models.record_model_metrics(
        create_scratch_warehouse(spark), churn_result, CUTOFF_MS
    )
    return churn_result.scores


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return listener_models.listener_segments(_load_events(spark, data_dir))
