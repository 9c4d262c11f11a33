"""Catalog match rates, plus diagnostics and fuzzy matching for unmatched plays.

Plays are aggregated per track before the catalog join, so a hot key becomes a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import date_of
from starloom.functions.columns import any_of, total
from starloom.functions.text import normalize_text, composed
from starloom.operators.frames import expand_struct_once
from starloom.operators.joins import HotKeys, lookup_join, nearest_join, salted_join
from starloom.operators.sketches import heavy_hitters
from starloom.plans.star import (
    TRACK,
    count_catalog_matches,
    prepare_plays_for_join,
    plays,
    whole,
)


def count_plays_and_matches(
    play_events: DataFrame, catalog: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count `plays` by TRACK and `group_cols`, adding the track's catalog row count as `matches`."""
    counts = play_events.groupBy(*TRACK, *group_cols).agg(F.count("*").alias("plays"))
    return lookup_join(counts, count_catalog_matches(catalog), TRACK).fillna(
        {"matches": 0}
    )


def compute_daily_match_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each day's plays with zero, one or multiple matches, and the resulting fact rows."""
    day = date_of(F.col("ts")).alias("play_date")
    matches = F.col("matches")
    by_day = count_plays_and_matches(
        prepare_plays_for_join(events), catalog, day
    ).groupBy("play_date")
    return by_day.agg(
        total("plays").alias("plays"),
        total("plays", matches == 0).alias("unmatched"),
        total("plays", matches == 1).alias("matched_once"),
        total("plays", matches > 1).alias("matched_many"),
        total(F.col("plays") * F.greatest(matches, F.lit(1))).alias("joined_rows"),
        (total("plays", matches > 0) / total("plays")).alias("match_rate"),
    )


def unmatched_reasons(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return unmatched tracks with their play counts and a `reason` naming the mismatched column."""
    tracks = count_plays_and_matches(prepare_plays_for_join(events), catalog).filter(
        "matches = 0"
    )
    titles = catalog.selectExpr(
        "title AS song", "artist_name AS artist", "true AS title_known"
    )
    artists = catalog.selectExpr("artist_name AS artist", "true AS artist_known")
    tracks = lookup_join(tracks, titles.distinct(), ["song", "artist"])
    tracks = salted_join(
        tracks, artists.distinct(), ["artist"], hot=HotKeys(events, ["artist"])
    )
    reason = (
        F.when(any_of(map(F.isnull, TRACK)), "incomplete")
        .when(F.col("title_known"), "length")
        .when(F.col("artist_known"), "title")
        .otherwise("artist")
    )
    return tracks.select(*TRACK, reason.alias("reason"), "plays")


def find_fuzzy_matches(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: int = 2
) -> DataFrame:
    """Match unmatched tracks on normalized title and artist, choosing the closest duration.

    Ignores case, surrounding spaces and Unicode normalization form. Durations are compared with
    their fractional seconds.
    """

    def with_normalized_keys(
        df: DataFrame, title_col: str, artist_col: str
    ) -> DataFrame:
        normalized = F.struct(
            *(normalize_text(composed(F.col(name))) for name in (title_col, artist_col))
        )
        return df.select(
            "*", expand_struct_once(normalized).alias("plain_title", "plain_artist")
        )

    length_cols = {"seconds": F.col("length"), "length": whole("length")}
    play_events = plays(events, *TRACK).withColumns(length_cols)
    tracks = count_plays_and_matches(play_events, catalog, "seconds").filter(
        "matches = 0"
    )
    songs = catalog.withColumnsRenamed({"duration": "seconds", "song_id": "songid"})
    nearest = nearest_join(
        with_normalized_keys(tracks, "song", "artist"),
        with_normalized_keys(songs, "title", "artist_name"),
        on=["plain_title", "plain_artist"],
        position="seconds",
        tolerance=tolerance_seconds,
        value="songid",
    )
    gap = F.col("distance").cast(events.schema["length"].dataType).alias("gap_seconds")
    return nearest.withColumn("length", F.col("seconds")).select(
        *TRACK, "songid", gap, "plays"
    )


def find_hot_tracks(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the catalog join's hot keys: tracks with roughly `min_share` of all plays or more."""
    tracks = prepare_plays_for_join(events, *TRACK).select(*TRACK)
    return heavy_hitters(tracks, min_share).select(
        *TRACK, F.col("estimate").alias("plays_estimate")
    )
