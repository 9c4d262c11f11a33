"""Maintain the songplays fact table: handle duplicate batches and late-arriving events and songs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import date_of, within_days
from starloom.operators.conform import accepted, conform, rejected
from starloom.operators.frames import union_all
from starloom.operators.joins import salted_join
from starloom.operators.merge import append_new_keys, partition_row_counts
from starloom.operators.ranking import least_per_key
from starloom.plans import star
from starloom.plans.star_tables import SONGPLAYS, INTEGRAL_DECIMAL
from starloom.schema import MAX_TEXT_LENGTH, Field
from starloom.scratch import materialize
from starloom.warehouse import Mode, StoredTable

DAILY_SONGPLAYS = replace(
    SONGPLAYS,
    fields=(*SONGPLAYS.fields, Field("play_date", "date")),
    partition_by="play_date",
)

# Unmatched plays retain their join key, so they can be rematched without rereading the logs.
REMATCHABLE_SONGPLAYS = replace(
    DAILY_SONGPLAYS,
    fields=(
        *DAILY_SONGPLAYS.fields,
        Field("open_song", "string"),
        Field("open_artist", "string"),
        Field("open_length", INTEGRAL_DECIMAL),
        Field("matched_late", "boolean"),
    ),
)
_UNMATCHED_TRACK_COLUMNS = [f"open_{name}" for name in star.TRACK]

# Sort order for deduplicating a batch by playid: the first row in ascending order is kept.
_MERGE_ORDER = (
    "arrived_at",
    "songid",
    "artistid",
    "userid",
    "level",
    "location",
    "user_agent",
)


def _play_date() -> Column:
    return date_of(F.col("ts")).alias("play_date")


def deduplicate_fact(fact: StoredTable) -> None:
    """Undo a duplicate load by overwriting the table with its distinct rows."""
    fact.load(f"SELECT DISTINCT * FROM {fact.spec.name}", Mode.REPLACE, strict=True)


def build_daily_songplays(
    events: DataFrame, catalog: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Build fact rows with the DAILY_SONGPLAYS columns, followed by `extra_cols`."""
    return star.songplay_rows(events, catalog, _play_date(), *extra_cols)


def backfill_days(
    fact: StoredTable, events: DataFrame, catalog: DataFrame, is_new: Column
) -> list[dt.date]:
    """Rebuild each date partition that gains a fact row from new events, using all `events`.

    Returns the rebuilt dates. Other partitions are neither read nor written. The backfill is
    idempotent: rejected new rows are added to the quarantine only if not already there.
    """
    new_rows = materialize(
        conform(build_daily_songplays(events.filter(is_new), catalog), fact.spec)
    )
    days = sorted(partition_row_counts(accepted(new_rows), "play_date"))
    # A standalone range predicate on `ts` lets the scan skip events from other days.
    rebuilt = build_daily_songplays(
        events.filter(within_days(F.col("ts"), days)), catalog
    )
    # Quarantined rows are not stored in a date partition.
    rejects = rejected(new_rows).drop("play_date")
    new_rejects = rejects.exceptAll(fact.quarantine().select(*rejects.columns))
    rows = union_all([accepted(conform(rebuilt, fact.spec)), new_rejects])
    fact.store(rows, Mode.REPLACE_PARTITIONS)
    return days


def merge_plays(
    fact: StoredTable,
    events: DataFrame,
    catalog: DataFrame,
    *,
    load_id: str | None = None,
) -> None:
    """Insert one row for each playid in the batch that is not already in the fact table.

    Only a track's lowest (songid, artistid) match can survive deduplication, so the catalog is
    reduced to that match before the join. If a track has matches whose ids exceed the length
    limit, one of those is also kept so that validation rejects it.
    """
    id_too_long = (
        F.greatest(F.length("songid"), F.length("artistid"), F.lit(0)) > MAX_TEXT_LENGTH
    )
    tracks = star.prepare_catalog_for_join(catalog).withColumn("overlong", id_too_long)
    candidates = least_per_key(
        tracks, [*star.TRACK, "overlong"], ["songid", "artistid"]
    )
    rows = star.select_fact_columns(
        star.matched_plays(events, candidates), _play_date(), "arrived_at"
    )
    validated = conform(rows, fact.spec, keep=["arrived_at"])
    timestamped_plays = star.plays(events).withColumn("start_time", star.start_time())
    keys = timestamped_plays.select(star.play_id().alias("playid"), _play_date())
    append_new_keys(fact, validated, _MERGE_ORDER, keys=keys, load_id=load_id)


def build_rematchable_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows with the REMATCHABLE_SONGPLAYS columns."""
    matched = star.matched_plays(
        events, star.prepare_catalog_for_join(catalog, F.lit(True).alias("listed"))
    )
    unmatched_track_cols = [
        F.when(F.isnull("listed"), F.col(name)) for name in star.TRACK
    ]
    rows = star.select_fact_columns(
        matched, _play_date(), *unmatched_track_cols, F.lit(False)
    )
    return rows.toDF(*REMATCHABLE_SONGPLAYS.columns)


def rematch_plays(fact: StoredTable, new_songs: DataFrame) -> None:
    """Backfill the song and artist ids of unmatched plays from late-arriving songs.

    Each play takes only its lowest (songid, artistid) match, so the row count is preserved. Only
    partitions with a newly matched play are rewritten, and only their unmatched plays are joined.
    """
    tracks = star.prepare_catalog_for_join(new_songs).filter("songid IS NOT NULL")
    deduplicated = least_per_key(tracks, star.TRACK, ["songid", "artistid"])
    lookup = materialize(
        deduplicated.toDF(*_UNMATCHED_TRACK_COLUMNS, "new_songid", "new_artistid")
    )
    is_unmatched = F.col("open_song").isNotNull()
    unmatched = (
        fact.read()
        .filter(is_unmatched)
        .select(*_UNMATCHED_TRACK_COLUMNS, "play_date")
        .distinct()
    )
    affected = fact.read(
        partition_row_counts(
            unmatched.join(lookup, _UNMATCHED_TRACK_COLUMNS), "play_date"
        )
    )
    has_match = F.col("new_songid").isNotNull()
    joined = salted_join(
        affected.filter(is_unmatched),
        lookup,
        _UNMATCHED_TRACK_COLUMNS,
        spread_by=["playid"],
    )
    updated = joined.withColumns(
        {
            "songid": F.coalesce("new_songid", "songid"),
            "artistid": F.coalesce("new_artistid", "artistid"),
            "matched_late": F.col("matched_late") | has_match,
            **{
                name: F.when(~has_match, F.col(name))
                for name in _UNMATCHED_TRACK_COLUMNS
            },
        }
    )
    fact.store(
        union_all([affected.filter(~is_unmatched), updated]), Mode.REPLACE_PARTITIONS
    )
