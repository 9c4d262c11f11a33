"""Maintain dimension tables with unique keys: one current row per id, or one row per period."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import millis_to_timestamp
from starloom.functions.text import normalize_text
from starloom.operators.conform import CHECK_COLUMNS, conform
from starloom.operators.graph import connected_components
from starloom.operators.joins import HotKeys, salted_join
from starloom.operators.merge import upsert
from starloom.operators.ranking import min_struct
from starloom.operators.sequences import build_value_history
from starloom.plans import star
from starloom.plans.star_tables import ARTISTS, USERS
from starloom.schema import Field, TableSpec
from starloom.warehouse import StoredTable

CURRENT_USERS = replace(
    USERS,
    name="current_users",
    fields=(*USERS.fields, Field("last_ts", "bigint", required=True)),
)

USER_LEVELS = TableSpec(
    "user_levels",
    (
        Field("userid", "bigint", required=True),
        Field("version", "int", required=True),
        Field("level", "string", required=True),
        Field("valid_from", "timestamp_ntz", required=True),
        Field("valid_to", "timestamp_ntz"),
        Field("is_current", "boolean", required=True),
    ),
    key=("userid", "version"),
)


def upsert_users(
    users_table: StoredTable, events_df: DataFrame, *, load_id: str | None = None
) -> None:
    """Upsert each user into CURRENT_USERS from their latest play, regardless of arrival order."""
    updates_df = star.plays(events_df).select(
        "userid", "firstname", "lastname", "gender", "level", "ts"
    )
    order_by = ["last_ts", "level", "first_name", "last_name", "gender"]
    upsert(
        users_table, conform(updates_df, users_table.spec), order_by, load_id=load_id
    )


def build_level_history(events_df: DataFrame) -> DataFrame:
    """Build the USER_LEVELS rows (SCD Type 2), one per user and subscription level period."""
    history_df = build_value_history(star.plays(events_df), ["userid"], "ts", "level")
    return history_df.withColumns(
        {
            "valid_from": millis_to_timestamp(F.col("valid_from")),
            "valid_to": millis_to_timestamp(F.col("valid_to")),
            "is_current": F.isnull("valid_to"),
        }
    )


def seed_songs(songs_table: StoredTable, catalog: DataFrame) -> None:
    """Seed the song dimension with one row per song, by latest year and then longest duration."""
    validated_df = conform(star.select_song_columns(catalog), songs_table.spec)
    upsert(songs_table, validated_df, ["year", "duration", "title", "artistid"])


def upsert_songs(
    songs_table: StoredTable, updates_df: DataFrame, *, load_id: str | None = None
) -> None:
    """Upsert each song from the most recently delivered file that contains it.

    `updates_df` is a validated DataFrame of song records with `arrived_at` and `file_key`. Stored
    rows have no arrival time, so incoming rows always take precedence.
    """
    order_by = ["arrived_at", "file_key"]
    passthrough_cols = [*order_by, *CHECK_COLUMNS]
    validated_df = conform(
        star.select_song_columns(updates_df, *passthrough_cols),
        songs_table.spec,
        keep=passthrough_cols,
    )
    upsert(songs_table, validated_df, order_by, load_id=load_id)


def deduplicate_artists(catalog: DataFrame) -> DataFrame:
    """Keep each artist's most frequent attribute combination; `descriptions` counts variants."""
    attribute_cols = ARTISTS.columns[1:]
    artists_df = star.select_artist_columns(catalog).filter("artistid IS NOT NULL")
    variants_df = artists_df.groupBy(*ARTISTS.columns).agg(
        (-F.count("*")).alias("rarity")
    )
    most_frequent_df = variants_df.groupBy("artistid").agg(
        min_struct(["rarity", *attribute_cols]).alias("best"),
        F.count("*").alias("descriptions"),
    )
    return most_frequent_df.select(
        "artistid", *(f"best.{name}" for name in attribute_cols), "descriptions"
    )


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Return (artistid, group_id, group_size), grouping ids transitively linked by shared names.

    Each id is linked only to the minimum id with the same name, so a common name produces one edge
    per id instead of one per pair.
    """
    artists_df = catalog.select(F.col("artist_id").alias("node"), "artist_name").dropna(
        subset="node"
    )
    names_df = artists_df.select(
        "node", normalize_text(F.col("artist_name")).alias("name")
    )
    names_df = names_df.filter("name <> ''")
    min_ids_df = names_df.groupBy("name").agg(F.min("node").alias("anchor"))
    edges_df = salted_join(names_df, min_ids_df, ["name"], spread_by=["node"]).select(
        "node", "anchor"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "component", "group_id"
    )
    members_df = (
        artists_df.select("node").distinct().join(components_df, "node", "left")
    )
    members_df = members_df.selectExpr(
        "node AS artistid", "coalesce(group_id, node) AS group_id"
    )
    non_root_counts_df = components_df.groupBy("group_id").count()
    joined_df = salted_join(
        members_df,
        non_root_counts_df,
        ["group_id"],
        hot=HotKeys(components_df, ["group_id"]),
    )
    return joined_df.selectExpr(
        "artistid", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )
