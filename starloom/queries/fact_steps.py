"""One query for each transformation step from an event to a fact row and its calendar fields.

Use them to find which step produces an unexpected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.clock import calendar_fields
from starloom.functions.text import concat_as_string
from starloom.plans import star
from starloom.queries.datasets import dataset, load_events_and_catalog


def _load_events_with_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset(spark, data_dir, "listen_events").withColumn(
        "start_time", star.start_time()
    )


def _extract_calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    field = calendar_fields(F.col("start_time"))[name]
    return _load_events_with_start_time(spark, data_dir).select(
        "start_time", field.alias(name)
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to song plays."""
    return star.plays(dataset(spark, data_dir, "listen_events"))


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with `start_time` added as the first column."""
    return filter_equals(spark, data_dir).select(
        star.start_time().alias("start_time"), "*"
    )


def left_join_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join plays to the catalog on the track columns. Unmatched plays get null IDs."""
    events, catalog = load_events_and_catalog(spark, data_dir)
    matched_df = star.matched_plays(events, star.prepare_catalog_for_join(catalog))
    return matched_df.select("sessionid", "ts", *star.TRACK, "songid", "artistid")


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project matched plays to the fact table's column names, before validation."""
    return star.songplay_rows(*load_events_and_catalog(spark, data_dir))


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user records from plays, before validation."""
    return star.user_rows(dataset(spark, data_dir, "listen_events"))


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's epoch milliseconds and its timestamp truncated to the second."""
    return _load_events_with_start_time(spark, data_dir).select("ts", "start_time")


def concat_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the string that is hashed to produce each event's surrogate key."""
    key_text = concat_as_string(F.col("sessionid"), F.col("start_time")).alias(
        "key_text"
    )
    return _load_events_with_start_time(spark, data_dir).select(
        "sessionid", "start_time", key_text
    )


def md5_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's MD5 surrogate key."""
    playid = star.play_id().alias("playid")
    return _load_events_with_start_time(spark, data_dir).select(
        "sessionid", "start_time", playid
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's hour, 0 to 23."""
    return _extract_calendar_field(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's day of the month."""
    return _extract_calendar_field(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's ISO week."""
    return _extract_calendar_field(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's month, 1 to 12."""
    return _extract_calendar_field(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's calendar year, which can differ from its ISO week year near New Year."""
    return _extract_calendar_field(spark, data_dir, "year")


def extract_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's day of the week, 0 (Sunday) to 6 (Saturday)."""
    return _extract_calendar_field(spark, data_dir, "weekday")
