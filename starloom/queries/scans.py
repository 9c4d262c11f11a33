"""Exploratory scans of raw source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.operators import profile
from starloom.operators.frames import union_all
from starloom.operators.inference import with_inferred_types
from starloom.plans.arrivals import STAGING_AIRPORTS
from starloom.plans.revenue import PAYMENT_DIALECT, PAYMENTS
from starloom.plans.staging import read_sas_records
from starloom.plans.star_tables import EVENT_FEED, SONG_FEED
from starloom.queries.datasets import (
    SCHEMAS,
    dataset,
    restored,
    create_scratch_warehouse,
)
from starloom.sources.delimited import Dialect, read_text_columns
from starloom.sources.files import read_whole_files
from starloom.sources.json_records import profile_keys
from starloom.sources.labels import remove_tabs


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment files as comma-separated with no header and return the first column."""
    files = restored(spark, data_dir, "payment_lines")
    return read_text_columns(
        spark, files, Dialect(header_lines=0), expected=["_c0"]
    ).select("_c0")


def csv_scan_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport files as string columns, taking column names from the headers."""
    files = restored(spark, data_dir, "airport_lines", header_lines=1)
    return read_text_columns(spark, files, expected=STAGING_AIRPORTS.columns)


def csv_scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-separated payment files as string columns."""
    files = restored(spark, data_dir, "payment_lines", header_lines=1)
    return read_text_columns(spark, files, PAYMENT_DIALECT, expected=PAYMENTS.columns)


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport files with inferred column types."""
    return with_inferred_types(csv_scan_header(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schemas of the airport and payment files, inferred from all rows."""
    readers = {"airports": csv_scan_header, "payments": csv_scan_delimited}

    def read_with_inferred_types(name: str) -> DataFrame:
        return with_inferred_types(readers[name](spark, data_dir))

    typed_dfs = dict(
        zip(readers, run_concurrently(spark, read_with_inferred_types, readers))
    )
    return profile.report_per_table(typed_dfs, profile.describe_schema, label="dataset")


def airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the airport files: types, nulls, distinct values and duplicates."""
    return profile.text_profile(csv_scan_header(spark, data_dir))


def distinct_count_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct airport types."""
    return profile.distinct_counts(csv_scan_header(spark, data_dir).select("type"))


def sas7bdat_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sas7bdat arrival files, recording unreadable files in a separate table."""
    files = restored(spark, data_dir, "arrival_files")
    return read_sas_records(
        create_scratch_warehouse(spark), files, StructType.fromDDL(SCHEMAS["arrivals"])
    )


def text_scan_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each label and song file as a single string with tabs removed."""
    file_sets = [
        restored(spark, data_dir, name) for name in ("label_files", "song_files")
    ]
    return remove_tabs(union_all(read_whole_files(spark, files) for files in file_sets))


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the JSON feeds: observed keys and value types, declared or not."""
    feeds = {"events": ("event_lines", EVENT_FEED), "songs": ("song_files", SONG_FEED)}
    return union_all(
        profile_keys(dataset(spark, data_dir, dataset_name), feed).select(
            F.lit(feed_name).alias("feed"), "*"
        )
        for feed_name, (dataset_name, feed) in feeds.items()
    )
