"""Source dataset profiling: row counts, duplicates, missing values and cardinalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import profile, sketches
from starloom.queries.datasets import dataset, load_datasets

PROFILED_DATASETS = (
    "listen_events",
    "song_catalog",
    "arrivals",
    "city_demographics",
    "city_temperatures",
)
WIDEST_DATASETS = ("listen_events", "arrivals")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *PROFILED_DATASETS), profile.count_rows
    )


def dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, distinct and complete rows in each dataset."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *PROFILED_DATASETS), profile.row_checks
    )


def check_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset is free of duplicate rows."""
    return dataset_checks(spark, data_dir).drop("complete_rows", "no_nulls")


def check_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset is free of missing values."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *PROFILED_DATASETS), profile.null_check
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column in each dataset."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *PROFILED_DATASETS), profile.null_profile
    )


def distinct_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts per column for the two widest datasets."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *WIDEST_DATASETS), profile.distinct_counts
    )


def distinct_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts per column for each dataset."""
    return profile.report_per_table(
        load_datasets(spark, data_dir, *PROFILED_DATASETS),
        sketches.approx_distinct_counts,
    )


def quantile_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles for each numeric column in `arrivals`."""
    return sketches.approx_percentiles(dataset(spark, data_dir, "arrivals"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column in `arrivals`."""
    return profile.value_frequencies(dataset(spark, data_dir, "arrivals"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `arrivals` rows by the combination of columns with missing values."""
    return profile.missing_patterns(dataset(spark, data_dir, "arrivals"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `arrivals` on all columns."""
    return dataset(spark, data_dir, "arrivals").distinct()


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop `arrivals` rows that contain a null or NaN."""
    return dataset(spark, data_dir, "arrivals").dropna()


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary temperature readings."""
    return profile.preview(dataset(spark, data_dir, "city_temperatures"))
