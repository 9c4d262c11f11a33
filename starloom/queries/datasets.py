"""Input datasets, each stored as a Parquet file or folder `<name>.parquet` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.scratch import create_scratch_folder
from starloom.sources.archive import restore_files, restore_lines
from starloom.sources.files import FileSet
from starloom.warehouse import Warehouse

_LINES_SCHEMA = "file_key string, line_no bigint, line string"

SCHEMAS = {
    "listen_events": """
        artist string, auth string, firstname string, gender string, iteminsession int,
        lastname string, length decimal(12,5), level string, location string, method string,
        page string, registration decimal(18,0), sessionid bigint, song string, status int,
        ts bigint, useragent string, userid bigint, arrived_at timestamp_ntz""",
    "song_catalog": """
        num_songs int, artist_id string, artist_name string, artist_latitude decimal(12,5),
        artist_longitude decimal(12,5), artist_location string, song_id string, title string,
        duration decimal(12,5), year int""",
    "arrivals": """
        cicid bigint, i94yr double, i94mon double, i94cit double, i94res double, i94port string,
        arrdate double, i94mode double, i94addr string, depdate double, i94bir double,
        i94visa double, gender string, airline string, admnum double, fltno string,
        visatype string""",
    "city_demographics": """
        city string, state_name string, median_age string, male_population string,
        female_population string, total_population string, foreign_born string,
        average_household_size string, state_code string, community string,
        community_count string""",
    "city_temperatures": """
        dt string, average_temperature string, average_temperature_uncertainty string,
        city string, country string, latitude string, longitude string""",
    # Archives of raw source files.
    "event_lines": _LINES_SCHEMA,
    "payment_lines": _LINES_SCHEMA,
    "airport_lines": _LINES_SCHEMA,
    "song_files": "file_key string, arrived_at timestamp_ntz, body string",
    "label_files": "file_key string, body string",
    "arrival_files": "file_key string, content binary",
}


def dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_datasets(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: dataset(spark, data_dir, name) for name in names}


def load_events_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dataset(spark, data_dir, "listen_events"), dataset(
        spark, data_dir, "song_catalog"
    )


def restored(
    spark: SparkSession,
    data_dir: str,
    name: str,
    header_lines: int = 0,
    prefix: str = "",
) -> FileSet:
    """Restore the archived files whose keys start with `prefix` to a new shared folder."""
    archive = dataset(spark, data_dir, name)
    folder = create_scratch_folder(spark, name)
    if prefix:
        archive = archive.filter(archive.file_key.startswith(prefix))
    if "line" in archive.columns:
        return restore_lines(archive, folder, header_lines)
    return restore_files(archive, archive.columns[-1], folder)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
