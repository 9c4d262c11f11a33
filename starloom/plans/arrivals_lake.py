"""Border arrivals job: load source files into nine tables and report their join coverage."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starloom.concurrency import run_concurrently
from starloom.functions.columns import nan_to_null, total
from starloom.operators.codes import to_code
from starloom.operators.frames import explode_records, union_all
from starloom.operators.inference import with_inferred_types
from starloom.plans import arrivals
from starloom.plans.staging import read_sas_records
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.session import LOAD_SETTINGS, default_settings
from starloom.sources.delimited import Dialect, read_text_columns
from starloom.sources.files import FileSet, read_whole_files
from starloom.warehouse import Mode, Warehouse

CITY_DIALECT = Dialect(delimiter=";")

# Maps each lookup table to the arrivals column it decodes.
CODE_TABLES = {
    "countries": arrivals.RESIDENCE,
    "ports": arrivals.PORT,
    "modes": arrivals.TRAVEL_MODE,
    "states": arrivals.STAY_STATE,
    "visas": arrivals.VISA,
}
LAKE_TABLES = ("arrivals", *CODE_TABLES, "airports", "cities", "temperatures")


class LakeSources(NamedTuple):
    """Job inputs: existing arrivals, newer sas7bdat arrivals, label files and three CSV sources."""

    arrivals: DataFrame
    arrival_files: FileSet
    label_files: FileSet
    airport_files: FileSet
    city_files: FileSet
    temperature_files: FileSet


def build_lake(warehouse: Warehouse, sources: LakeSources, country: str) -> DataFrame:
    """Overwrite all LAKE_TABLES and return the result of `build_join_coverage_report`.

    NaN and empty strings are converted to null, and rows are deduplicated. Lookup tables come from
    the latest label file, and `unreadable_files` lists the sas7bdat files that produced no rows.
    """
    spark = warehouse.spark
    labels_df = arrivals.get_latest_labels(read_whole_files(spark, sources.label_files))

    def build_arrivals() -> DataFrame:
        new_df = read_sas_records(
            warehouse, sources.arrival_files, sources.arrivals.schema
        )
        # This decimal type fits both the stored integers and the doubles in the SAS files.
        record_id = nan_to_null(new_df.schema["cicid"]).try_cast("decimal(38,10)")
        new_df = new_df.withColumn("cicid", record_id).select(*sources.arrivals.columns)
        return _deduplicate(sources.arrivals.union(new_df), F.rtrim)

    def build_airports() -> DataFrame:
        expected_cols = arrivals.STAGING_AIRPORTS.columns
        raw_df = read_text_columns(spark, sources.airport_files, expected=expected_cols)
        # Keep IATA codes as strings so that numeric-looking ones still match port codes exactly.
        return with_inferred_types(
            materialize(_deduplicate(raw_df)), keep_text=["iata_code"]
        )

    builders = {
        "arrivals": build_arrivals,
        "airports": build_airports,
        "cities": lambda: _deduplicate(
            read_text_columns(spark, sources.city_files, CITY_DIALECT)
        ),
        "temperatures": lambda: _deduplicate(
            read_text_columns(spark, sources.temperature_files)
        ),
    }

    def load_table(name: str) -> None:
        if name in CODE_TABLES:
            df = labels_df.filter(F.col("format") == CODE_TABLES[name].format).drop(
                "format"
            )
        else:
            df = builders[name]()
        warehouse.create(TableSpec.of_types(name, dict(df.dtypes))).store(
            df, Mode.REPLACE
        )

    with default_settings(spark, LOAD_SETTINGS):
        run_concurrently(spark, load_table, LAKE_TABLES)
    return build_join_coverage_report(warehouse, country)


def _deduplicate(
    df: DataFrame, clean_text: Callable[[Column], Column] = lambda col: col
) -> DataFrame:
    def normalize_field(field: StructField) -> Column:
        value = nan_to_null(field)
        return (
            F.nullif(clean_text(value), F.lit(""))
            if field.dataType == StringType()
            else value
        )

    return df.select(
        *(normalize_field(field).alias(field.name) for field in df.schema)
    ).distinct()


def build_join_coverage_report(warehouse: Warehouse, country: str) -> DataFrame:
    """Return (table_name, row_count, linked_arrivals), counting the arrivals each table matches.

    Airports are matched by IATA code. Cities are matched to the port label as 'city, state', and
    temperatures for `country` to the city in that label, both case-insensitively. Arrivals are
    read once and aggregated by code, so only distinct codes are joined.
    """
    tables = {name: warehouse.table(name).read() for name in LAKE_TABLES}
    arrivals_df = tables["arrivals"]
    ports_df = tables["ports"]

    def match_port_codes(
        port_key: Column, lookup_df: DataFrame, lookup_key: Column
    ) -> DataFrame:
        locations_df = lookup_df.select(F.lower(lookup_key).alias("place")).distinct()
        return ports_df.join(
            locations_df, F.lower(port_key) == F.col("place"), "left_semi"
        ).select("code")

    temperatures_df = tables["temperatures"].filter(F.col("country") == country)
    city_state = F.concat("city", F.lit(", "), "state_code")
    codes_by_table = {name: tables[name].select("code") for name in CODE_TABLES} | {
        "airports": tables["airports"].select(F.col("iata_code").alias("code")),
        "cities": match_port_codes(F.col("label"), tables["cities"], city_state),
        "temperatures": match_port_codes(
            F.substring_index("label", ",", 1), temperatures_df, F.col("city")
        ),
    }
    lookup_codes_df = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in codes_by_table.items()
    )
    join_fields = {
        name: arrivals_df.schema[CODE_TABLES.get(name, arrivals.PORT).name]
        for name in codes_by_table
    }
    arrival_codes = explode_records(
        {"table_name": name, "code": to_code(field)}
        for name, field in join_fields.items()
    )
    code_counts_df = (
        arrivals_df.select(arrival_codes).groupBy("table_name", "code").count()
    )
    matched_df = code_counts_df.join(
        lookup_codes_df.distinct(), ["table_name", "code"]
    ).select("table_name", "count")

    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "1 AS row")
        for name, df in tables.items()
    ]
    table_names_df = warehouse.spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    linked_arrivals = F.when(F.col("table_name") != "arrivals", total("count")).alias(
        "linked_arrivals"
    )
    grouped = union_all([table_names_df, *tagged_dfs, matched_df]).groupBy("table_name")
    return grouped.agg(F.count("row").alias("row_count"), linked_arrivals)
