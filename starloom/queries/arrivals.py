"""Queries over border arrivals and their code lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import codes
from starloom.plans import arrivals
from starloom.plans.staging import read_sas_records
from starloom.queries.datasets import dataset, restored, create_scratch_warehouse
from starloom.schema import TableSpec
from starloom.sources.files import read_whole_files


def _load_arrivals_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = arrivals.get_latest_labels(dataset(spark, data_dir, "label_files"))
    return dataset(spark, data_dir, "arrivals"), labels


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load codes and labels from every file version, reporting missing and unterminated blocks."""
    files = read_whole_files(spark, restored(spark, data_dir, "label_files"))
    return arrivals.load_code_labels(create_scratch_warehouse(spark), files).read()


def literal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each arrival's visa class using a static lookup that needs no label file."""
    arrivals_df = dataset(spark, data_dir, "arrivals").select(
        "cicid", arrivals.VISA.name
    )
    labels = spark.range(1, numPartitions=1).select(arrivals.explode_visa_labels())
    return codes.decode(arrivals_df, labels, [arrivals.VISA])


def lookup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each arrival's six coded columns to their labels."""
    decoded_df = codes.decode(
        *_load_arrivals_and_labels(spark, data_dir), arrivals.CODED_COLUMNS
    )
    return decoded_df.select(
        "cicid", *(column.label for column in arrivals.CODED_COLUMNS)
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival codes that are missing from the lookup tables, with their row counts."""
    return codes.find_unknown_codes(
        *_load_arrivals_and_labels(spark, data_dir), arrivals.CODED_COLUMNS
    )


def arrivals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival counts and mean stay per month, country of residence and visa class."""
    return arrivals.aggregate_monthly_arrivals(
        *_load_arrivals_and_labels(spark, data_dir)
    )


def arrivals_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newer sas7bdat files to the stored arrivals, then build the monthly report."""
    arrivals_df, labels = _load_arrivals_and_labels(spark, data_dir)
    table = create_scratch_warehouse(spark).create(
        TableSpec.of_types("arrivals", dict(arrivals_df.dtypes))
    )
    table.load(arrivals_df)
    new_df = read_sas_records(
        table.warehouse, restored(spark, data_dir, "arrival_files"), arrivals_df.schema
    )
    table.load(new_df.select(*table.spec.columns))
    return arrivals.aggregate_monthly_arrivals(table.read(), labels)


def arrivals_state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival counts per destination state with the population of its cities."""
    demographics = dataset(spark, data_dir, "city_demographics")
    return arrivals.aggregate_arrivals_by_state(
        dataset(spark, data_dir, "arrivals"), demographics
    )


def arrivals_port_climate(
    spark: SparkSession, data_dir: str, country: str = "Orvessia"
) -> DataFrame:
    """Count arrivals per port and month, with the mean temperature of the port's city."""
    temperatures = dataset(spark, data_dir, "city_temperatures")
    return arrivals.join_port_temperatures(
        *_load_arrivals_and_labels(spark, data_dir), temperatures, country
    )
