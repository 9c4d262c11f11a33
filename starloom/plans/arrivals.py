"""Code lookups for border arrivals, and reports joining arrivals to city and climate data."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import nan_to_null
from starloom.functions.parsing import parse_date, parse_number, parse_integer
from starloom.functions.text import normalize_text
from starloom.operators.codes import CodedColumn, decode
from starloom.operators.frames import explode_records, union_all
from starloom.operators.joins import lookup_join
from starloom.schema import Field, TableSpec, text
from starloom.scratch import materialize
from starloom.sources.labels import parse_block_labels, extract_format_blocks
from starloom.warehouse import Mode, StoredTable, Warehouse

log = logging.getLogger(__name__)

# Formats defined in a label file: countries, ports, travel modes and states.
FORMATS = ("i94cntyl", "i94prtl", "i94model", "i94addrl")
# Visa classes are hardcoded because the label files do not define them.
VISA_FORMAT = "i94visa"
VISA_LABELS = {"1": "Business", "2": "Pleasure", "3": "Student"}

CITIZENSHIP = CodedColumn("i94cit", "i94cntyl", "citizenship")
RESIDENCE = CodedColumn("i94res", "i94cntyl", "residence")
PORT = CodedColumn("i94port", "i94prtl", "port")
TRAVEL_MODE = CodedColumn("i94mode", "i94model", "travel_mode")
STAY_STATE = CodedColumn("i94addr", "i94addrl", "stay_state")
VISA = CodedColumn("i94visa", VISA_FORMAT, "visa")
CODED_COLUMNS = (CITIZENSHIP, RESIDENCE, PORT, TRAVEL_MODE, STAY_STATE, VISA)

CODE_LABELS = TableSpec(
    "code_labels",
    tuple(Field(name, "string") for name in ("file_key", "format", "code", "label")),
    key=("file_key", "format", "code"),
)

STAGING_AIRPORTS = TableSpec(
    "staging_airports",
    (
        text("ident"),
        text("type"),
        text("name"),
        Field("elevation_ft", "int"),
        text("continent"),
        text("iso_country"),
        text("iso_region"),
        text("municipality"),
        text("iata_code"),
        text("local_code"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)


def explode_visa_labels() -> Column:
    """Return a generator column that emits (format, code, label) for each visa class."""
    entries = VISA_LABELS.items()
    return explode_records(
        {"format": VISA_FORMAT, "code": code, "label": label} for code, label in entries
    )


def code_labels(files_df: DataFrame) -> DataFrame:
    """Parse each label file version, given as (file_key, body), into CODE_LABELS rows."""
    parsed_df = parse_block_labels(extract_format_blocks(files_df, FORMATS))
    return parsed_df.unionByName(files_df.select("file_key", explode_visa_labels()))


def load_code_labels(
    warehouse: Warehouse, files_df: DataFrame, strict: bool = False
) -> StoredTable:
    """Overwrite `code_labels` with the codes from all label files, given as (file_key, body).

    Each missing or unterminated block is quarantined as one row, or fails the load if `strict`.
    """
    table = warehouse.create(CODE_LABELS)
    invalid_blocks_df = (
        extract_format_blocks(files_df, FORMATS)
        .filter("problem IS NOT NULL")
        .drop("block")
    )
    table.store(
        union_all([code_labels(files_df), invalid_blocks_df]),
        Mode.REPLACE,
        strict=strict,
    )
    quarantined_df = table.quarantine(table.loads()[-1].load_id)
    error_counts_df = quarantined_df.groupBy("format", "problem").agg(
        F.count("*"), F.max("file_key")
    )
    for row in error_counts_df.collect():
        log.warning("the block of %s is %s in %d label file(s), last in %s", *row)
    return table


def get_latest_labels(files_df: DataFrame) -> DataFrame:
    """Return (format, code, label) from the latest label file, by greatest `file_key`."""
    latest_df = files_df.orderBy(F.desc("file_key")).limit(1)
    return materialize(code_labels(latest_df).drop("file_key"))


def _to_bounded_int(col_name: str, max_value: int) -> Column:
    """Cast a double column to int, nulling all but whole numbers from 1 to `max_value`."""
    value = F.col(col_name)
    return F.when(value.between(1, max_value) & (value % 1 == 0), value.cast("int"))


def deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Convert NaN to null and drop duplicate records."""
    return arrivals_df.select(
        *(nan_to_null(f).alias(f.name) for f in arrivals_df.schema)
    ).distinct()


def aggregate_monthly_arrivals(
    arrivals_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute distinct arrivals and mean stay by month, country of residence and visa class.

    Records are aggregated by code first, so only the aggregated rows need decoding.
    """
    stay_days = F.col("depdate") - F.col("arrdate")
    valid_stay_days = F.when((stay_days >= 0) & (stay_days < float("inf")), stay_days)
    period_cols = {
        "year": _to_bounded_int("i94yr", 9999),
        "month": _to_bounded_int("i94mon", 12),
    }
    valid_df = (
        deduplicate_arrivals(arrivals_df)
        .withColumns(period_cols)
        .dropna(subset=list(period_cols))
    )
    code_totals_df = valid_df.groupBy(*period_cols, RESIDENCE.name, VISA.name).agg(
        F.count("*").alias("records"),
        F.sum(valid_stay_days).alias("days"),
        F.count(valid_stay_days).alias("stays"),
    )
    grouped = decode(code_totals_df, labels_df, [RESIDENCE, VISA]).groupBy(
        *period_cols, "residence", "visa"
    )
    return grouped.agg(
        F.sum("records").alias("arrival_count"),
        F.try_divide(F.sum("days"), F.sum("stays")).alias("mean_stay_days"),
    )


def aggregate_arrivals_by_state(
    arrivals_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Return the city count, population and arrival count for each destination state.

    The source repeats a city's totals for each demographic group, so cities are deduplicated first.
    """
    city_population = F.when(
        F.col("city").isNotNull(), parse_integer(F.col("total_population"))
    )
    states_df = (
        demographics_df.filter("state_code IS NOT NULL")
        .groupBy("state_code", "city")
        .agg(F.max(city_population).alias("population"))
        .groupBy("state_code")
        .agg(
            F.count("city").alias("cities"), F.try_sum("population").alias("population")
        )
    )
    arrivals_by_state = arrivals_df.groupBy(F.col("i94addr").alias("state_code"))
    joined_df = states_df.join(
        arrivals_by_state.agg(F.count("*").alias("arrival_count")), "state_code", "left"
    )
    rate = F.when(
        F.col("population") > 0, 1000.0 * F.col("arrival_count") / F.col("population")
    )
    return joined_df.fillna({"arrival_count": 0}).withColumn("arrivals_per_1000", rate)


def join_port_temperatures(
    arrivals_df: DataFrame,
    labels_df: DataFrame,
    temperatures_df: DataFrame,
    country: str,
) -> DataFrame:
    """Join arrival counts per port and month to the monthly mean temperature of the port's city.

    Both sides are aggregated to one row per location and month before the join.
    """
    celsius = parse_number(F.col("average_temperature"))
    climate_df = (
        temperatures_df.filter(F.col("country") == country)
        .groupBy(
            normalize_text(F.col("city")).alias("place"),
            F.month(parse_date(F.col("dt"))).alias("month"),
        )
        .agg(
            F.count(celsius).alias("readings"), F.avg(celsius).alias("mean_temperature")
        )
    )
    valid_df = arrivals_df.select(
        "i94port", _to_bounded_int("i94mon", 12).alias("month")
    ).dropna()
    counts_df = valid_df.groupBy("i94port", "month").agg(
        F.count("*").alias("arrival_count")
    )
    city = F.trim(F.substring_index("port", ",", 1))
    ports_df = decode(counts_df, labels_df, [PORT]).withColumns(
        {"city": city, "place": normalize_text(city)}
    )
    return (
        lookup_join(ports_df, climate_df, ["place", "month"])
        .fillna({"readings": 0})
        .select(
            "i94port", "month", "city", "arrival_count", "readings", "mean_temperature"
        )
    )
