"""Revenue reports from payment files, which are parsed in one of two ways.

*Repaired* payments keep every row, set unparseable values to null and convert timestamps to UTC.
*Validated* payments keep only rows that conform to the schema, with the local date as written.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.functions.parsing import parse_as, parse_local_date
from starloom.operators.conform import convert
from starloom.operators.frames import explode_records, expand_struct_once, having
from starloom.schema import Field, TableSpec
from starloom.sources.delimited import (
    Dialect,
    validate_fields,
    read_numbered_fields,
    split_lines,
)
from starloom.sources.files import FileSet
from starloom.warehouse import Mode, StoredTable, Warehouse

MONEY = "decimal(18,2)"
PAYMENT_VIEW = "payment"
PAYMENT_DIALECT = Dialect(delimiter=";", quote=None)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("staff_id", "bigint"),
        Field("rental_id", "bigint"),
        Field("amount", "double"),
        Field("payment_date", "date"),
    ),
)
# Doubles lose precision, so sums use `cents`, a decimal rounded from the raw string.
STORED_PAYMENTS = replace(PAYMENTS, fields=(*PAYMENTS.fields, Field("cents", MONEY)))
REPAIRED_TYPES = {**PAYMENTS.types, "amount": MONEY, "payment_date": "timestamp_ntz"}

_REVENUE_BY_MONTH = f"""
    SELECT month(payment_date) AS month,
           count(*) AS payments,
           CAST(sum(try_cast(amount AS {MONEY})) AS {MONEY}) AS revenue
    FROM {PAYMENT_VIEW}
    GROUP BY 1
"""


def parse_payment_fields(lines: DataFrame) -> DataFrame:
    """Split the data lines of a (file_key, line_no, line) DataFrame into string fields."""
    return split_lines(lines, PAYMENTS.columns, PAYMENT_DIALECT)


def repair_payments(payments: DataFrame) -> DataFrame:
    """Cast payment columns from strings or inferred types to REPAIRED_TYPES.

    No rows are dropped. Unparseable values become null, as do numbers where a timestamp is
    expected and timestamps where a number is expected.
    """
    source_types = dict(payments.dtypes)

    def cast_column(name: str, target_type: str) -> Column:
        if source_types[name] not in ("string", target_type) and "timestamp_ntz" in (
            source_types[name],
            target_type,
        ):
            return F.lit(None).cast(target_type)
        return convert(F.col(name), source_types[name], target_type)

    return payments.withColumns(
        {name: cast_column(name, t) for name, t in REPAIRED_TYPES.items()}
    )


def with_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn("month", F.month("payment_date"))


def _parse_field(text: Column, type_name: str) -> Column:
    """Parse a field. Dates require a full timestamp; a date-only value means a truncated line."""
    return parse_local_date(text) if type_name == "date" else parse_as(text, type_name)


def validate_payments(fields: DataFrame) -> DataFrame:
    """Parse string fields against the PAYMENTS schema, flagging invalid rows."""
    return validate_fields(fields, PAYMENTS, PAYMENT_DIALECT, _parse_field)


def load_valid_payments(warehouse: Warehouse, files: FileSet) -> StoredTable:
    """Overwrite `payments` with the valid rows from `files`, and quarantine the rest."""
    table = warehouse.create(STORED_PAYMENTS)
    fields = read_numbered_fields(
        warehouse.spark, files, PAYMENTS.columns, PAYMENT_DIALECT
    )
    with_cents = fields.withColumn("cents", parse_as(F.col("amount"), MONEY))
    table.store(validate_payments(with_cents), Mode.REPLACE)
    return table


def query_payments(payments: DataFrame, query: str) -> DataFrame:
    """Create or replace the `payment` temp view from `payments`, and run a SQL query."""
    payments.createOrReplaceTempView(PAYMENT_VIEW)
    return payments.sparkSession.sql(query)


def aggregate_revenue_by_month(payments: DataFrame) -> DataFrame:
    """Return payment counts and exact revenue by month across years (null month if undated)."""
    return query_payments(payments, _REVENUE_BY_MONTH)


def aggregate_revenue_by_calendar_month(
    payments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return (year, month, payments, `extra_aggs`, revenue), excluding undated payments."""
    day = F.col("payment_date").cast("date").alias("day")
    dated = payments.select("*", expand_struct_once(F.struct(day))).filter(
        "day IS NOT NULL"
    )
    by_month = dated.groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
    revenue = F.sum(F.col("amount").try_cast(MONEY)).cast(MONEY)
    return by_month.agg(
        F.count("*").alias("payments"), *extra_aggs, revenue.alias("revenue")
    )


def reconcile_revenue(fields: DataFrame) -> DataFrame:
    """Return repaired revenue, validated (`typed`) revenue and their difference per calendar month.

    Each line is parsed both ways in a single pass, then aggregated by the resulting pair of months.
    """
    repaired_cols = {
        "cents": parse_as(F.col("amount"), MONEY),
        "utc_day": parse_as(F.col("payment_date"), "timestamp_ntz").cast("date"),
    }
    month_cols = {
        "repaired": F.trunc("utc_day", "month"),
        "typed": F.when(F.isnull("problem"), F.trunc("payment_date", "month")),
    }
    parsed = validate_payments(fields.withColumns(repaired_cols)).withColumns(
        month_cols
    )
    totals = parsed.groupBy(*month_cols).agg(F.sum("cents").alias("revenue"))
    unpivoted = totals.select(
        "revenue",
        explode_records({"side": side, "day": F.col(side)} for side in month_cols),
    )
    revenues = having(unpivoted, "day", "revenue").select(
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        *(
            F.when(F.col("side") == side, F.col("revenue")).alias(side)
            for side in month_cols
        ),
    )
    return revenues.groupBy("year", "month").agg(
        total("repaired").cast(MONEY).alias("repaired_revenue"),
        total("typed").cast(MONEY).alias("typed_revenue"),
        (total("repaired") - total("typed")).cast(MONEY).alias("difference"),
    )
