"""Payment and revenue queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.inference import with_inferred_types
from starloom.plans import revenue
from starloom.queries.datasets import dataset, restored, create_scratch_warehouse
from starloom.sources.delimited import read_text_columns

_REVENUE_BY_STAFF = """
    SELECT staff_id, count(*) AS payments, CAST(sum(amount) AS decimal(18,2)) AS revenue
    FROM payment
    GROUP BY staff_id
"""


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.parse_payment_fields(dataset(spark, data_dir, "payment_lines"))


def payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments cast to their target types, with the UTC payment month."""
    repaired_df = revenue.repair_payments(_fields(spark, data_dir)).select(
        *revenue.REPAIRED_TYPES
    )
    return revenue.with_month(repaired_df)


def repair_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amount at cent precision, UTC timestamp and month."""
    return payment_month(spark, data_dir).select(
        "payment_id", "amount", "payment_date", "month"
    )


def _load_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    files = restored(spark, data_dir, "payment_lines", header_lines=1)
    return revenue.load_valid_payments(create_scratch_warehouse(spark), files).read()


def csv_scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment records that match the declared schema and quarantine the rest."""
    return _load_valid_payments(spark, data_dir).drop("cents")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month of year after inferring types and repairing the payments.

    The amount stays a string until it is repaired, because a double would lose cent precision.
    """
    files = restored(spark, data_dir, "payment_lines", header_lines=1)
    raw_df = read_text_columns(
        spark, files, revenue.PAYMENT_DIALECT, revenue.PAYMENTS.columns
    )
    inferred_df = with_inferred_types(raw_df, keep_text=["amount"])
    return revenue.aggregate_revenue_by_month(
        revenue.with_month(revenue.repair_payments(inferred_df))
    )


def monthly_revenue_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month of year from schema-valid records, without repairing them."""
    payments_df = (
        _load_valid_payments(spark, data_dir)
        .withColumn("amount", F.col("cents"))
        .drop("cents")
    )
    return revenue.aggregate_revenue_by_month(payments_df)


def revenue_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, distinct customer count and revenue per calendar month."""
    customer_count = F.count_distinct("customer_id").alias("customers")
    return revenue.aggregate_revenue_by_calendar_month(
        revenue.repair_payments(_fields(spark, data_dir)), customer_count
    )


def revenue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue from repaired payments against revenue from schema-valid payments."""
    return revenue.reconcile_revenue(_fields(spark, data_dir))


def sql_over_view(
    spark: SparkSession, data_dir: str, statement: str = _REVENUE_BY_STAFF
) -> DataFrame:
    """Run a SQL query against the `payment` view. Defaults to revenue per staff member."""
    return revenue.query_payments(payment_month(spark, data_dir), statement)
