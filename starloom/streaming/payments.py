"""Incrementally update revenue per calendar month as payment files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_local_date
from starloom.operators.frames import cached
from starloom.operators.merge import upsert_totals, append_new_rows
from starloom.plans import revenue
from starloom.schema import Field, TableSpec
from starloom.sources.delimited import RAGGED_LINE_COLUMN, read_fields
from starloom.sources.files import FileSet
from starloom.streaming.runner import run_available_now
from starloom.warehouse import StoredTable

# All distinct lines ingested so far, used for deduplication. A line is uniquely identified by its
# fields, plus its raw text if it has the wrong number of fields.
PAYMENT_LEDGER = TableSpec(
    "payment_ledger",
    (
        *(
            Field(name, "string")
            for name in (*revenue.PAYMENTS.columns, RAGGED_LINE_COLUMN)
        ),
        Field("written_month", "date"),
    ),
    partition_by="written_month",
)

MONTHLY_REVENUE = TableSpec(
    "monthly_revenue",
    (
        Field("year", "int"),
        Field("month", "int"),
        Field("payments", "bigint"),
        Field("revenue", revenue.MONEY),
    ),
    key=("year", "month"),
)


def update_monthly_revenue(totals: StoredTable, files: FileSet) -> None:
    """Add payments from new files to MONTHLY_REVENUE, counting duplicate lines only once.

    Each batch is deduplicated against the table's ledger, reading only the affected month
    partitions. The new lines are appended to the ledger and then added to the totals.
    """
    ledger = totals.warehouse.create(
        replace(PAYMENT_LEDGER, name=f"{totals.spec.name}_ledger")
    )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            append_new_rows(ledger, batch_df, load_id=load_id)
        new_payments_df = revenue.repair_payments(ledger.read_load(load_id))
        upsert_totals(
            totals,
            revenue.aggregate_revenue_by_calendar_month(new_payments_df),
            load_id=load_id,
        )

    spark = totals.warehouse.spark
    column_names = revenue.PAYMENTS.columns
    raw_df = read_fields(
        spark, files, column_names, revenue.PAYMENT_DIALECT, streaming=True
    )
    month = F.trunc(parse_local_date(F.col("payment_date")), "month").alias(
        "written_month"
    )
    run_available_now(
        raw_df.select(*column_names, RAGGED_LINE_COLUMN, month), totals, load_batch
    )
