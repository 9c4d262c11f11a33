"""Data quality checks that can fail a load, and audits of declared constraints."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import any_of, total
from starloom.operators.frames import explode_records, union_all
from starloom.schema import TableSpec

log = logging.getLogger(__name__)


class EmptyTableError(ValueError):
    """Raised when a table that must contain rows is empty."""


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, list_position, row_count, passed, stops_run) for all tables in one job.

    A table passes if it is non-empty. `stops_run` flags the first empty table.
    """
    if not tables:
        raise ValueError("there is no table to count")
    tagged_df = union_all(
        df.select(F.lit(i).alias("i")) for i, df in enumerate(tables.values(), 1)
    )
    names_by_position = dict(enumerate(tables, 1))
    counts_df = tagged_df.agg(
        F.array(*(F.expr(f"count_if(i = {i})") for i in names_by_position)).alias(
            "counts"
        )
    )
    report = explode_records(
        {
            "table_name": name,
            "list_position": i,
            "row_count": F.expr(f"element_at(counts, {i})"),
            "passed": F.expr(f"element_at(counts, {i}) > 0"),
            "stops_run": F.expr(f"array_position(counts, 0L) = {i}"),
        }
        for i, name in names_by_position.items()
    )
    return counts_df.select(report)


def require_non_empty(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return each table's row count, or raise EmptyTableError for the first empty table."""
    counts = (
        dict(row_counts(tables).select("table_name", "row_count").collect())
        if tables
        else {}
    )
    for name in tables:
        if not counts[name]:
            raise EmptyTableError(f"table {name} is empty")
        log.info("table %s holds %d rows", name, counts[name])
    return counts


def audit_constraints(
    df: DataFrame, spec: TableSpec, weight_col: str | None = None
) -> DataFrame:
    """Return a one-row summary of violations of the key and not-null constraints in `spec`.

    `null_rows` counts rows with a null in a required or key column. `duplicate_keys` counts fully
    non-null keys that occur more than once, and `surplus_rows` counts their rows after the first;
    both are null if `spec` has no key. If given, `weight_col` holds the number of rows that each
    input row represents.
    """
    required_cols = {
        *spec.key,
        *(field.name for field in spec.fields if field.required),
    }
    weight = F.col(weight_col) if weight_col else F.lit(1)
    key_counts_df = df.groupBy(*spec.key).agg(
        total(weight).alias("_rows"),
        total(weight, any_of(map(F.isnull, sorted(required_cols)))).alias("_null_rows"),
    )
    is_duplicate = (F.col("_rows") > 1) & ~any_of(map(F.isnull, spec.key))
    has_key = F.lit(bool(spec.key))
    return key_counts_df.agg(
        F.lit(spec.name).alias("table_name"),
        total("_rows").alias("row_count"),
        total("_null_rows").alias("null_rows"),
        F.when(has_key, F.count_if(is_duplicate)).alias("duplicate_keys"),
        F.when(has_key, total(F.col("_rows") - 1, is_duplicate)).alias("surplus_rows"),
    )


def audit_foreign_key(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row referential integrity summary for `fact_df` and `dim_df` on `join_key`.

    A fact row is `unlinked` if its key is null, `orphan` if it matches no dimension row and
    `ambiguous` if it matches several. Results come from key counts, without running the join.
    """
    tagged_dfs = [
        fact_df.select(join_key, F.lit(1).alias("_f")),
        dim_df.select(join_key, F.lit(1).alias("_d")),
    ]
    count_exprs = [F.count("_f").alias("_facts"), F.count("_d").alias("_entries")]
    has_key = F.col(join_key).isNotNull()
    key_counts_df = union_all(tagged_dfs).groupBy(join_key).agg(*count_exprs)
    return key_counts_df.agg(
        total("_facts").alias("fact_rows"),
        total("_facts", ~has_key).alias("unlinked_rows"),
        total("_facts", has_key & (F.col("_entries") == 0)).alias("orphan_rows"),
        total("_facts", has_key & (F.col("_entries") > 1)).alias("ambiguous_rows"),
    )
