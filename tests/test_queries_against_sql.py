"""Tests that every query expressible in SQL exactly matches its reference SQL result."""

from __future__ import annotations

import importlib

import pytest

from starloom.queries import all_queries
from starloom.queries.common_sql import STAR, with_ctes
from tests.support import assert_matches_sql, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}

# Approximations, models, binary file readers and file counts have no reference SQL
# and are tested separately.
QUERIES_WITHOUT_SQL = {
    "arrivals_to_date",
    "artist_recommendations",
    "artist_transition_rank",
    "distinct_count_approx",
    "hot_tracks_approx",
    "listener_lapse_model",
    "listener_segments",
    "listeners_approx",
    "preview_limit",
    "quantile_profile_approx",
    "sas7bdat_scan",
    "warehouse_reclaim",
}


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, statement in SQL_STATEMENTS.items() if statement is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL | {"csv_scan_header", "monthly_revenue"})
)
def test_data_dependent_queries_keep_columns_on_empty_input(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    expects_rows = name in (
        "distinct_count_approx",
        "quantile_profile_approx",
        "warehouse_reclaim",
    )
    assert len(result_df.columns) > 1 and bool(result_df.collect()) == expects_rows


def test_warehouse_reclaim_leaves_only_current_rows_on_disk(spark, odd_dir):
    count_sql = (
        with_ctes(STAR)
        + "SELECT (SELECT count(*) FROM fact), (SELECT count(*) FROM joined)"
    )
    play_count, joined_count = (
        column[0].as_py() for column in run_sql(count_sql, odd_dir).columns
    )
    expected = {
        "staging": 0,
        "songplays": play_count,
        "time": play_count,
        "quarantine": joined_count - play_count,
    }
    rows = QUERIES["warehouse_reclaim"](spark, odd_dir).collect()
    assert {row.table_name: row.row_count for row in rows} == expected
    assert all(
        r.rows_on_disk == r.row_count and r.files_after <= 1 <= r.files_before
        for r in rows
    )
