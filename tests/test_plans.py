"""Tests for physical plan properties that matter at scale but are not visible in results."""

from __future__ import annotations

import re

import pytest

from starloom.queries import all_queries
from starloom.queries.datasets import dataset
from starloom.session import settings
from starloom.streaming.replay import deliveries
from tests.support import assert_matches_sql, get_final_plan
from tests.test_queries_against_sql import SQL_STATEMENTS

QUERIES = all_queries()

JOIN_QUERIES = [
    "project_alias",
    "constraint_audit",
    "star_flat_table",
    "artist_audience",
    "top_songs_weekly",
    "unmatched_reasons",
    "lookup_decode",
    "arrivals_port_climate",
    "fact_rematch_late_songs",
    "stage_strict_loads",
    "artist_identity_groups",
]


def test_fact_query_pushes_down_filter_and_prunes_columns(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(QUERIES["project_alias"](spark, data_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ) == [5, 10]
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_match_sql_with_broadcast_disabled(spark, data_dir, name):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, no_broadcast_conf):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
        assert not re.search("Broadcast|Cartesian|Python", get_final_plan(result_df))


def test_loose_song_match_runs_python_udfs_only_on_tracks_and_songs(spark, data_dir):
    assert (
        get_final_plan(QUERIES["loose_song_match"](spark, data_dir)).count(
            "ArrowEvalPython"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "value_frequencies",
        "missing_patterns",
        "active_users_rolling",
        "revenue_reconcile",
    ],
)
def test_reports_scan_input_once(spark, data_dir, name):
    assert get_final_plan(QUERIES[name](spark, data_dir)).count("FileScan") == 1


@pytest.mark.parametrize("name", ["artist_transition_rank", "artist_recommendations"])
def test_graph_jobs_return_same_rows_with_broadcast_disabled(spark, odd_dir, name):
    expected = sorted(QUERIES[name](spark, odd_dir).collect())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(QUERIES[name](spark, odd_dir).collect())
    assert expected and [tuple(row) for row in actual] == [
        pytest.approx(tuple(r)) for r in expected
    ]


@pytest.mark.parametrize("period", ["month", "week"])
def test_each_event_is_scanned_once_across_deliveries(spark, data_dir, period):
    events_df = dataset(spark, data_dir, "listen_events").select("arrived_at")
    rows_scanned = 0
    for delivery_df in deliveries(events_df, period):
        delivery_df.collect()
        scan = delivery_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned += scan.metrics().apply("numOutputRows").value()
    assert rows_scanned == events_df.count()
