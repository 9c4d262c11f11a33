"""Test operators against brute force on skewed random data (one key has at least 1/3 of rows)."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.operators import graph, joins, profile, ranking, sequences
from starloom.queries import listening
from starloom.session import settings
from tests.support import to_multiset, get_final_plan, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def timeline():
    rng = random.Random(1)
    keys = [0, 0, 0, 0, 1, 2, 3, None]
    values = ["a", "a", "a", "a", "b", "", None]
    return [
        (rng.choice(keys), rng.randrange(-50, 400), rng.choice(values))
        for _ in range(600)
    ]


@pytest.fixture(scope="module")
def rows(spark, timeline):
    return spark.createDataFrame(timeline, "k int, t bigint, v string")


def group_by_key(timeline) -> dict[int, list[tuple[int, str]]]:
    groups = defaultdict(list)
    for key, time, value in sorted({row for row in timeline if None not in row}):
        groups[key].append((time, value))
    return groups


@pytest.mark.parametrize("slice_ms", [1, 7, 10_000])
def test_value_history_is_independent_of_slice_size(rows, timeline, slice_ms):
    expected = []
    for key, events in group_by_key(timeline).items():
        runs = itertools.groupby(dict(events).items(), key=lambda event: event[1])
        starts = [next(run) for _, run in runs] + [(None, None)]
        for version, (start, next_start) in enumerate(itertools.pairwise(starts), 1):
            expected.append((key, version, start[1], start[0], next_start[0]))
    assert to_multiset(
        sequences.build_value_history(rows, ["k"], "t", "v", slice_ms)
    ) == to_multiset(expected)


def count_transitions(timeline) -> Counter:
    pairs = (
        pair
        for events in group_by_key(timeline).values()
        for pair in itertools.pairwise(events)
    )
    return Counter(
        (source, target) for (_, source), (_, target) in pairs if source != target
    )


@pytest.mark.parametrize("slice_ms", [1, 7, 10_000])
def test_transitions_are_independent_of_slice_size(rows, timeline, slice_ms):
    actual = sequences.transitions(rows, ["k"], "t", "v", slice_ms).collect()
    assert {
        (row.source, row.target): row.weight for row in actual
    } == count_transitions(timeline)


def test_merge_intervals(spark):
    rng = random.Random(2)
    starts = [(rng.choice([0, 0, 1]), rng.randrange(-100, 3000)) for _ in range(300)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 3, 60]), 1) for key, start in starts
    ]
    merged = []
    for key, start, end, weight in sorted(intervals):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= 10:
            merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + weight
        else:
            merged.append([key, start, end, weight])
    intervals_df = spark.createDataFrame(intervals, ["k", "start", "end", "weight"])
    assert to_multiset(
        sequences.merge_intervals(intervals_df, ["k"], 10)
    ) == to_multiset(merged)


def test_nearest_join(spark, rows, timeline):
    probes = [(key, time) for key in (0, 3, 9, None) for time in range(-60, 410)]
    candidates, expected = group_by_key(timeline), []
    for key, time in probes:
        nearest = min(
            ((abs(ts - time), value) for ts, value in candidates[key]),
            default=(99, None),
        )
        if nearest[0] <= 2:
            expected.append((key, time, *nearest))
    probes_df = spark.createDataFrame(probes, "k int, t bigint")
    assert to_multiset(
        joins.nearest_join(probes_df, rows, ["k"], "t", 2, "v")
    ) == to_multiset(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(500).withColumn("k", F.least(F.col("id") % 9, F.lit(2)))
    with settings(spark, NO_COALESCE_CONF):
        numbered_rows = ranking.row_number_per_key(df, ["k"], [F.desc("id")]).collect()
    for key in range(3):
        positions = [
            row.position for row in sorted(numbered_rows, reverse=True) if row.k == key
        ]
        assert positions == list(range(1, len(positions) + 1))


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_final_plan(
        ranking.top_n_per_key(rows, ["k"], ["t"], 3)
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/3 null) and a lookup table missing some keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END")
    lookup_df = spark.range(900).select(
        F.expr("int(id % 800) AS k"), F.col("id").alias("entry")
    )
    return spark.range(30_000, numPartitions=8).withColumn("k", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_partitions_and_matches_regular_join(spark, skewed, how):
    skewed_df, lookup_df = skewed
    with settings(
        spark,
        {**NO_BROADCAST_CONF, **NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = joins.salted_join(
            skewed_df, lookup_df, ["k"], how, spread_by=["id"]
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        skewed_df.join(lookup_df, "k", how)
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 6


def test_lookup_join_with_aggregate_uses_aqe_skew_join(spark, skewed):
    skewed_df, lookup_df = skewed
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **low_threshold_conf}):
        assert "skew=true" in get_final_plan(
            joins.lookup_join(skewed_df, lookup_df.groupBy("k").count(), ["k"])
        )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    star = [(1100, leaf) for leaf in range(1000, 1200)]
    cycle = [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(chain), *star, *cycle], "a int, b int"
    )
    members = [*range(1, 200), *range(1001, 1200), 2001, 2002]
    assert to_multiset(graph.connected_components(edges_df)) == to_multiset(
        (n, n // 1000 * 1000) for n in members
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_artist_pagerank_matches_reference_power_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plays = run_sql(
        """SELECT * FROM (SELECT userid || '/' || sessionid, ts, artist FROM listen_events
                          WHERE page = 'NextSong') WHERE COLUMNS(*) IS NOT NULL""",
        data_dir,
    )
    transitions = count_transitions(zip(*plays.to_pydict().values()))
    out_weights = Counter(source for source, _ in transitions.elements())
    artists = set(plays["artist"].to_pylist())
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        dangling_mass = sum(
            score for artist, score in scores.items() if not out_weights[artist]
        )
        previous, scores = scores, dict.fromkeys(
            artists, (0.15 + 0.85 * dangling_mass) / len(artists)
        )
        for (source, target), weight in transitions.items():
            scores[target] += 0.85 * previous[source] * weight / out_weights[source]
    actual = dict(listening.artist_transition_rank(spark, data_dir).collect())
    assert actual == pytest.approx(scores, rel=1e-10)


def test_profiling_supports_arbitrary_column_names(spark):
    columns = ["a.b", "c `d`", "value", "count"]
    df = spark.createDataFrame(
        [(1, "x", 0.0, None), (1, "y", float("nan"), "z")], columns
    )
    counts_df = profile.column_profile(df).select(
        "column_name", "null_count", "distinct_count"
    )
    assert to_multiset(counts_df) == to_multiset(
        zip(columns, [0, 0, 1, 1], [1, 2, 1, 1])
    )
    assert to_multiset(profile.missing_patterns(df)) == to_multiset(
        [("count", 1, 1), ("value", 1, 1)]
    )
