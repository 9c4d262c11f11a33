from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.mixing import (
    SourceMix,
    round_robin_weights,
    named_weights,
    pivotal_round,
)
from starloom.session import settings
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_df,
    make_edge_case_documents,
    split_words,
    add_conflicting_columns,
)
from tests.support import to_multiset


def assert_near_targets(rows) -> None:
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert source_rows[0].source_size == sum(row["size"] for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(0 <= row.copies <= 3 for row in source_rows)


def test_pivotal_round_preserves_total_size_and_expected_values():
    sizes = [5, 100, 1, 40, 7, 7, 3]
    probabilities = [0.9, 0.3, 0.5, 0.05, 1.0, 0.0, 0.6]
    results = np.array(
        [pivotal_round(sizes, probabilities, seed) for seed in range(20_000)]
    )
    assert (((results > 0) & (results < 1)).sum(axis=1) <= 1).all()
    assert results @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.01)


def test_excess_is_redistributed_and_multilevel_sampling_is_partition_independent(
    spark,
):
    rng, docs = random.Random(0), []
    # In code point order, the sources get weights 5, 2, 1 and 5. Of the 6,000-word budget, "Z" is
    # capped at 300 and then "a" at 1,200; the remaining 4,500 are split 1:5.
    for source, remaining in {"Z": 100, "a": 400, "é": 3500, None: 2000}.items():
        while remaining:
            size = min(rng.randint(1, 20), remaining)
            docs.append((len(docs), "w " * size, "en", source))
            remaining -= size
    mix = SourceMix(create_df(spark, docs), round_robin_weights(5, 2, 1), fan_in=8)
    targets = {row.source: row.target for row in mix.targets().collect()}
    assert targets == pytest.approx({"Z": 300, "a": 1200, "é": 750, None: 3750})
    rows = mix.copies().collect()
    assert_near_targets(rows)
    rates = [(row.copies, row.target / row.source_size) for row in rows]
    assert all(math.floor(rate) <= copies <= math.ceil(rate) for copies, rate in rates)
    with settings(spark, LARGE_DATA_CONF):
        repartitioned_mix = SourceMix(
            create_df(spark, docs[::-1]).repartition(5),
            round_robin_weights(5, 2, 1),
            fan_in=8,
        )
        assert to_multiset(repartitioned_mix.copies()) == to_multiset(rows)


def test_edge_case_rows_are_sampled_individually_and_output_matches_plan(spark):
    docs = make_edge_case_documents() + [(1, "same row", "en", "hot")] * 101
    docs_df = add_conflicting_columns(
        create_df(spark, docs), "size", "copies", "target"
    )
    mix = SourceMix(docs_df, named_weights({"web": 200, None: 1, "hot": 1, "books": 1}))
    plan = mix.copies().collect()
    assert to_multiset(r[:3] for r in plan) == to_multiset(
        (d[0], d[3], len(split_words(d[1]))) for d in docs
    )
    assert_near_targets(plan)
    assert {row.copies for row in plan if row.source == "hot"} == {1, 2}
    assert {row.copies for row in plan if row["size"] == 0 or row.source == "Ω"} == {0}
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert mix.documents().columns == docs_df.columns
    assert to_multiset(mix.documents().select("doc_id", "source")) == expected


def test_source_mix_query_allocates_full_word_budget(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_near_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(row.taken == row["size"] * row.copies for row in rows)


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert (
        SourceMix(create_df(spark, []), round_robin_weights(1)).copies().collect() == []
    )
    with pytest.raises(ValueError, match="weight"):
        SourceMix(create_df(spark, [(1, "a", "en", "web")]), named_weights({"web": -1}))
