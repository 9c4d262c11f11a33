from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries, queries_sql
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.wu_manber import WuManber
from tests.llm.support import (
    assert_equals_sql,
    create_df,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan

# The benchmark items in this module are synthetic.
BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG_ITEM = prose("item", 20).split()
BENCHMARK = [
    (10, " ".join(LONG_ITEM)),
    *[(9, "Red-Fox 7")] * 2,
    (8, "fox 7 runs"),
    (None, "nameless"),
    (7, "?!"),
    (6, None),
]
WORDS = st.sampled_from([b"a", b"b", b"c"])


def find_occurrences(words, ends, lengths, text):
    """Return (start offset in `text`, end offset in `words`) for every pattern match."""
    searcher = WuManber(words, np.array(ends), np.array(lengths))
    return sorted(
        (start, end)
        for start, _, hit in searcher.find(text)
        for end in searcher.ends_of(hit)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=7).map(tuple), min_size=1),
    st.lists(WORDS),
)
def test_search_matches_brute_force(patterns, text):
    text = tuple(text) + max(patterns) + tuple(text)
    lengths = [len(pattern) for pattern in patterns]
    ends = np.cumsum(lengths)
    expected = [
        (start, end)
        for start in range(len(text))
        for pattern, end in zip(patterns, ends)
        if text[start : start + len(pattern)] == pattern
    ]
    assert find_occurrences(sum(patterns, ()), ends, lengths, text) == expected


@pytest.mark.parametrize("window", [1, 2, 5, 13, 300])
def test_shifts_do_not_skip_overlapping_ngrams(window):
    item = tuple(prose("windows", window + 20).encode().split())
    ends = range(window, len(item) + 1)
    for offset, end in enumerate([*ends, *ends]):
        text = (b"x",) * offset + item[end - window : end] + (b"y",)
        assert find_occurrences(item, ends, [window] * len(ends), text) == [
            (offset, end)
        ]


def test_ngram_shared_by_many_items_is_compared_once():
    shared = tuple(prose("shared", 13).encode().split())
    searcher = WuManber(shared * 5000, np.arange(1, 5001) * 13, np.full(5000, 13))
    [(_, _, pattern)] = searcher.find(shared)
    assert len(searcher.ends_of(pattern)) == 5000


@pytest.mark.parametrize("block_bytes", [2**21, 60])
def test_matches_ngrams_and_short_items_with_five_percent_threshold(spark, block_bytes):
    cases = {
        " ".join(LONG_ITEM[:12]): (12, [], [], False),
        "x " + ",\n".join(LONG_ITEM[3:17]): (15, [(1, 15)], ["10"], True),
        "RED_fox(7) runs "
        + " ".join(LONG_ITEM): (24, [(0, 24)], ["10", "8", "9"], True),
        "red fox 7 " + prose(1, 57): (60, [(0, 3)], ["9"], True),
        "red fox 7 " + prose(1, 58): (61, [(0, 3)], ["9"], False),
        "red fox 7 bred fox 7 nameless": (6, [(5, 6)], [], True),
        prose(2, 70_000) + " fox 7 runs": (70_003, [(70_000, 70_003)], ["8"], False),
        "": (0, [], [], False),
        None: (0, [], [], False),
    }
    docs = add_conflicting_columns(
        create_df(spark, [(None, text, None, None) for text in cases] * 2), "n_hit"
    )
    benchmark = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    rows = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        spans = [tuple(span) for span in row.spans]
        assert (row.n_words, spans, row.item_ids, row.contaminated) == cases[row.text]
        assert row.n_hit == sum(end - start for start, end in spans)


def test_drop_contaminated_preserves_clean_rows_with_one_udf_and_no_shuffle(spark):
    docs = add_conflicting_columns(
        create_df(spark, [*make_edge_case_documents(), (1, "red fox 7", "en", "web")]),
        "spans",
    )
    clean_df = drop_contaminated(docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert to_multiset(row[:4] for row in clean_df.collect()) == to_multiset(
        make_edge_case_documents()
    )
    plan = get_final_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    docs = create_df(spark, make_edge_case_documents())
    assert (
        drop_contaminated(docs, create_df(spark, [], BENCHMARK_SCHEMA)).count()
        == docs.count()
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_equals_sql(result, queries_sql.BENCHMARK_CONTAMINATION, data_dir)
