from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import near_duplicates, queries, queries_sql
from starloom.llm.minhash import (
    CirculantMinHash,
    band_count,
    parity_bits,
    shingle_hashes,
    shingles,
)
from starloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starloom.session import settings
from tests.llm.support import (
    LARGE_DATA_CONF,
    assert_equals_sql,
    create_df,
    make_edge_case_documents,
    prose,
    split_words,
    add_conflicting_columns,
)
from tests.support import to_multiset


def cluster_brute_force(docs: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc in docs:
        words = [word.encode().lower() for word in split_words(doc[1])]
        starts = range(max(len(words) - shingle_size + 1, 1))
        shingle_sets.append(
            {tuple(words[i : i + shingle_size]) for i in starts if words}
        )
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    min_ids = [
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (d[0], len(s), min_id, d[0] == min_id)
        for d, s, min_id in zip(docs, shingle_sets, min_ids)
    ]


def make_adversarial_corpus() -> list[str]:
    rng = random.Random(1)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        return " ".join(words)

    chain_words = prose("ribbon", 400).split()
    boundary_words = prose("edge", 54).split()
    boilerplate = prose(0, 70)
    return [
        # Variants of one text (itself omitted), with pair similarities on both sides of the threshold.
        *(
            replace_random_words(prose("cloud", 150), rng.randint(1, 4))
            for _ in range(120)
        ),
        # A chain of sliding windows in which only adjacent ones are near duplicates.
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)),
        # Documents that share only a long boilerplate passage, each with its own near duplicate.
        *(
            f"{boilerplate} {prose(n, 25)}{suffix}"
            for n in range(1, 101)
            for suffix in ("", " more")
        ),
        # Jaccard similarity 40/50 meets the threshold; the first and third texts reach only 39/49.
        *(
            " ".join(boundary_words[:44]),
            " ".join(boundary_words),
            " ".join(["x"] * 10 + boundary_words[:43]),
        ),
        *(
            ["Short ONE", "short\tone", "short two", "É", "é"]
            + [prose("copy", 30)] * 150
        ),
    ]


def test_groups_match_brute_force_without_verifying_all_pairs(spark, monkeypatch):
    texts = make_adversarial_corpus()
    ids = random.Random(2).sample(range(5000), len(texts))
    docs = [
        (n, text, "en", "web") for n, text in zip(ids, texts)
    ] + make_edge_case_documents()
    docs.append((None, prose("copy", 30), "en", "web"))
    original_verify = near_duplicates._verify
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    with settings(spark, LARGE_DATA_CONF):
        rows = to_multiset(
            near_duplicate_groups(
                add_conflicting_columns(create_df(spark, docs), "size", "kept")
            )
        )
    assert rows == to_multiset(cluster_brute_force(docs, 5))
    assert all(pair_counts) and sum(pair_counts) < 10 * len(docs)


def test_band_keys_with_underestimated_size_are_not_broadcast(
    spark, monkeypatch, capsys
):
    originals = [(n, prose(n, 30), "en", "web") for n in range(2000)]
    duplicates = [(2000 + n, f"{prose(n, 30)} more", "en", "web") for n in range(1000)]
    original_stored = near_duplicates.stored
    broadcast_threshold = 2**18
    min_row_bytes = 16

    def explain_and_store(df):
        df.collect()
        df.explain("formatted")
        return original_stored(df)

    monkeypatch.setattr(near_duplicates, "stored", explain_and_store)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        conf_before = spark.conf.getAll
        deduplicated = to_multiset(
            drop_near_duplicates(
                original_stored(create_df(spark, originals + duplicates))
            )
        )
        assert spark.conf.getAll == conf_before
    assert deduplicated == to_multiset(originals)
    row_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert (
        row_counts
        and max(map(float, row_counts)) * min_row_bytes <= broadcast_threshold
    )


def test_near_duplicate_query_matches_reference_sql(spark, data_dir):
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_equals_sql(result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_signature_uses_two_permutations_and_estimates_jaccard():
    hasher = CirculantMinHash(bands=200, band_rows=5, seed=0)
    words = prose(3, 3000).encode().split()
    left, right = (
        shingle_hashes(b" ".join(part), 1) for part in (words[:2500], words[500:])
    )
    size = len(hasher.ranks)
    assert len(set(hasher.ranks.tolist())) == len(set(hasher.scatter.tolist())) == size
    permuted = hasher.scatter[left % np.uint64(size)]
    for shift in (0, 1, 999):
        assert (
            hasher.signature(left)[shift]
            == np.roll(hasher.ranks, -shift)[permuted].min()
        )
    estimated_jaccard = (hasher.signature(left) == hasher.signature(right)).mean()
    assert estimated_jaccard == pytest.approx(2 / 3, abs=0.05)


def test_lsh_finds_all_sampled_pairs_at_threshold():
    hasher = CirculantMinHash(band_count(0.8, 5, 1e-6), 5, seed=0)
    unions = np.random.default_rng(0).integers(0, 2**64, (3000, 50), np.uint64)
    band_matches = [
        (hasher.buckets(union[:45]) == hasher.buckets(union[5:])) for union in unions
    ]
    assert all(matches.any() for matches in band_matches)
    assert np.mean(band_matches) == pytest.approx(0.8**5, abs=0.01)


@given(
    st.text("aAbé \n\x0b ", max_size=60), st.text("ab ", max_size=60), st.integers(1, 5)
)
def test_hashes_and_parity_bits_are_consistent_with_shingles(left, right, shingle_size):
    shingle_sets = [shingles(text.encode(), shingle_size) for text in (left, right)]
    hashes = [shingle_hashes(text.encode(), shingle_size) for text in (left, right)]
    assert [len(h) for h in hashes] == [len(s) for s in shingle_sets]
    assert len(np.intersect1d(*hashes)) == len(shingle_sets[0] & shingle_sets[1])
    differing_bits = np.unpackbits(
        (parity_bits(hashes[0]) ^ parity_bits(hashes[1])).view(np.uint8)
    )
    assert differing_bits.sum() <= len(shingle_sets[0] ^ shingle_sets[1])


def test_invalid_similarity_config_raises():
    for invalid_kwargs in ({"threshold": 0}, {"shingle_words": 0}, {"miss_chance": 1}):
        with pytest.raises(ValueError):
            SimilarityConfig(**invalid_kwargs)
