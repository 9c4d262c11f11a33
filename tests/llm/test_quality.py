from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm import quality, queries
from starloom.llm.quality import (
    QualityPolicy,
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    judge_quality,
    measure,
)
from starloom.session import settings
from tests.llm.support import (
    LARGE_DATA_CONF,
    create_df,
    make_edge_case_documents,
    prose,
    split_words,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words))


def test_metrics_match_reference_and_only_base_checks_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "#", "😀", " ", "\x0b", "\x85", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += [
        f"{prose(1, 25)} {prose(1, 25)} {prose(2, extra_words)}"
        for extra_words in (49, 50)
    ]
    docs = [
        (1, text, "en", None) for text in [*texts, "same " * 100_000]
    ] + make_edge_case_documents()
    docs_df = add_conflicting_columns(
        create_df(spark, docs), "n_words", "stratum", "kept"
    )
    result_df = judge_quality(docs_df, create_df(spark, [], LABELS_SCHEMA)).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = [(doc[0], *compute_expected_metrics(doc[1])) for doc in docs]
    assert to_multiset(result_df) == to_multiset(
        (*row, not row[-1]) for row in expected
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 300), (3, 300), (7, 7), (40, 2000), (1900, 40_000)]
    cdf_df = create_df(spark, cases, "k bigint, n bigint").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )

    def compute_exact_cdf(k: int, n: int) -> float:
        weighted_sum = sum(math.comb(n, i) * 19 ** (k - i) for i in range(k + 1))
        return float(Fraction(weighted_sum * 19 ** (n - k), 20**n))

    expected = [compute_exact_cdf(*case) for case in cases]
    assert [row[0] for row in cdf_df.collect()] == pytest.approx(expected, rel=1e-8)


def test_calibration_selects_only_statistically_supported_cutoffs_per_stratum(spark):
    # (language, symbols per 100 words, label, document count)
    doc_specs = [
        ("prose", 0, 1, 100),
        ("prose", 35, 0, 20),
        ("prose", 25, None, 1),
        ("code", 35, 1, 100),
        ("code", 90, 0, 20),
        # Rejecting at 35 would help, but 4 false rejections in 100 do not establish a rate below 5%.
        ("mixed", 0, 1, 96),
        ("mixed", 35, 1, 4),
        ("mixed", 35, 0, 90),
        # 0.95 ** 80 is significant at 5%, but not after Bonferroni correction for five strata.
        ("thin", 0, 1, 80),
        ("thin", 90, 0, 20),
        (None, 0, 1, 50),
        ("rare", 0, 1, 50),
        ("rare", 35, 0, 5),
        ("unseen", 25, None, 1),
    ]
    docs, labels = [], [(None, 1), (0, 1), (1, 0)]
    for lang, num_symbols, label, num_docs in doc_specs:
        for _ in range(num_docs):
            labels.append((len(docs), label))
            docs.append(
                (len(docs), prose(len(docs), 100) + "#" * num_symbols, lang, None)
            )
    rule = QualityRule(
        "symbols", "n_symbols / n_words", (0.1, 0.2, 0.3, 0.5), risk=0.05
    )
    policy = QualityPolicy(rules=[rule], min_good_labels=80)
    with settings(spark, LARGE_DATA_CONF):
        metrics_df = measure(create_df(spark, docs), policy)
        cutoffs_df = calibrate(
            metrics_df, create_df(spark, labels, LABELS_SCHEMA), policy
        )
        rejected = to_multiset(
            apply_cutoffs(metrics_df, cutoffs_df, policy)
            .filter("NOT kept")
            .select("stratum")
        )
    assert to_multiset(cutoffs_df.select("stratum", "cutoff", "n_good")) == to_multiset(
        [
            ("=prose", 0.2, 99),
            ("=code", 0.5, 100),
            ("=mixed", None, 100),
            ("=thin", None, 80),
            ("pool", 0.2, 100),
        ]
    )
    assert rejected == {("=prose",): 21, ("=code",): 20, ("=rare",): 5, ("=unseen",): 1}


def test_holdout_documents_are_classified_accurately(spark, data_root):
    docs_df, labels_df = (
        queries.table(spark, data_root / "sf0.1", n) for n in ("documents", "labels")
    )
    result_df = judge_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    holdout_by_label = result_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    pass_rates = dict(holdout_by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


@pytest.mark.parametrize("broadcast_labels", [0, 10**6])
def test_drop_low_quality_matches_kept_flag_without_shuffling_text(
    spark, data_dir, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(quality, "_BROADCAST_LABELS", broadcast_labels)
    docs_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    passed_df = judge_quality(docs_df, labels_df).filter("kept")
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.join(passed_df, "doc_id", "left_semi")
    )
    assert (
        "partitioning("
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quality_query_reports_expected_metrics(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (d["doc_id"], *compute_expected_metrics(d["text"])) for d in docs
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in rows
    )
    assert {row.failed_rules for row in rows} == {"", "symbols"}
