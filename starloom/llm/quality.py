"""Quality filtering with cutoffs calibrated on labelled documents, using only Spark expressions.

The method is "Learn then Test" (Angelopoulos et al., 2021). A cutoff that rejects k of a stratum's
n good labelled documents is certified if the exact binomial test rules out a false rejection rate
above the rule's risk. A rule's cutoffs are predefined and nested, so they count as one test; a
Bonferroni correction is applied across strata and rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import column, total
from starloom.llm.rows import (
    let,
    null_safe_key,
    pack_row,
    row_key,
    stored,
    unpack_row,
    words,
)
from starloom.operators.frames import expand_struct_once, union_all
from starloom.operators.joins import lookup_join, salted_join

POOL = "pool"
_WINDOW_WORDS = 3
# Maximum number of labels whose ids are broadcast (8 bytes each).
_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `score` exceeds the cutoff selected from `cutoffs`.

    `score` is a SQL expression over the text metrics. `risk` is the maximum fraction of a stratum's
    good documents that the rule may reject.
    """

    name: str
    score: str
    cutoffs: Sequence[float]
    risk: float


def _geometric_steps(low: float, high: float, count: int = 24) -> tuple[float, ...]:
    return tuple(
        round(low * (high / low) ** (step / (count - 1)), 4) for step in range(count)
    )


@dataclass(frozen=True)
class QualityPolicy:
    """Rejection rules and calibration settings for the quality filter.

    The base rules are fixed: they reject documents with fewer than `min_words` words, or more than
    `max_repeat_percent` of their words in repeated trigrams. Of the good documents that pass, the
    `rules` reject at most the sum of their risks (5% by default), simultaneously across strata at
    the given `confidence`. This requires labels sampled at random from the corpus. Values of the
    `stratum` column with fewer than `min_good_labels` good labels are pooled into one stratum.
    Rejecting a good document costs as much as keeping `loss_cost` bad ones.
    """

    rules: Sequence[QualityRule] = (
        QualityRule(
            "symbols", "n_symbols / n_words", _geometric_steps(0.05, 2), risk=0.025
        ),
        QualityRule(
            "duplicate_lines",
            "n_dup_lines / n_lines",
            _geometric_steps(0.3, 0.95),
            risk=0.01,
        ),
        QualityRule(
            "long_words", "word_chars / n_words", _geometric_steps(7, 40), risk=0.0075
        ),
        QualityRule(
            "short_words",
            "n_words / word_chars",
            _geometric_steps(0.25, 0.9),
            risk=0.0075,
        ),
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    stratum: str = "lang"
    confidence: float = 0.95
    min_good_labels: int = 300
    loss_cost: int = 4

    def __post_init__(self) -> None:
        probs = [self.confidence, *(rule.risk for rule in self.rules)]
        if (
            not self.rules
            or self.min_words < 1
            or not all(0 < prob < 1 for prob in probs)
        ):
            raise ValueError(
                "need a rule, min_words >= 1, and risks and confidence in (0, 1)"
            )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts over the whole text; all are 0 for null or empty text.

    The fields are `n_words`, `word_chars`, `n_symbols` (any of #*$%&|<>), `n_lines` (non-blank
    lines), `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words` (words covered
    by a trigram that occurs more than once).
    """
    text = F.coalesce(text, F.lit(""))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return items whose key occurs more than once. The key must be their leading sort key."""

    def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        prev_item = F.get(sorted_items, i - 1)
        next_item = F.get(sorted_items, i + 1)
        return (key(item) == key(prev_item)) | (key(item) == key(next_item))

    return let(
        F.sort_array(items),
        lambda s: F.filter(s, lambda item, i: is_duplicate(s, item, i)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by sorting packed (hash, position) integers, then verified on their words.
    """

    def pack_hash_and_pos(word: Column, pos: Column) -> Column:
        ngram_hash = F.xxhash64(
            word, *(tokens[pos + offset] for offset in range(1, _WINDOW_WORDS))
        )
        return F.shiftleft(ngram_hash, 32).bitwiseOR(pos)

    def get_ngram(pos: Column) -> Column:
        return F.struct(
            F.slice(tokens, pos + 1, _WINDOW_WORDS).alias("words"), pos.alias("at")
        )

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _items_with_duplicate_keys(
        F.transform(start_tokens, pack_hash_and_pos),
        lambda packed: F.shiftright(packed, 32),
    )
    positions = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    repeats = _items_with_duplicate_keys(
        F.transform(positions, get_ngram), lambda ngram: ngram.words
    )
    covered = F.transform(
        repeats, lambda ngram: F.sequence(ngram.at, ngram.at + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """Return P(Binomial(trials, chance) <= successes), computing each term in log space."""

    def make_state(partial_sum: Column, log_term: Column) -> Column:
        return F.struct(partial_sum.alias("summed"), log_term.alias("log_term"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * (chance / (1 - chance)))
        return make_state(acc.summed + F.exp(acc.log_term), acc.log_term + log_ratio)

    initial = make_state(F.lit(0.0), trials * math.log1p(-chance))
    return F.aggregate(
        F.sequence(F.lit(0), successes), initial, add_term, lambda acc: acc.summed
    )


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Materialise (row_key, doc_id, stratum, text metrics, base_failed) for each row."""
    return stored(_with_metrics(docs, policy))


def _with_metrics(
    docs: DataFrame, policy: QualityPolicy, *extra_cols: Column
) -> DataFrame:
    stratum = null_safe_key(column(policy.stratum)).alias("stratum")
    metrics = expand_struct_once(text_metrics(F.col("text")))
    rows = docs.select(row_key(docs), "doc_id", stratum, metrics, *extra_cols)
    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * policy.max_repeat_percent
    return rows.withColumn("base_failed", (n_words < policy.min_words) | is_repetitive)


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate each rule's cutoff per stratum from `labels` (doc_id, quality 0 or 1).

    Returns (stratum, rule, cutoff, n_good, n_lost, p_value), where stratum is "=<value>", "null" or
    "pool". Each rule in turn selects the certified cutoff that most reduces cost on the documents
    that passed earlier rules, using the median cutoff on ties. If no certified cutoff reduces cost,
    the cutoff is null and the rule rejects nothing in that stratum. Null and conflicting labels are
    ignored, and duplicate labels and documents count once.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    consistent_labels = mean_labels.toDF("doc_id", "mean").filter("mean IN (0, 1)")
    holdout = (
        metrics.filter("NOT base_failed").join(consistent_labels, "doc_id").distinct()
    )
    # Each cell groups documents that have the same outcome under every candidate cutoff.
    exceeded = F.array(*map(_max_exceeded_cutoff, policy.rules)).alias("exceeded")
    cells = stored(
        holdout.groupBy("stratum", F.expr("mean = 1 AS good"), exceeded).count()
    )

    good_counts = cells.groupBy("stratum").agg(
        total("count", F.col("good")).alias("n_good")
    )
    effective_stratum = F.when(
        F.col("n_good") >= policy.min_good_labels, F.col("stratum")
    ).otherwise(POOL)
    cells = stored(
        lookup_join(cells, good_counts, ["stratum"])
        .withColumn("stratum", effective_stratum)
        .drop("n_good")
    )
    n_tests = max(cells.select("stratum").distinct().count(), 1) * len(policy.rules)
    alpha = (1 - policy.confidence) / n_tests

    cells = cells.withColumn("rejected", F.lit(False))
    selected = []
    for i, rule in enumerate(policy.rules):
        exceeds_cutoff = F.coalesce(
            F.col("exceeded")[i] >= F.col("cutoff"), F.lit(False)
        )
        selected.append(
            stored(
                _select_best_cutoffs(
                    cells, rule, exceeds_cutoff, alpha, policy.loss_cost
                )
            )
        )
        cells = lookup_join(
            cells, selected[-1].select("stratum", "cutoff"), ["stratum"]
        )
        cells = cells.withColumn("rejected", F.col("rejected") | exceeds_cutoff).drop(
            "cutoff"
        )
    return union_all(selected)


def _cutoff_array(rule: QualityRule) -> Column:
    return F.lit([float(cutoff) for cutoff in sorted(set(rule.cutoffs))])


def _max_exceeded_cutoff(rule: QualityRule) -> Column:
    return F.array_max(
        F.filter(_cutoff_array(rule), lambda cutoff: F.expr(rule.score) > cutoff)
    )


def _select_best_cutoffs(
    cells: DataFrame,
    rule: QualityRule,
    exceeds_cutoff: Column,
    level: float,
    loss_cost: int,
) -> DataFrame:
    is_good = F.col("good")
    n_good = F.col("n_good")
    n_lost = F.col("n_lost")
    cost = F.col("count") * F.when(is_good, loss_cost).otherwise(-1)
    candidates = cells.withColumn("cutoff", F.explode(_cutoff_array(rule))).groupBy(
        "stratum", "cutoff"
    )
    candidates = candidates.agg(
        total("count", is_good).alias("n_good"),
        total("count", is_good & exceeds_cutoff).alias("n_lost"),
        total(cost, exceeds_cutoff & ~F.col("rejected")).alias("cost"),
    )
    is_eligible = (F.col("cost") < 0) & (n_lost < n_good * rule.risk)
    p_value = F.when(is_eligible, binomial_cdf(n_lost, n_good, rule.risk))
    certified = F.when(
        F.col("p_value") <= level, F.struct("cost", "cutoff", "n_lost", "p_value")
    )
    per_stratum = candidates.withColumn("p_value", p_value).groupBy("stratum", "n_good")
    ranked = per_stratum.agg(F.sort_array(F.collect_list(certified)).alias("ranked"))
    ties = F.filter(
        "ranked", lambda candidate: candidate.cost == F.col("ranked")[0].cost
    )
    best = ranked.withColumn(
        "best", let(ties, lambda t: F.get(t, F.shiftright(F.size(t), 1)))
    )
    rule_name = F.lit(rule.name).alias("rule")
    return best.select(
        "stratum", rule_name, "best.cutoff", "n_good", "best.n_lost", "best.p_value"
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add the names of each row's `failed_rules` and a `kept` flag to `metrics`.

    Calibrated rules are skipped for documents that fail the base rules.
    """
    rule_cutoffs = [
        F.max(F.when(F.col("rule") == rule.name, F.col("cutoff")))
        for rule in policy.rules
    ]
    limits = stored(
        cutoffs.groupBy("stratum").agg(F.array(*rule_cutoffs).alias("limits"))
    )
    pool_row = limits.filter(F.col("stratum") == POOL).first()
    effective_limits = F.coalesce(
        "limits", F.lit(pool_row.limits if pool_row else None).cast("array<double>")
    )
    failures = [
        F.when(
            ~F.col("base_failed"),
            F.when(F.expr(rule.score) > effective_limits[i], rule.name),
        )
        for i, rule in enumerate(policy.rules)
    ]
    with_limits = salted_join(metrics, limits, ["stratum"], spread_by=["row_key"])
    failed_rules = F.array_compact(F.array(*failures)).alias("failed_rules")
    passes_rules = F.expr("NOT base_failed AND size(failed_rules) = 0")
    return with_limits.select(*metrics.columns, failed_rules).withColumn(
        "kept", passes_rules
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate all `docs` (doc_id, text, stratum column) with cutoffs calibrated on labelled rows.

    Null and empty texts fail the base rules. A null stratum is treated as a regular value, a null
    id is unlabelled, and duplicate rows get identical results. Without labels, only the base rules
    apply.
    """
    metrics = measure(docs, policy)
    return apply_cutoffs(metrics, calibrate(metrics, labels, policy), policy)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with exactly the input columns.

    One scan calibrates the cutoffs and a second applies them within each partition. Text is
    shuffled only if the cutoff table (one row per stratum) is too large to broadcast.
    """
    holdout = docs
    if labels.count() <= _BROADCAST_LABELS:
        # Pre-filter to avoid computing metrics twice for unlabelled texts. Above the broadcast
        # limit, the labels are joined to the computed metrics instead.
        holdout = docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    cutoffs = calibrate(measure(holdout, policy), labels, policy)
    evaluated = apply_cutoffs(
        _with_metrics(docs, policy, pack_row(docs)), cutoffs, policy
    )
    return evaluated.filter("kept").select(*unpack_row(docs))
