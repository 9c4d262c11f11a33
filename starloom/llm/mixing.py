"""Source mixing to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at 1.4 times its word count emits every document once, and a second time with
probability 0.4. Independent Bernoulli draws would deviate from the target. Instead, two undecided
documents at a time exchange expected word count until one is selected or rejected, preserving both
their inclusion probabilities and their total. Rounding runs as a tree reduction: each node resolves
a few hundred documents and passes at most one undecided document to its parent.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.llm.rows import (
    null_safe_key,
    repeat_rows,
    row_key,
    stored,
    take_rows,
    words,
)
from starloom.llm.tasks import applied
from starloom.operators.frames import union_all
from starloom.operators.joins import salted_join
from starloom.operators.ranking import row_number_per_key

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))

    return add_weights


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = row_number_per_key(sources, [], [F.col("source").asc_nulls_last()])
        weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", F.lit(list(weights))[weight_idx])

    return add_weights


class SourceMix:
    """Computes how many copies of each row of `docs` (doc_id, text, source, ...) a mix contains.

    A budget of `share` times the corpus size is split across sources by weight. Each target is
    capped at `max_copies` times the source size, and the excess is redistributed by weight; if all
    sources are capped, the mix is smaller. `size` defaults to the word count. Each source deviates
    from its target by at most half its largest document. The mix is deterministic for a given
    input and `seed`.

    Null is treated as a regular source. Rows of size 0, such as null and empty texts, are excluded.
    Duplicate rows are all counted, and their copies are distributed evenly among them.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        share: float = 1.0,
        max_copies: int = 3,
        size: Column | None = None,
        seed: int = 0,
        fan_in: int = 256,
    ) -> None:
        if share < 0 or max_copies < 1 or fan_in < 2:
            raise ValueError("need share >= 0, max_copies >= 1 and fan_in >= 2")
        size = (
            F.size(words(F.col("text"))) if size is None else F.greatest(size, F.lit(0))
        )
        doc_sizes = docs.select(
            row_key(docs), "doc_id", "source", size.cast("bigint").alias("size")
        )
        units = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
        units = stored(units.withColumn("source_key", null_safe_key(F.col("source"))))
        sources = units.groupBy("source_key", "source").agg(
            F.expr("sum(size * repeats) AS source_size"), F.count("*").alias("n_units")
        )
        self._docs = docs
        self._sources = stored(
            _with_target_sizes(stored(weights(stored(sources))), share, max_copies)
        )

        targets = self._sources.select("source_key", "source_size", "target", "n_units")
        units = salted_join(
            units, targets, ["source_key"], "inner", spread_by=["row_key"]
        )
        sampling_rate = F.least(
            F.try_divide("target", "source_size"), F.lit(float(max_copies))
        )
        expected_copies = F.when(
            F.col("size") > 0, sampling_rate * F.col("repeats")
        ).otherwise(0.0)
        leaves = units.withColumns(
            {
                "whole": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
                "node": F.pmod(
                    F.xxhash64(F.lit(seed), "row_key"), F.ceil(units.n_units / fan_in)
                ),
            }
        )
        max_units = self._sources.agg(F.max("n_units")).first()[0] or 0
        rounded = _round_probabilities(leaves, max_units, fan_in, seed)
        copies = F.col("whole") + F.round("chance").cast("bigint")
        self._units = rounded.withColumn("copies", copies)

    def targets(self) -> DataFrame:
        """Return (source, weight, source_size, target) for each source."""
        return self._sources.select("source", "weight", "source_size", "target")

    def copies(self) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, copies) for each input row."""
        row_copies = F.expr(
            "copies div repeats + IF(copy < copies % repeats, 1, 0)"
        ).alias("copies")
        rows = repeat_rows(self._units, "repeats")
        return rows.select(
            "doc_id", "source", "size", "source_size", "target", row_copies
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, unchanged, repeated by its copy count."""
        return take_rows(self._docs, self._units)


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add `target` by raising the size per unit weight until uncapped sources fill the budget."""
    weight = F.col("weight").cast("double")
    max_size = F.col("source_size") * float(max_copies)
    invalid_count = F.count_if(weight.isNull() | F.isnan(weight) | (weight < 0))
    corpus_size, n_invalid = sources.agg(total("source_size"), invalid_count).first()
    if n_invalid:
        raise ValueError("every source needs a weight of 0 or more")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        capped_size, uncapped_weight = sources.agg(
            total(max_size, is_capped), total(weight, ~is_capped)
        ).first()
        next_scale = (
            (corpus_size * share - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, max_size))
        scale = next_scale


def _round_probabilities(
    units: DataFrame, max_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Round probabilities one tree level at a time. At most one per source remains fractional."""
    columns = [
        "row_key",
        *(name for name in units.columns if name not in ("row_key", "chance")),
    ]
    is_fractional = F.expr("chance > 0 AND chance < 1")
    resolved = []
    while max_units > 1:
        members = F.sort_array(F.collect_list(F.struct(*columns, "chance"))).alias(
            "members"
        )
        nodes = units.groupBy("source_key", "node").agg(members)
        node_seed = F.xxhash64(F.lit(seed), F.lit(len(resolved)), "source_key", "node")
        sizes = F.col("members.size")
        probs = F.col("members.chance")
        rounded = applied(
            pivotal_round, "array<double>", sizes, probs, node_seed
        ).alias("chance")
        level = nodes.select("members", rounded).select(
            F.inline(F.arrays_zip("members", "chance"))
        )
        level = stored(level.select(*(f"members.{name}" for name in columns), "chance"))
        resolved.append(level.filter(~is_fractional))
        units = level.filter(is_fractional).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        max_units = -(-max_units // fan_in)
    return union_all([*resolved, units])


def pivotal_round(
    sizes: Sequence[int], chances: Sequence[float], seed: int
) -> list[float]:
    """Round the probabilities in `chances` to 0 or 1, leaving at most one fractional.

    Preserves each probability's expected value and the size-weighted sum.
    """
    rng = random.Random(seed)
    result = list(chances)
    pivot = None
    for current, prob in enumerate(chances):
        if not 0 < prob < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        pivot_mass = result[pivot] * sizes[pivot]
        total_mass = pivot_mass + prob * sizes[current]
        min_mass = max(total_mass - sizes[current], 0)
        max_mass = min(total_mass, sizes[pivot])
        pivot_wins = rng.random() * (max_mass - min_mass) < pivot_mass - min_mass
        winner, loser = (pivot, current) if pivot_wins else (current, pivot)
        winner_mass = min(total_mass, sizes[winner])
        result[winner], result[loser] = winner_mass / sizes[winner], min(
            (total_mass - winner_mass) / sizes[loser], 1.0
        )
        pivot = next((i for i in (winner, loser) if 0 < result[i] < 1), None)
    return result
