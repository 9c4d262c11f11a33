"""Build sorted, size-balanced shards using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed from exact counts rather than a sample. Each pass sums the bytes between
candidate boundaries over a narrow table of keys and sizes, and the next pass refines only the bins
whose splitters are still out of tolerance. The full rows are shuffled only once, at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.llm.rows import (
    long_to_bytes,
    pack_row,
    to_sortable_bytes,
    stored,
    unpack_row,
)
from starloom.llm.tasks import to_utf8_bytes

_PROBES_PER_PASS = 4096
# Each range is processed by one task, so range sizes only need to be roughly balanced.
_RANGE_TOLERANCE = 0.1
_MIN_RANGE_BYTES = 2**20
_MAX_RANGE_BYTES = 2**28


class Boundary(NamedTuple):
    """A boundary with the exact count and byte size of the rows whose hex key is below `key`."""

    rows: int
    size: int
    key: str


class _Bin(NamedTuple):
    """A histogram bin for keys in [`low`, `high`], with cumulative totals for all lower keys."""

    rows_below: int
    size_below: int
    low: str
    high: str
    rows: int
    size: int

    def nearest_cut(self, target: float) -> Boundary:
        if target - self.size_below <= self.size / 2:
            return Boundary(self.rows_below, self.size_below, self.low)
        # "!" sorts before every hex digit, so this key sorts after `high` and before any later key.
        return Boundary(
            self.rows_below + self.rows, self.size_below + self.size, self.high + "!"
        )


def document_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text, plus one for the document terminator."""
    return F.length(to_utf8_bytes(text)).cast("bigint") + 1


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns to `docs` (doc_id, text, ...).

    Shards, and the slots within each, are numbered consecutively from 0 in `key` order (string or
    binary; nulls first). The default key is a hash of the text followed by the id. This randomizes
    the corpus order and keeps duplicate texts adjacent, but lets a large group of them span shards.

    Each boundary is within `tolerance` (a fraction of the shard size) of its ideal offset, or else
    at the nearest key change. Very long texts, or fewer rows than shards, can therefore leave
    shards empty. Rows with equal keys, such as duplicates, get adjacent slots in the same shard.
    Null or empty text has size 1.
    """
    text = F.col("text")
    if key is None:
        key = F.concat(
            long_to_bytes(F.xxhash64(to_utf8_bytes(text))),
            to_sortable_bytes(F.col("doc_id")),
        )
    partitioned, range_starts, shard_bounds = partition_by_range(
        docs, key, document_size(text), n_shards, tolerance
    )
    shard_offsets = [0, *(boundary.rows for boundary in shard_bounds)]
    shard_by_range = [
        bisect_right(shard_offsets, start.rows) - 1 for start in range_starts
    ]
    slot_offsets = [
        start.rows - shard_offsets[shard]
        for start, shard in zip(range_starts, shard_by_range)
    ]
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return partitioned.select(
        *unpack_row(docs, "size", "shard", "slot"),
        "size",
        _array_literal(shard_by_range, "int")[F.col("range")].alias("shard"),
        (_array_literal(slot_offsets, "bigint")[F.col("range")] + index_in_range).alias(
            "slot"
        ),
    )


def partition_by_range(
    rows: DataFrame,
    key: Column,
    size: Column,
    n_shards: int = 1,
    tolerance: float = 0.0,
) -> tuple[DataFrame, list[Boundary], list[Boundary]]:
    """Shuffle rows once into ascending key ranges, one per partition, with none spanning shards.

    Returns the DataFrame (row, key, size, range), the start of each range, and the shard
    boundaries. A shard can contain many ranges, so the shard count does not limit parallelism.
    """
    if n_shards < 1 or not 0 <= tolerance < 0.5:
        raise ValueError("there must be a shard, and the tolerance must be in [0, 0.5)")
    keyed = rows.select(
        pack_row(rows), F.hex(to_utf8_bytes(key)).alias("key"), size.alias("size")
    )
    sizes = stored(keyed.drop("row"))
    root_bin = _Bin(0, 0, *sizes.agg(*_bin_aggregates()).first())
    starts_by_offset = {0: Boundary(0, 0, "")}
    shard_bounds = []
    if root_bin.rows:
        n_partitions = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .numShufflePartitions()
        )
        range_bytes = min(
            max(root_bin.size / n_partitions, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES
        )
        ranges_per_shard = max(math.ceil(root_bin.size / n_shards / range_bytes), 1)
        step = root_bin.size / (n_shards * ranges_per_shard)
        targets = [
            (
                i * step,
                step
                * (
                    _RANGE_TOLERANCE
                    if i % ranges_per_shard
                    else tolerance * ranges_per_shard
                ),
            )
            for i in range(1, n_shards * ranges_per_shard)
        ]
        bounds = _find_boundaries(sizes, root_bin, targets)
        shard_bounds = sorted(bounds[ranges_per_shard - 1 :: ranges_per_shard])
        starts_by_offset.update(
            {b.rows: b for b in bounds if 0 < b.rows < root_bin.rows}
        )
    range_starts = sorted(starts_by_offset.values())
    with_range = keyed.withColumn(
        "range", _find_range_index(F.col("key"), range_starts)
    )
    return (
        with_range.repartitionById(len(range_starts), "range"),
        range_starts,
        shard_bounds,
    )


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.count("*"), total("size")]


def _find_boundaries(
    sizes: DataFrame, root_bin: _Bin, targets: Sequence[tuple[float, float]]
) -> list[Boundary]:
    """For each (target, max_error), find a boundary with approximately `target` bytes below it."""
    bins = [root_bin] * len(targets)
    while True:
        bounds = [bin_.nearest_cut(target) for bin_, (target, _) in zip(bins, targets)]
        pending = [
            i
            for i, (target, max_error) in enumerate(targets)
            if abs(bounds[i].size - target) > max_error and bins[i].low != bins[i].high
        ]
        if not pending:
            return bounds
        children_by_bin = _split_bins(sizes, {bins[i] for i in pending})
        for i in pending:
            children = children_by_bin[bins[i]]
            bins[i] = children[
                bisect_right(children, targets[i][0], key=lambda b: b.size_below) - 1
            ]


def _split_bins(sizes: DataFrame, bins: set[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split each bin on the digits after its common key prefix, in a single pass over `sizes`."""
    bin_by_prefix = {commonprefix([bin_.low, bin_.high]): bin_ for bin_ in bins}
    prefixes_by_length = defaultdict(list)
    for prefix in bin_by_prefix:
        prefixes_by_length[len(prefix)].append(prefix)
    candidates = [
        (F.substring("key", 1, length), prefixes)
        for length, prefixes in prefixes_by_length.items()
    ]
    prefix = F.coalesce(
        *(
            F.when(key_prefix.isin(prefixes), key_prefix)
            for key_prefix, prefixes in candidates
        )
    )
    n_digits = max(int(math.log2(_PROBES_PER_PASS / len(bins))) // 4, 1)
    histogram = (
        sizes.withColumn("prefix", prefix)
        .filter(F.isnotnull("prefix"))
        .groupBy("prefix", F.left("key", F.length("prefix") + n_digits))
        .agg(*_bin_aggregates())
    )
    children_by_bin = defaultdict(list)
    for prefix, _, *stats in sorted(histogram.collect()):
        parent = bin_by_prefix[prefix]
        previous = (
            children_by_bin[parent][-1]
            if children_by_bin[parent]
            else parent._replace(rows=0, size=0)
        )
        offsets = (
            previous.rows_below + previous.rows,
            previous.size_below + previous.size,
        )
        children_by_bin[parent].append(_Bin(*offsets, *stats))
    return children_by_bin


def _array_literal(values: Iterable[object], type_name: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{type_name}>")


def _find_range_index(key: Column, range_starts: Sequence[Boundary]) -> Column:
    """Return the index of the last range starting at or before `key`, using binary search."""
    start_keys = _array_literal((start.key for start in range_starts), "string")
    strides = _array_literal(
        (2**bit for bit in reversed(range(len(range_starts).bit_length()))), "int"
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda i, stride: F.when(
            F.get(start_keys, i + stride) <= key, i + stride
        ).otherwise(i),
    )
