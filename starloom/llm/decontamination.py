"""Detect benchmark contamination with Wu-Manber multi-pattern search (Wu and Manber, 1994).

Matching operates on words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The patterns are all word n-grams (sliding windows) of the benchmark items. The search
runs within the corpus's existing partitions, so the corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import total
from starloom.llm.rows import let, pack_row, row_key, stored, unpack_row
from starloom.llm.sharding import document_size
from starloom.llm.tasks import applied, cache_per_worker, to_utf8_bytes
from starloom.llm.wu_manber import Words, WuManber
from starloom.operators.frames import expand_struct_once, union_all

# Lowercase A-Z and map every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_MATCH_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "contaminated")


def _words(text: bytes) -> Words:
    return tuple(text.translate(_NORMALIZATION_TABLE).split())


class _BenchmarkMatcher:
    """Matches text against the n-grams of a block of benchmark items, held as one word sequence."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        words, self._item_ends = _concat_words(text for _, text in items)
        ends, lengths = _windows(self._item_ends, window)
        # The shortest pattern limits the shift distance, so bucket lengths by powers of two.
        length_buckets = np.frexp(lengths)[1].astype(np.uint8)
        self._searchers = [
            WuManber(
                words, ends[length_buckets == bucket], lengths[length_buckets == bucket]
            )
            for bucket in np.unique(length_buckets)
        ]

    def search(
        self, text: bytes, previous: dict | None
    ) -> tuple[int, list[tuple], list[str]]:
        """Return the word count, matched spans and item IDs, merging in any `previous` matches."""
        words = _words(text)
        matches = (
            [(span["start"], span["end"]) for span in previous["spans"]]
            if previous
            else []
        )
        matched_ids = set(previous["item_ids"] if previous else ())
        for searcher in self._searchers:
            patterns = set()
            for start, end, pattern in searcher.find(words):
                matches.append((start, end))
                patterns.add(pattern)
            if patterns:
                ends = np.concatenate(
                    [searcher.ends_of(pattern) for pattern in patterns]
                )
                item_indices = np.unique(np.searchsorted(self._item_ends, ends))
                matched_ids.update(self._item_ids[index] for index in item_indices)
        spans = []
        for start, end in sorted(matches):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
        return len(words), spans, sorted(matched_ids - {None})


def _concat_words(texts: Iterable[bytes]) -> tuple[Words, np.ndarray]:
    """Return the concatenated, interned words of all texts and the end offset of each text."""
    vocabulary: dict[bytes, bytes] = {}
    words, ends = [], []
    for text_words in map(_words, texts):
        words.extend(map(vocabulary.setdefault, text_words, text_words))
        ends.append(len(words))
    return tuple(words), np.array(ends, np.int32)


def _windows(item_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram end offsets and lengths for concatenated items. A short item is one n-gram."""
    item_sizes = np.diff(item_ends, prepend=np.int32(0))
    lengths = np.minimum(item_sizes, window)
    ends = np.arange(1, item_sizes.sum() + 1, dtype=np.int32)
    is_ngram_end = ends >= np.repeat(item_ends - item_sizes + lengths, item_sizes)
    return ends[is_ngram_end], np.repeat(lengths, item_sizes)[is_ngram_end]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Annotate every row of `docs` (text, ...) with its overlap with `benchmark` (item_id, text).

    An item's patterns are its n-grams of `window` words; a shorter item is a single pattern, and
    an item with no words has none. `spans` holds the merged ranges of matched words (zero-based,
    end-exclusive), and `n_hit` is the number of matched words out of `n_words`. `item_ids` lists
    the distinct matched item IDs as sorted strings; items with a null ID match but are not listed.
    A document is `contaminated` if it has a match and at least `min_percent` percent of its words
    are matched. Null and empty texts have no words, and duplicate rows get identical results.

    The benchmark is broadcast in blocks of about `block_bytes` of text; a worker needs about 12x
    that much memory to build its lookup tables. Each additional block costs another corpus scan.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
    )
    total_bytes = items.agg(total(document_size(F.col("text")))).first()[0]
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    null_match = F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>")

    def search_block(block: int, previous: Column) -> Column:
        block_df = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block
        ).distinct()
        block_items = [(item_id, bytes(text)) for item_id, text in block_df.collect()]
        get_matcher = cache_per_worker(spark, _BenchmarkMatcher, block_items, window)
        text = to_utf8_bytes(F.col("row.text"))
        return applied(
            lambda *row: get_matcher().search(*row), _MATCH_SCHEMA, text, previous
        )

    keyed_df = docs.select(row_key(docs), pack_row(docs))
    if n_blocks > 1:
        pass_dfs = (
            keyed_df.select("row_key", expand_struct_once(search_block(n, null_match)))
            for n in range(1, n_blocks)
        )
        keyed_df = keyed_df.join(_merge_pass_results(pass_dfs), "row_key", "left")
    match_result = search_block(0, F.col("earlier") if n_blocks > 1 else null_match)
    matches_df = keyed_df.select("row", expand_struct_once(match_result))
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    is_contaminated = let(
        n_hit, lambda n: (n > 0) & (n * 100 >= F.col("n_words") * min_percent)
    )
    annotated_df = matches_df.withColumns(
        {"n_hit": n_hit, "contaminated": is_contaminated}
    )
    return annotated_df.select(*unpack_row(docs, *_RESULT_COLUMNS), *_RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving the input columns."""
    annotated_df = find_contamination(
        docs.select(pack_row(docs), "text"), benchmark, **options
    )
    return annotated_df.filter(~F.col("contaminated")).select(*unpack_row(docs))


def _merge_pass_results(pass_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine spans and item IDs from all passes into (row_key, earlier) for rows with matches."""
    match_dfs = [stored(df.filter(F.size("spans") > 0).distinct()) for df in pass_dfs]
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return (
        union_all(match_dfs)
        .groupBy("row_key")
        .agg(F.struct(*agg_exprs).alias("earlier"))
    )
