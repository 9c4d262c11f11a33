"""Word-level Wu-Manber multi-pattern search (Wu and Manber, 1994), backed by flat arrays.

Each pattern is a range in one shared sequence, so overlapping windows of a text need only a few
integers each instead of a copy of their words. Hashes are used only to skip ahead and select
candidates; every match is verified by a full comparison. The tables use Python's built-in `hash`,
so they are valid only in the process that built them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from operator import eq

import numpy as np

Words = tuple[bytes, ...]

# Minimum number of shift table slots per pattern block.
_SLOTS_PER_BLOCK = 8
_MIN_SLOTS = 2**20
_MAX_SHIFT = np.iinfo(np.uint8).max


class WuManber:
    """Matcher for the patterns `words[end - length : end]`, which must be sorted by end offset.

    The tables index each pattern's *span*: its suffix with the length of the shortest pattern.
    """

    def __init__(self, words: Words, ends: np.ndarray, lengths: np.ndarray) -> None:
        self._words = words
        self._span = int(lengths.min())
        # With many patterns, every common bigram ends some pattern, so long spans use larger blocks.
        self._block = min(self._span, max(2, min(self._span // 3, 4)))
        self._build_shifts(ends)
        self._build_buckets(ends, lengths)

    def _ranges(self, ends: np.ndarray, lengths: np.ndarray | int) -> Iterator[Words]:
        return map(
            self._words.__getitem__, map(slice, (ends - lengths).data, ends.data)
        )

    def _hashes(self, ends: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return np.fromiter(map(hash, self._ranges(ends, lengths)), np.int64, len(ends))

    def _build_shifts(self, ends: np.ndarray) -> None:
        """Build the shift table: per slot, the minimum distance from its blocks to a span's end."""
        default_shift = min(self._span - self._block + 1, _MAX_SHIFT)
        n_blocks = default_shift + int(np.minimum(np.diff(ends), default_shift).sum())
        n_slots = max(2 ** (n_blocks * _SLOTS_PER_BLOCK).bit_length(), _MIN_SLOTS)
        self._shifts = np.full(n_slots, default_shift, np.uint8)
        # Pattern-ending blocks have shift 0, so only the first of consecutive ends needs a lookback.
        run_starts = ends[np.diff(ends, prepend=-1) > 1]
        for shift in reversed(range(default_shift)):
            hashes = self._hashes(run_starts - shift if shift else ends, self._block)
            self._shifts[hashes & (n_slots - 1)] = shift

    def _build_buckets(self, ends: np.ndarray, lengths: np.ndarray) -> None:
        """Sort the patterns by span hash and deduplicate adjacent identical patterns."""
        span_hashes = self._hashes(ends, self._span)
        full_hashes = np.zeros(len(ends), np.int32)
        exceeds_span = lengths > self._span
        full_hashes[exceeds_span] = self._hashes(
            ends[exceeds_span], lengths[exceeds_span]
        )
        order = np.lexsort((full_hashes, span_hashes))
        span_hashes, ends, lengths = span_hashes[order], ends[order], lengths[order]
        duplicate_idx = np.flatnonzero(span_hashes[1:] == span_hashes[:-1]) + 1
        adjacent_patterns = (
            self._ranges(ends[idx], lengths[idx])
            for idx in (duplicate_idx, duplicate_idx - 1)
        )
        duplicate_idx = duplicate_idx[
            np.fromiter(map(eq, *adjacent_patterns), bool, len(duplicate_idx))
        ]
        self._ends = ends
        self._keys, self._lengths = np.delete(span_hashes, duplicate_idx), np.delete(
            lengths, duplicate_idx
        )
        self._firsts = np.delete(
            np.arange(len(ends) + 1, dtype=ends.dtype), duplicate_idx
        )

    def ends_of(self, pattern_id: int) -> np.ndarray:
        """Return the end offsets of all input patterns identical to one reported by `find`."""
        return self._ends[self._firsts[pattern_id] : self._firsts[pattern_id + 1]]

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, pattern_id) for every match, including overlapping ones."""
        block_size = self._block
        shifts = self._shifts.data
        slot_mask = len(self._shifts) - 1
        end, n_words = self._span, len(words)
        while end <= n_words:
            shift = shifts[hash(words[end - block_size : end]) & slot_mask]
            if not shift:
                yield from self._ending_at(words, end)
            end += shift or 1

    def _ending_at(self, words: Words, end: int) -> Iterator[tuple[int, int, int]]:
        span_hashes = self._keys.data
        window_hash = hash(words[end - self._span : end])
        pattern_id = bisect_left(span_hashes, window_hash)
        while pattern_id < len(span_hashes) and span_hashes[pattern_id] == window_hash:
            length = self._lengths.item(pattern_id)
            pattern_end = self._ends.item(self._firsts.item(pattern_id))
            if (
                length <= end
                and words[end - length : end]
                == self._words[pattern_end - length : pattern_end]
            ):
                yield end - length, end, pattern_id
            pattern_id += 1
