"""Word shingling and circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Words are byte sequences split on ASCII whitespace, with A-Z lowercased. A text shorter than the
shingle width produces a single shingle of all its words; a text with no words produces none.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_DIMENSIONS = 2**20
_SHINGLE_BATCH_SIZE = 1024
_PARITY_BITS = 4096
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def band_count(threshold: float, band_rows: int, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to meet `false_negative_rate` at the threshold."""
    if threshold == 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**band_rows))
    )


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of `shingles(text, width)`."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = hashes[:-1] * _ODD_MULTIPLIER
        hashes = (hashes ^ (hashes >> np.uint64(32))) + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each hash toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    counts = np.bincount(
        (hashes % np.uint64(_PARITY_BITS)).astype(np.intp), minlength=_PARITY_BITS
    )
    return np.packbits(counts % 2 == 1).view(np.int64)


class CirculantMinHash:
    """MinHash using two permutations instead of one per signature coordinate.

    The first permutes a set's indices across the dimensions. Coordinate k is the minimum of the
    second, circularly shifted by k, over the permuted indices. An element's values for all
    coordinates are therefore contiguous in a single lookup table.
    """

    def __init__(self, bands: int, band_rows: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        signature_length = bands * band_rows
        self.scatter = rng.permutation(_DIMENSIONS).astype(np.int32)
        self.ranks = rng.permutation(_DIMENSIONS).astype(np.int32)
        wrapped = np.concatenate([self.ranks, self.ranks[: signature_length - 1]])
        self._shifted = sliding_window_view(wrapped, signature_length)
        self._band_mixers = rng.randint(
            0, 2**64, (bands, band_rows), np.uint64
        ) | np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.scatter[hashes % np.uint64(_DIMENSIONS)]
        offsets = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        minima = [
            self._shifted[indices[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for i in offsets
        ]
        return np.minimum.reduce(minima)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per band, hashed separately to avoid cross-band collisions."""
        bands = self.signature(hashes).reshape(self._band_mixers.shape) + 1
        return (bands.astype(np.uint64) * self._band_mixers).sum(axis=1).view(np.int64)
