"""Encode batches of text to token IDs with a given tokenizer, inside a Spark task."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_PROBE = "One  isn't\t2.5, É́ ́x!\r\n\n (ΟΔΟΣ) 東京 'll\x0b\x0c"


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id: int = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more UTF-8 texts into concatenated token IDs and per-text end offsets."""
        ids = self._each(texts.to_pylist())
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def _each(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (encode([text], add_special_tokens=False)[0] for text in decoded)
        return [np.array(encoding.ids, np.int32) for encoding in encodings]


class WordEncoder(TextEncoder):
    """Matches `TextEncoder` output several times faster, for tokenizers that discard whitespace.

    With these tokenizers, a text's token IDs are the concatenation of its words' IDs, so words are
    looked up in a bounded cache and only cache misses are tokenized. A tokenizer that violates
    this property on a probe string is rejected.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        (expected_ids,) = self._each([_PROBE.encode()])
        # Words are tokenized in batches. No word contains the separator, so its ID delimits them.
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        if not np.array_equal(
            self.encode(pa.array([_PROBE.encode()]))[0], expected_ids
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if len(self._words) > _CACHED_WORDS or self._ids.nbytes > 64 * _CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._learn(unique_words.take(cache_misses))
        return self._ids.take(cache_indices)

    def _learn(self, new_words: pa.Array) -> None:
        words = new_words.to_pylist()
        separator = _SEPARATOR.encode()
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            self._each(separator.join(batch) + separator for batch in batches)
        )
        is_sep = ids == self._separator_id
        offsets = np.append(0, np.flatnonzero(is_sep) - np.arange(len(words))).astype(
            np.int32
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, ids[~is_sep])]
        )
