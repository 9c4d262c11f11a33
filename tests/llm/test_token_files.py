from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starloom.llm import encoders, queries
from starloom.llm.encoders import WordEncoder
from starloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset


def get_tokenizer_path(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(Path(get_tokenizer_path()).read_text())


def test_token_id_files_query_matches_full_text_tokenization(spark, data_dir, encode):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    token_ids = [np.array([*encode(doc["text"]), 2], "<u4") for doc in docs]
    start_offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (d["doc_id"], start, len(ids), zlib.crc32(ids))
        for d, start, ids in zip(docs, start_offsets, token_ids)
    ]
    assert to_multiset(queries.token_id_files(spark, data_dir)) == to_multiset(expected)


def test_edge_case_rows_round_trip_in_id_order_and_files_support_memmap(
    spark, tmp_path, encode
):
    output_dir = tmp_path / "to kens [1]"
    docs_df = add_conflicting_columns(
        create_df(spark, make_edge_case_documents()), "key", "start"
    )
    (part,) = write_token_files(
        docs_df, str(output_dir), get_tokenizer_path(), 2, by_word=True
    ).collect()
    (output_dir / "part-00000-abandoned.bin").write_bytes(b"left by a failed attempt")
    rows = read_token_files(spark, str(output_dir)).orderBy("position").collect()
    assert to_multiset((r.doc_id, *r.ids) for r in rows) == to_multiset(
        (doc[0], *encode(doc[1]), 2) for doc in make_edge_case_documents()
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys) and [row.position for row in rows] == list(
        range(len(rows))
    )

    tokens = np.memmap(output_dir / f"{part.stem}.bin", "<u2", "r")
    offsets = np.memmap(output_dir / f"{part.stem}.idx", "<u8", "r")
    assert offsets.tolist() == [*(row.start for row in rows), len(tokens)]
    assert tokens.tolist() == [token for row in rows for token in row.ids]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), get_tokenizer_path(), 2)


def test_supports_byte_bpe_and_uint32_ids_and_detects_truncated_file(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand a line."
    docs_df = create_df(spark, [(1, text, None, None)])
    with pytest.raises(ValueError, match="independently"):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, 2, by_word=True)
    (part,) = write_token_files(
        docs_df, str(tmp_path), tokenizer_path, 70_000
    ).collect()
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert (part.id_type, row.ids[-1]) == ("<u4", 70_000)
    assert Tokenizer.from_file(tokenizer_path).decode(row.ids[:-1]) == text
    (tmp_path / f"{part.stem}.bin").write_bytes(bytes(4))
    with pytest.raises(PythonException, match="do not match"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_dataset(spark):
    assert queries.encode_and_read_back(create_df(spark, [])).collect() == []


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "Σ",
    "İ",
    "'s",
    "<|endoftext|>",
    "e",
    "1",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(word_encoder, encode, texts):
    token_ids, end_offsets = word_encoder.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    assert [ids.tolist() for ids in np.split(token_ids, end_offsets[:-1])] == list(
        map(encode, texts)
    )


def test_word_encoder_stays_correct_after_cache_eviction(
    word_encoder, encode, monkeypatch
):
    monkeypatch.setattr(encoders, "_CACHED_WORDS", 50)
    for seed in (1, 2, 3, 1, 2):
        token_ids, _ = word_encoder.encode(pa.array([prose(seed, 600).encode()]))
        assert token_ids.tolist() == encode(prose(seed, 600))
