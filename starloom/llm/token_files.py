"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a folder of parts in ascending document id order. All numbers are little-endian.

- `<stem>.bin`: the concatenated token ids of the part's documents, as uint16, or uint32 if needed.
- `<stem>.idx`: uint64 offsets into those token ids, one per document plus a final end offset.
- `<stem>.docs`: for each document, an int64 id and a flag byte that is 1 if the id is null.
- `manifest`: a Parquet table with one row per part. Its `token_base` and `doc_base` are the prefix
  sums that convert offsets within a part to global offsets. Files that it does not list are
  orphans from failed task attempts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.llm.encoders import TextEncoder, WordEncoder
from starloom.llm.rows import long_to_bytes, to_sortable_bytes, stored
from starloom.llm.sharding import document_size, partition_by_range
from starloom.llm.tasks import (
    MANIFEST,
    attempt_file_stem,
    create_dataset_folder,
    cache_per_worker,
    to_utf8_bytes,
)
from starloom.sources.task_files import resolve_filesystem

DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_TEXT_BYTES_PER_BATCH = 2**22
_TOKENS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into a new dataset and return its manifest.

    `tokenizer_file` is a JSON file in the `tokenizers` library format. No special tokens are added
    except `end_id` after each document, so null or empty text encodes to just that id. All rows are
    written, including duplicates. Equal document ids are ordered by a hash of the text, and null
    ids sort last. `by_word` encodes each distinct word once; see `WordEncoder`.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder_class = WordEncoder if by_word else TextEncoder
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id")
    id_type = (
        "<u2"
        if max(encoder_class(tokenizer_json).largest_id, end_id) < 2**16
        else "<u4"
    )
    folder = create_dataset_folder(spark, location)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes(F.col("text"))
    ).toDF("doc_id", "text")
    sort_key = F.concat(
        to_sortable_bytes(F.col("doc_id")), long_to_bytes(F.xxhash64("text"))
    )
    partitioned, _, _ = partition_by_range(
        texts, sort_key, document_size(F.col("text"))
    )
    encoder = cache_per_worker(spark, encoder_class, tokenizer_json)
    write_partition = partial(_write_part, folder.uri, encoder, end_id, id_type)
    sorted_docs = partitioned.sortWithinPartitions("key").select("row.*")
    parts = sorted_docs.mapInArrow(
        write_partition, "part bigint, stem string, n_docs bigint, n_tokens bigint"
    )

    cumulative_window = Window.orderBy("part")
    manifest = stored(parts).withColumns(
        {
            "doc_base": F.sum("n_docs").over(cumulative_window) - F.col("n_docs"),
            "token_base": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
            "id_type": F.lit(id_type),
        }
    )
    manifest.write.parquet(folder.child(MANIFEST))
    return spark.read.parquet(escape_glob(folder.child(MANIFEST)))


def read_token_files(
    spark: SparkSession, location: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read a dataset as one (doc_id, position, start, n_tokens, ids) row per document.

    `position` is the document's zero-based index and `start` is its global token offset. `ids` is
    an array of token ids, or packed little-endian uint32 values if `as_bytes` is set.
    """
    folder = Folder(spark, location)
    manifest = spark.read.parquet(escape_glob(folder.child(MANIFEST)))
    parts = manifest.repartitionById(
        max(manifest.count(), 1), F.col("part").cast("int")
    )
    ids_ddl = "binary" if as_bytes else "array<int>"
    schema = (
        f"doc_id bigint, position bigint, start bigint, n_tokens bigint, ids {ids_ddl}"
    )
    return parts.mapInArrow(partial(_read_parts, folder.uri, as_bytes), schema)


def _batch_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) index ranges that total at most `max_size`, or hold one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        end = max(max_end, start + 1)
        yield start, end
        start = end


def _write_part(
    location: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, path = resolve_filesystem(location)
    stem, n_docs, n_tokens = attempt_file_stem(), 0, 0
    with ExitStack() as stack:
        token_file, index_file, docs_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{stem}.{suffix}")
            )
            for suffix in ("bin", "idx", "docs")
        )
        index_file.write(np.zeros(1, "<u8").tobytes())
        for batch in chain([first_batch], batches):
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, end in _batch_ranges(
                np.append(0, sizes.cumsum()), _TEXT_BYTES_PER_BATCH
            ):
                ids, end_offsets = encoder().encode(batch["text"][start:end])
                token_file.write(
                    np.insert(ids.astype(id_type), end_offsets, end_id).tobytes()
                )
                end_offsets = (
                    n_tokens
                    + end_offsets.astype(np.int64)
                    + np.arange(1, len(end_offsets) + 1)
                )
                index_file.write(end_offsets.astype("<u8").tobytes())
                n_tokens = int(end_offsets[-1])
            entries = np.empty(len(batch), DOCUMENT_ENTRY)
            entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            entries["is_null"] = (
                batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            )
            docs_file.write(entries.tobytes())
            n_docs += len(batch)
    partition_id = TaskContext.get().partitionId()
    manifest_row = {
        "part": partition_id,
        "stem": stem,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _open_input_file(location: str, name: str) -> pa.NativeFile:
    """Memory-map a local file for zero-copy reads, or open a remote file for range reads."""
    filesystem, path = resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return filesystem.open_input_file(f"{path}/{name}")


def _read_parts(
    location: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        id_type = np.dtype(part["id_type"])
        with ExitStack() as stack:
            token_file, index_file, docs_file = (
                stack.enter_context(
                    _open_input_file(location, f"{part['stem']}.{suffix}")
                )
                for suffix in ("bin", "idx", "docs")
            )
            offsets = np.frombuffer(index_file.read_buffer(), "<u8").astype(np.int64)
            entries = np.frombuffer(docs_file.read_buffer(), DOCUMENT_ENTRY)
            actual_counts = (
                len(offsets) - 1,
                len(entries),
                token_file.size() / id_type.itemsize,
            )
            if actual_counts != (part["n_docs"], part["n_docs"], part["n_tokens"]):
                raise ValueError(
                    f"the files of {part['stem']} do not match the manifest"
                )
            for start, end in _batch_ranges(offsets, _TOKENS_PER_BATCH):
                batch_offsets = offsets[start : end + 1] - offsets[start]
                ids = np.frombuffer(
                    token_file.read_buffer(int(batch_offsets[-1]) * id_type.itemsize),
                    id_type,
                )
                batch_entries = entries[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            batch_entries["doc_id"].copy(),
                            mask=batch_entries["is_null"].copy(),
                        ),
                        "position": part["doc_base"] + np.arange(start, end),
                        "start": part["token_base"] + offsets[start:end],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": _split_by_document(
                            ids.astype("<i4"), batch_offsets.astype(np.int32), as_bytes
                        ),
                    }
                )


def _split_by_document(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids)
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
