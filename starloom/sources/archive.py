"""Restore source files from Parquet archive tables.

An archive stores either one row per file (`file_key` and a text or binary column) or one row per
line (`file_key`, `line_no`, `line`). Executors write each file to a temporary path and rename it
on completion, so streaming readers never see a partial file. Existing files are skipped, so a
retried task writes only the missing ones.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.filesystem import Folder
from starloom.operators.frames import estimated_bytes
from starloom.sources.files import (
    PIECE_SUFFIX,
    FileSet,
    escape_file_key,
    estimate_task_count,
)
from starloom.sources.task_files import resolve_filesystem

LINES_PER_CHUNK = 250_000


def restore_files(archive: DataFrame, content_col: str, output_dir: str) -> FileSet:
    """Write each row's `content_col` value to the file named by its `file_key`."""
    chunks = archive.select(
        "file_key", F.lit(0).alias("piece"), F.col(content_col).alias("chunk")
    )
    num_tasks = estimate_task_count(
        archive.sparkSession, archive.count(), estimated_bytes(archive)
    )
    return _write(chunks.repartition(num_tasks, "file_key"), output_dir)


def restore_lines(
    archive: DataFrame,
    output_dir: str,
    header_lines: int = 0,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> FileSet:
    """Write each file's lines in order.

    A file longer than `lines_per_piece` is split into part files that are written in parallel.
    Each part repeats the file's first `header_lines` lines.
    """
    part_index = F.floor((F.col("line_no") - 1) / lines_per_piece).alias("piece")
    lines = archive.select("file_key", part_index, "line_no", "line")
    if header_lines:
        later_parts = archive.filter(F.col("line_no") > lines_per_piece).select(
            "file_key", part_index
        )
        headers = archive.filter(F.col("line_no") <= header_lines)
        repeated_headers = later_parts.distinct().join(headers, "file_key")
        lines = lines.unionByName(repeated_headers.select(*lines.columns))
    chunks = (
        lines.repartition("file_key", "piece")
        .sortWithinPartitions("file_key", "piece", "line_no")
        .select("file_key", "piece", F.concat("line", F.lit("\n")).alias("chunk"))
    )
    return replace(_write(chunks, output_dir), repeated_lines=header_lines)


def strip_byte_order_marks(archive: DataFrame) -> DataFrame:
    """Strip the BOM from each file's first line, matching how restored files are read."""
    has_bom = (F.col("line_no") == 1) & F.col("line").startswith("\ufeff")
    line = F.when(has_bom, F.substr("line", F.lit(2))).otherwise(F.col("line"))
    return archive.withColumn("line", line)


def _write(chunks: DataFrame, output_dir: str) -> FileSet:
    """Write (file_key, piece, chunk) rows to files. Each part file's rows must be contiguous."""
    root = Folder(chunks.sparkSession, output_dir)
    root.make()
    named_chunks = chunks.selectExpr(
        "concat(piece, ' ', file_key) AS name", "binary(chunk) AS chunk"
    )
    write_df = named_chunks.mapInArrow(partial(_write_files, root.uri), "done int")
    write_df.write.format("noop").mode("append").save()
    return FileSet(root.uri, safe_names=True)


def _iter_chunks_by_name(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        chunks_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["chunk"]
        )
        concatenated = pc.binary_join(
            chunks_by_run, pa.scalar(b"", batch["chunk"].type)
        )
        yield from zip(
            runs.values.to_pylist(), (chunk.as_buffer() for chunk in concatenated)
        )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(root_uri)
    for name, chunks in groupby(_iter_chunks_by_name(batches), key=itemgetter(0)):
        part_index, key = name.split(" ", 1)
        if not all(key.split("/")):
            raise ValueError(
                f"cannot restore {key!r}, which is not the relative path of a file"
            )
        suffix = "" if part_index == "0" else PIECE_SUFFIX + part_index
        target_path = posixpath.join(root, escape_file_key(key) + suffix)
        if fs.get_file_info(target_path).is_file:
            continue
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f"_draft-{uuid.uuid4().hex}"
        )
        fs.create_dir(posixpath.dirname(target_path))
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for _, chunk in chunks:
                stream.write(chunk)
        fs.move(temp_path, target_path)
    return iter(())
