"""Read sas7bdat files by decoding them with pandas on the executors.

A first pass reads only each file's metadata to get its columns and page layout. Large
uncompressed files are then split into page ranges, so that no task has to decode a whole file.
"""

from __future__ import annotations

import io
import logging
import struct
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pandas.io.sas import sas_constants
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructType

from starloom.functions.columns import any_of, total
from starloom.operators.joins import salted_join
from starloom.scratch import materialize
from starloom.sources.files import (
    TARGET_TASK_BYTES,
    FileSet,
    read_binary_files,
    estimate_task_count,
    append_hidden_file_rejects,
)
from starloom.sources.task_files import resolve_filesystem

log = logging.getLogger(__name__)

_CHUNK_ROWS = 50_000

# pandas can raise almost any exception on a corrupt file. These two do not indicate corruption,
# so they fail the task and let Spark retry it.
_TRANSIENT_ERRORS = (OSError, MemoryError)

_METADATA_SCHEMA = pa.schema(
    {
        "file_key": pa.string(),
        "uri": pa.string(),
        "length": pa.int64(),
        "columns": pa.list_(pa.struct({"name": pa.string(), "is_text": pa.bool_()})),
        "lead_bytes": pa.int64(),
        "split_bytes": pa.int64(),
    }
)
# Each split ends with a status row holding its row count delta and any error. A file's deltas sum
# to its declared row count minus the rows decoded.
_STATUS_FIELDS = {"_rows_open": pa.int64(), "_error": pa.string()}


class _Column(NamedTuple):
    name: str
    is_text: bool


class SasScan(NamedTuple):
    """Scan result: rows from the readable files and (file_key, error) for each unreadable file."""

    rows: DataFrame
    unreadable: DataFrame


def read_sas(
    spark: SparkSession,
    files: FileSet,
    split_bytes: int = TARGET_TASK_BYTES,
    *,
    expected: StructType = StructType(),
) -> SasScan:
    """Read SAS files into one DataFrame with `file_key` and the union of their columns.

    Numbers, including dates, remain doubles. String padding is removed and missing values are null.
    Empty or even partly corrupt files are skipped and contribute neither rows nor columns.
    Conflicts between text and numeric column types are resolved by `expected`, falling back to the
    most common type, and files with the other type are reported as unreadable. Columns in
    `expected` that no file declares are added as nulls, so the result has a schema even if every
    file fails.
    """
    files_df = read_binary_files(spark, files).drop("content")
    metadata_df = files_df.mapInArrow(
        partial(_read_metadata_batches, split_bytes),
        from_arrow_schema(_METADATA_SCHEMA),
    )
    metadata_df = materialize(metadata_df)
    declared_columns = _collect_declared_columns(metadata_df)
    data_fields = {
        _get_internal_column_name(col.name, col.is_text): _get_arrow_type(col.is_text)
        for col in declared_columns
    }
    schema = pa.schema({"file_key": pa.string(), **data_fields, **_STATUS_FIELDS})
    splits_df = _plan_splits(metadata_df)
    decoded_df = materialize(
        splits_df.mapInArrow(partial(_decode_splits, schema), from_arrow_schema(schema))
    )

    row_count_error = F.when(
        F.sum("_rows_open") != 0, "the file does not hold the rows it declares"
    )
    corrupt_df = (
        decoded_df.where("_rows_open IS NOT NULL")
        .groupBy("file_key")
        .agg(F.coalesce(F.min("_error"), row_count_error).alias("problem"))
        .where("problem IS NOT NULL")
    )
    unreadable_df = materialize(append_hidden_file_rejects(corrupt_df, files))
    readable_df = metadata_df.join(unreadable_df, "file_key", "left_anti")
    expected_columns = [
        _Column(field.name, isinstance(field.dataType, StringType))
        for field in expected
    ]
    if not set(declared_columns) <= set(expected_columns):
        declared_columns = _collect_declared_columns(readable_df)
    is_text_by_name = {
        col.name.lower(): col.is_text
        for col in [*reversed(declared_columns), *expected_columns]
    }
    if type_conflicts := [
        col
        for col in declared_columns
        if is_text_by_name[col.name.lower()] != col.is_text
    ]:
        unreadable_df = materialize(
            unreadable_df.union(_find_files_with_columns(readable_df, type_conflicts))
        )
        declared_columns = _collect_declared_columns(
            metadata_df.join(unreadable_df, "file_key", "left_anti")
        )

    records_df = decoded_df.where("_rows_open IS NULL")
    if skipped_count := unreadable_df.count():
        log.warning("skipped %d unreadable file(s) in %s", skipped_count, files.root)
        records_df = salted_join(records_df, unreadable_df, ["file_key"], "left_anti")
    output_columns = {
        col.name.lower(): F.col(_get_internal_column_name(*col)).alias(col.name)
        for col in declared_columns
    }
    for name, is_text in expected_columns:
        typed_null = F.lit(None).cast("string" if is_text else "double")
        output_columns.setdefault(name.lower(), typed_null.alias(name))
    return SasScan(
        records_df.select("file_key", *output_columns.values()),
        unreadable_df.toDF("file_key", "error"),
    )


def _get_arrow_type(is_text: bool) -> pa.DataType:
    return pa.string() if is_text else pa.float64()


def _get_internal_column_name(name: str, is_text: bool) -> str:
    """Return a safe, hex-encoded name, prefixed to keep text and numeric columns separate."""
    return ("text_" if is_text else "number_") + name.lower().encode().hex()


def _collect_declared_columns(metadata_df: DataFrame) -> list[_Column]:
    """Collect the files' distinct columns in positional order, ignoring case.

    If a name occurs with both types, the more common type comes first.
    """
    column_stats = (
        metadata_df.select(F.posexplode("columns"))
        .groupBy(F.lower("col.name"), "col.is_text")
        .agg(F.max("col.name"), F.min("pos"), F.count("*"))
        .toDF("folded", "is_text", "name", "pos", "files")
        .collect()
    )
    positions = {
        row.folded: row.pos for row in sorted(column_stats, key=lambda row: row.files)
    }
    column_stats.sort(
        key=lambda row: (positions[row.folded], row.folded, -row.files, row.is_text)
    )
    return [_Column(row.name, row.is_text) for row in column_stats]


def _find_files_with_columns(
    metadata_df: DataFrame, columns: list[_Column]
) -> DataFrame:
    """Return (file_key, problem) for the files that declare any of the given columns."""
    name, is_text = F.lower("name"), F.col("is_text")
    is_match = any_of(
        (name == col.name.lower()) & (is_text == col.is_text) for col in columns
    )
    problem = F.format_string(
        "the column %s has another type than it should", F.min("name")
    )
    conflicts_df = metadata_df.select("file_key", F.inline("columns")).where(is_match)
    return conflicts_df.groupBy("file_key").agg(problem.alias("problem"))


def _plan_splits(metadata_df: DataFrame) -> DataFrame:
    """Return one row per file page range, repartitioned to about TARGET_TASK_BYTES per task."""
    split_count = F.expr("coalesce(ceil((length - lead_bytes) / split_bytes), 1)")
    task_count = estimate_task_count(
        metadata_df.sparkSession,
        *metadata_df.agg(total(split_count), total("length")).first(),
    )
    splits_df = metadata_df.drop("columns").withColumn(
        "split", F.explode(F.sequence(F.lit(0), split_count - 1))
    )
    return splits_df.repartition(task_count)


def _open(file: dict) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(unquote(file["uri"]))
    return filesystem.open_input_file(path)


def _create_reader(stream: BinaryIO) -> SAS7BDATReader:
    reader = SAS7BDATReader(stream, convert_dates=False, chunksize=_CHUNK_ROWS)
    is_encoding_unknown = reader.inferred_encoding.startswith("unknown")
    reader.encoding = (
        reader.default_encoding if is_encoding_unknown else reader.inferred_encoding
    )
    # Arrow validates UTF-8 much faster than pandas decodes it.
    reader.convert_text = reader.encoding != "utf-8"
    reader.column_names = [
        name.encode(reader.default_encoding).decode(reader.encoding)
        for name in reader.column_names
    ]
    return reader


def _read_metadata_batches(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_rows = [
            {**file, **_read_file_metadata(file, split_bytes)}
            for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(metadata_rows, _METADATA_SCHEMA)


def _read_file_metadata(file: dict, split_bytes: int) -> dict:
    """Return a file's columns, the size of its header and metadata pages, and its split size."""
    with _open(file) as stream:
        try:
            reader = _create_reader(stream)
        except _TRANSIENT_ERRORS:
            raise
        except Exception:
            # The decoding pass hits the same error and reports it.
            return {}
        page_bytes = max(reader._page_length, 1)
        aligned_split_bytes = max(split_bytes // page_bytes, 1) * page_bytes
        metadata_bytes = stream.tell()
        is_splittable = (
            not reader.compression
            and file["length"] > metadata_bytes + aligned_split_bytes
        )
        return {
            "columns": list(
                zip(reader.column_names, (reader.column_types() == b"s").tolist())
            ),
            "lead_bytes": metadata_bytes,
            "split_bytes": aligned_split_bytes if is_splittable else None,
        }


def _count_page_rows(pages: bytes, reader: SAS7BDATReader) -> int:
    """Count rows from the page headers, as each page's block count minus its subheader count."""
    row_count = 0
    for offset in range(reader._page_bit_offset, len(pages) - 6, reader._page_length):
        page_type, block_count, subheader_count = struct.unpack_from(
            reader.byte_order + "3H", pages, offset
        )
        page_type &= sas_constants.page_type_mask2
        if page_type in (sas_constants.page_data_type, sas_constants.page_mix_type):
            row_count += block_count - subheader_count
    return row_count


def _create_split_reader(
    stream: pa.NativeFile, split: dict
) -> tuple[SAS7BDATReader, int]:
    """Return a reader limited to the split's rows, and the whole file's declared row count.

    Prepending the file's header and metadata pages to a page range lets pandas read it as a shorter
    file. Any rows stored in that metadata prefix belong to the first split.
    """
    if split["split_bytes"] is None:
        reader = _create_reader(stream)
        return reader, reader.row_count
    metadata_prefix = stream.read(split["lead_bytes"])
    stream.seek(len(metadata_prefix) + split["split"] * split["split_bytes"])
    pages = stream.read(split["split_bytes"])
    reader = _create_reader(io.BytesIO(metadata_prefix + pages))
    declared_row_count = reader.row_count
    prefix_row_count = _count_page_rows(metadata_prefix[reader.header_length :], reader)
    reader.row_count = prefix_row_count + _count_page_rows(pages, reader)
    if split["split"] > 0 and prefix_row_count:
        reader.read(prefix_row_count)
    return reader, declared_row_count


def _build_record_batch(
    schema: pa.Schema, row_count: int, values: dict
) -> pa.RecordBatch:
    arrays = [
        (
            pa.array(values[field.name], from_pandas=True).cast(field.type)
            if field.name in values
            else pa.nulls(row_count, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _decode_splits(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_key = split["file_key"]
        row_count_delta = 0
        error = None
        with _open(split) as stream:
            try:
                reader, declared_row_count = _create_split_reader(stream, split)
                if declared_row_count > split["length"]:
                    raise ValueError("the file declares more rows than it has bytes")
                row_count_delta = declared_row_count if split["split"] == 0 else 0
                internal_names = list(
                    map(
                        _get_internal_column_name,
                        reader.column_names,
                        reader.column_types() == b"s",
                    )
                )
                for chunk in reader:
                    row_count_delta -= len(chunk)
                    values = dict(
                        zip(
                            internal_names,
                            (series for _, series in chunk.items()),
                            strict=True,
                        )
                    )
                    values["file_key"] = pa.repeat(file_key, len(chunk))
                    yield _build_record_batch(schema, len(chunk), values)
            except _TRANSIENT_ERRORS:
                raise
            except Exception as exc:
                error = str(exc) or type(exc).__name__
        yield _build_record_batch(
            schema,
            1,
            {
                "file_key": [file_key],
                "_rows_open": [row_count_delta],
                "_error": [error],
            },
        )
