"""Write pages as WARC files, read WARC records, and assemble them into captures.

A capture is a single fetch: a response or revisit record plus the request and metadata records
linked to it by WARC-Concurrent-To. Its records can appear in any order and in different files, so
they are assembled by joining on record IDs.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.llm.rows import row_key, stored
from starloom.llm.tasks import (
    MANIFEST,
    arrow_type,
    attempt_file_stem,
    create_dataset_folder,
    to_utf8_bytes,
)
from starloom.llm.warc_records import RECORD_FIELDS, serialize_capture, parse_records
from starloom.operators.frames import explode_records, union_all
from starloom.operators.joins import lookup_join, salted_join
from starloom.operators.ranking import least_per_key
from starloom.sources.task_files import resolve_filesystem

_MAIN_TYPES = ("response", "revisit", "resource")
# SHA-1 collisions can be crafted, so the payload deduplication key includes a second hash.
_CONTENT_KEY = ["sha1", "check"]
_RECORDS_PER_BATCH = 4096
_BYTES_PER_BATCH = 2**24


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write `pages` (page_id, url, html) to a new folder; return its manifest (file, n_captures).

    Each row produces a request, a response and a metadata record containing the page ID. Payloads
    of at least `min_revisit_bytes` are deduplicated: the first row by ID, then URL, is written as
    a response, and the rest, including duplicate rows, as revisits of it. Null HTML becomes an
    empty payload, a null URL becomes about:blank, and a null ID is omitted from the metadata.
    Files not listed in the manifest are orphans from failed task attempts.
    """
    spark = pages.sparkSession
    folder = create_dataset_folder(spark, location)
    df = pages.select(
        F.col("page_id").cast("bigint"),
        to_utf8_bytes(F.col("url")),
        to_utf8_bytes(F.col("html")),
    )
    df = df.toDF("page_id", "url", "payload")
    df = df.withColumns(
        {
            "capture": F.hex(row_key(df)),
            "size": F.length("payload"),
            "sha1": F.unhex(F.sha1("payload")),
            "check": F.xxhash64("payload"),
        }
    )
    is_small = F.col("size") < min_revisit_bytes
    order_cols = ["page_id", "url"]
    # Payloads are deduplicated map-side before the shuffle.
    responses = least_per_key(df.filter(~is_small), _CONTENT_KEY, order_cols)

    index_df = df.withColumn("payload", F.when(is_small, F.col("payload")))
    index_df = stored(index_df.withColumn("row_no", F.monotonically_increasing_id()))
    large_pages = index_df.filter(~is_small).drop("payload")
    originals = least_per_key(
        large_pages, _CONTENT_KEY, [*order_cols, "row_no"]
    ).selectExpr(
        *_CONTENT_KEY,
        "capture AS original",
        "url AS original_url",
        "row_no AS original_no",
    )
    revisits = salted_join(
        large_pages, originals, _CONTENT_KEY, "inner", spread_by=["row_no"]
    )
    remaining_df = union_all(
        [revisits.filter("row_no <> original_no"), index_df.filter(is_small)]
    )
    remaining_df = remaining_df.withColumn(
        "capture", F.concat_ws("-", "capture", "row_no")
    )

    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_file, folder.uri, uuid.uuid4(), f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    )
    manifest_df = union_all([responses, remaining_df]).mapInArrow(
        write_partition, "file string, n_captures bigint"
    )
    stored(manifest_df).write.parquet(folder.child(MANIFEST))
    return spark.read.parquet(escape_glob(folder.child(MANIFEST)))


def _write_file(
    location: str, archive: uuid.UUID, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = resolve_filesystem(location)
    file_name = f"{attempt_file_stem()}.warc.gz"
    n_captures = 0
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=2**20
    ) as stream:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                stream.write(serialize_capture(page, archive, date))
            n_captures += len(batch)
    yield pa.RecordBatch.from_pylist([{"file": file_name, "n_captures": n_captures}])


def read_warc(
    spark: SparkSession, location: str, *, payloads: bool = True
) -> DataFrame:
    """Read the WARC files in a folder, returning one row per record.

    Reads the files listed in the manifest, or all .warc(.gz) files if there is no manifest. Each
    file is streamed by one task. Sizes and SHA-1 digests are computed from the bytes read, even
    when `payloads` is False. A corrupt file fails the job with an error naming the file.
    """
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        manifest_df = spark.read.parquet(escape_glob(folder.child(MANIFEST)))
        paths = manifest_df.select(
            F.concat(F.lit(folder.child("")), "file").alias("path")
        )
    else:
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
        paths = spark.read.load(
            escape_glob(folder.uri), "binaryFile", **options
        ).select("path")
    read_partition = partial(
        _read_files, pa.schema(arrow_type(RECORD_FIELDS)), payloads
    )
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, RECORD_FIELDS
    )


def _read_files(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = resolve_filesystem(uri)
        try:
            with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
                for row in parse_records(stream, uri, payloads):
                    rows.append(row)
                    buffered_bytes += len(row.get("payload") or b"")
                    if (
                        len(rows) >= _RECORDS_PER_BATCH
                        or buffered_bytes >= _BYTES_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        except OSError as error:
            raise OSError(f"{uri}: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: (capture_id, response, requests, metadata, original).

    `response` is the main record: a response, revisit or resource. `requests` and `metadata` (all
    other record types) hold the records linked to it in either direction, directly or through one
    intermediate record. A record linked to several captures is assigned to the nearest, with ties
    broken by lowest ID. An unlinked record gets its own row with a null response, so no records
    are lost. Records are deduplicated by ID. For a revisit, `original` describes the referenced
    capture if it is present in the input.
    """
    records = stored(records)
    is_main = F.col("record_type").isin(*_MAIN_TYPES)
    assigned_df = records.join(
        _map_records_to_captures(records, is_main), "record_id", "left"
    )
    position_cols = ["file", "record_no"]
    record = F.struct(
        *position_cols, *(name for name in records.columns if name not in position_cols)
    )
    captures = assigned_df.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min_by(record, F.when(is_main, F.struct(*position_cols))).alias("response"),
        _collect_in_file_order(F.when(F.col("record_type") == "request", record)).alias(
            "requests"
        ),
        _collect_in_file_order(
            F.when(~is_main & (F.col("record_type") != "request"), record)
        ).alias("metadata"),
    )
    return _resolve_revisits(stored(captures))


def _map_records_to_captures(records: DataFrame, is_main: Column) -> DataFrame:
    """Return (record_id, capture_id) for each non-main record linked to a main record."""
    record_id = F.col("record_id")
    linked_id = F.col("named")
    edges = records.select(record_id, F.explode("concurrent_to").alias("named"))
    edges = edges.select(
        explode_records(
            {"record_id": a, "via": b}
            for a, b in [(record_id, linked_id), (linked_id, record_id)]
        )
    )
    main_ids = (
        records.filter(is_main)
        .select(record_id.alias("via"), record_id.alias("capture_id"))
        .distinct()
    )
    # Drop edges out of a main record; edges into a main record identify the capture.
    edges = lookup_join(
        edges,
        main_ids.select(F.col("via").alias("record_id")),
        ["record_id"],
        "left_anti",
    )
    edges = stored(lookup_join(edges, main_ids, ["via"]))
    direct_links = edges.filter(F.isnotnull("capture_id")).select(
        "record_id", "capture_id"
    )
    intermediates = direct_links.groupBy(record_id.alias("via")).agg(
        F.min("capture_id").alias("further_id")
    )
    indirect_links = lookup_join(
        edges.filter(F.isnull("capture_id")), intermediates, ["via"], "inner"
    )
    nearest_capture_id = F.coalesce(F.min("capture_id"), F.min("further_id")).alias(
        "capture_id"
    )
    return (
        union_all([direct_links, indirect_links])
        .groupBy("record_id")
        .agg(nearest_capture_id)
    )


def _collect_in_file_order(record: Column) -> Column:
    """Aggregate records into an array sorted by (file, record_no), keeping the first per ID."""

    def compare(a: Column, b: Column) -> Column:
        left = F.struct(a.file, a.record_no)
        right = F.struct(b.file, b.record_no)
        return F.when(left < right, -1).when(left > right, 1).otherwise(0)

    sorted_records = F.array_sort(F.collect_list(record), compare)
    return F.filter(
        sorted_records,
        lambda r, i: F.array_position(sorted_records.record_id, r.record_id) > i,
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    refers_to = F.col("response.refers_to")
    response_fields = ["target_uri", "date", "payload_bytes", "payload_digest"]
    original = F.struct(
        "capture_id", *(f"response.{name}" for name in response_fields), "metadata"
    )
    responses = captures.filter(F.col("response.record_type") != "revisit")
    originals = responses.select(
        F.col("capture_id").alias("wanted"), original.alias("original")
    )
    revisits = captures.filter(refers_to.isNotNull()).withColumn("wanted", refers_to)
    resolved_df = salted_join(revisits, originals, ["wanted"], spread_by=["capture_id"])
    return union_all([captures.filter(refers_to.isNull()), resolved_df.drop("wanted")])
