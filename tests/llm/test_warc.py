from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from starloom.llm import queries
from starloom.llm.warc import assemble_captures, read_warc, write_warc
from starloom.llm.warc_records import parse_records
from starloom.session import settings
from tests.llm.support import LARGE_DATA_CONF, create_df, prose, add_conflicting_columns
from tests.support import to_multiset, write_files

# All pages, URLs and WARC records in this module are synthetic; some are intentionally corrupt.
PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG = prose(1, 200_000)


def described(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def record(
    record_type: str, record_id: str, *headers: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header_text.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_revisits_reference_lowest_id(spark, tmp_path):
    pages = [
        *(
            (page_id, f"http://example.com/{page_id}", "hot")
            for page_id in range(100, 400)
        ),
        (None, None, "hot"),
        *[(5, "http://example.com/a b\r\nWARC-Type: x", HTML_WITH_WARC_HEADER)] * 2,
        (7, None, None),
        (6, "", ""),
        (None, "http://example.com/é", LONG),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "payload", "size"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with settings(spark, LARGE_DATA_CONF):
        result = to_multiset(queries.warc_captures(spark, str(tmp_path)))
    assert result == to_multiset(
        [
            (100, *described("hot"), "response", None),
            *((n, *described("hot"), "revisit", 100) for n in [*range(101, 400), None]),
            (5, *described(HTML_WITH_WARC_HEADER), "response", None),
            (5, *described(HTML_WITH_WARC_HEADER), "revisit", 5),
            (6, *described(""), "response", None),
            (7, *described(""), "revisit", 6),
            (None, *described(LONG), "response", None),
        ]
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (n, "http://example.com/a?b#c", html)
        for n, html in enumerate(["é", HTML_WITH_WARC_HEADER] * 2)
    ]
    output_dir = tmp_path / "web archive [1]"
    manifest = write_warc(
        create_df(spark, pages, PAGES_SCHEMA), str(output_dir), min_revisit_bytes=3
    ).collect()
    warc_bytes = b"".join(
        gzip.decompress((output_dir / row.file).read_bytes()) for row in manifest
    )
    assert warc_bytes.count(b"GET /a?b HTTP/1.1\r\nHost: example.com\r\n") == 4
    (output_dir / "part-00000-abandoned.warc.gz").write_bytes(
        b"left by a failed attempt"
    )
    records_df = read_warc(spark, str(output_dir)).filter(
        "record_type IN ('response', 'revisit')"
    )
    responses = [
        ("response", html.encode()) for html in ("é", "é", HTML_WITH_WARC_HEADER)
    ]
    assert to_multiset(records_df.select("record_type", "payload")) == to_multiset(
        [*responses, ("revisit", None)]
    )


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    first_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        record(
            "metadata", "m2", "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To:\r\n <r2>"
        ),
        record("request", "lost", "WARC-Concurrent-To: <nowhere>"),
        record("request", "q2", "WARC-Concurrent-To: <r2>"),
    ]
    second_records = [
        record("response", "r1", "WARC-Concurrent-To: <q1>", block=b"body"),
        record("revisit", "r2", "WARC-Refers-To: <r1>", "WARC-Concurrent-To: <r1>"),
        record("revisit", "r3", "WARC-Refers-To: <elsewhere>"),
    ]
    compressed = b"".join(map(gzip.compress, second_records))
    files = {
        "a.warc": b"".join(first_records),
        "b/b.warc.gz": compressed,
        "c.warc": first_records[1] + second_records[0],
    }
    write_files(tmp_path, files)
    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).selectExpr(
        "capture_id",
        "response.record_type",
        "array_join(requests.record_id, '')",
        "array_join(metadata.record_id, '')",
        "original.payload_bytes",
    )
    assert to_multiset(captures_df) == to_multiset(
        [
            ("<r1>", "response", "<q1>", "<m1>", None),
            ("<r2>", "revisit", "<q2>", "<m2>", 4),
            ("<r3>", "revisit", "", "", None),
            ("<lost>", None, "<lost>", "", None),
            ("<info>", None, "", "<info>", None),
        ]
    )


@pytest.mark.parametrize(
    "content", [b"not an archive", record("response", "r", block=b"abc")[:-6]]
)
def test_corrupt_record_error_includes_file_name(content):
    with pytest.raises(ValueError, match="x.warc: record 0"):
        list(parse_records(io.BytesIO(content), "x.warc", payloads=True))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_captures(spark, str(tmp_path)).collect() == []
