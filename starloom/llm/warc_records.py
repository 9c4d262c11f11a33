"""Executor-side serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

RECORD_FIELDS = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string, fields map<string, string>,
    payload_bytes bigint, payload_digest string, payload binary, file string, record_no bigint"""
PAGE_ID_FIELD = "page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP_LEVEL = 4


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_uri(url: bytes) -> str:
    """Percent-encode a URL so that it is safe to use in a header line."""
    return quote(url, safe=_URI_PUNCTUATION) or "about:blank"


def _serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header_bytes + block + b"\r\n\r\n", _GZIP_LEVEL, wbits=31)


def serialize_capture(
    page: Mapping[str, Any], archive_id: uuid.UUID, date: str
) -> bytes:
    """Serialize a page as a request, a response or revisit, and a metadata record."""

    def make_record_id(capture_id: str, role: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(archive_id, f'{capture_id}/{role}')}>"

    def build_headers(record_type: str, role: str, content_type: str) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page["capture"], role),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }

    uri = _escape_uri(page["url"])
    main_type = "revisit" if page["original"] else "response"
    main_headers = build_headers(main_type, "main", "application/http;msgtype=response")
    main_headers["WARC-Payload-Digest"] = f"sha1:{_base32(page['sha1'])}"
    if page["original"]:
        main_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        main_headers["WARC-Refers-To"] = make_record_id(page["original"], "main")
        main_headers["WARC-Refers-To-Target-URI"] = _escape_uri(page["original_url"])
        main_headers["WARC-Refers-To-Date"] = date
    concurrent_to = {"WARC-Concurrent-To": main_headers["WARC-Record-ID"]}
    request_headers = (
        build_headers("request", "request", "application/http;msgtype=request")
        | concurrent_to
    )
    metadata_headers = (
        build_headers("metadata", "metadata", "application/warc-fields") | concurrent_to
    )

    base_url, query_sep, query = uri.partition("#")[0].partition("?")
    authority, _, path = base_url.partition("://")[2].partition("/")
    http_request = f"GET /{path}{query_sep}{query} HTTP/1.1\r\nHost: {authority.rpartition('@')[2]}\r\n\r\n"
    http_response_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_response_head += f"Content-Length: {page['size']}\r\n\r\n"
    metadata_body = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return (
        _serialize_record(request_headers, http_request.encode())
        + _serialize_record(
            main_headers, http_response_head.encode() + (page["payload"] or b"")
        )
        + _serialize_record(metadata_headers, metadata_body.encode())
    )


def _parse_headers(header_bytes: bytes) -> list[tuple[str, str]]:
    """Parse "Name: value" lines into pairs, lowercasing names and unfolding continuation lines."""
    unfolded = header_bytes.decode(errors="replace").replace("\r\n", "\n")
    unfolded = unfolded.replace("\n ", " ").replace("\n\t", " ")
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def parse_records(
    stream: BinaryIO, file_uri: str, payloads: bool
) -> Iterator[dict[str, Any]]:
    """Yield each record in an uncompressed stream as a row with the `RECORD_FIELDS` schema."""
    record_no = 0
    while version := stream.readline(64):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{file_uri}: record {record_no} is no WARC record")
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        header_pairs = _parse_headers(b"".join(lines))
        length = dict(header_pairs).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"{file_uri}: record {record_no} is cut short")
        row = _record_row(header_pairs, block) | {
            "file": file_uri,
            "record_no": record_no,
        }
        row["record_id"] = row["record_id"] or f"<{file_uri}#{record_no}>"
        yield row if payloads else row | {"payload": None}
        record_no += 1


def _record_row(header_pairs: list[tuple[str, str]], block: bytes) -> dict[str, Any]:
    headers = dict(header_pairs)
    record_type = headers.get("warc-type", "")
    content_type = headers.get("content-type", "")
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
    }
    if content_type.startswith("application/warc-fields"):
        return row | {"fields": dict(_parse_headers(block))}
    if content_type.startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        row["http_head"] = http_head.decode(errors="replace")
    if record_type == "revisit":
        row["payload_digest"] = (
            headers.get("warc-payload-digest", "").partition(":")[2] or None
        )
    elif block or record_type in ("response", "resource"):
        digest = _base32(hashlib.sha1(block).digest())
        row |= {"payload_bytes": len(block), "payload_digest": digest, "payload": block}
    return row
