"""Encode and decode individual WARC 1.1 records, each stored as a separate gzip member or uncompressed."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from duebook.llm.zip_directory import GZIP, CorruptArchiveError

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3

# The only custom header field; all others are defined by the WARC standard.
PAGE_ID_FIELD = "Page-ID"

HTTP_HEADER_PATTERN = re.compile(
    rb"HTTP/\S+ +(\d{3})[^\r\n]*(.*?)\r?\n\r?\n", re.DOTALL
)
CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")


class WarcRecord(NamedTuple):
    """A parsed WARC record. `payload` is the body for an HTTP response and None for a revisit record."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    status: int | None
    content_type: str | None
    content_encoding: str | None
    declared_digest: str | None
    refers_to_record: str | None
    payload: bytes | None


WARC_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, status int, "
    "content_type string, content_encoding string, declared_digest string, refers_to_record string, payload binary"
)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        BLANK_LINE.join([header_text.encode(), block, b""]), COMPRESSION_LEVEL, GZIP
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse a record. The content block is delimited by Content-Length, so the payload may contain arbitrary bytes."""
    header_bytes, _, remainder = (
        zlib.decompress(data, GZIP) if data.startswith(GZIP_MAGIC) else data
    ).partition(BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = headers.get("content-length", "")
    record_type = headers.get("warc-type")
    if not (
        header_bytes.startswith(b"WARC/")
        and length.isdecimal()
        and int(length) <= len(remainder)
    ):
        raise CorruptArchiveError("an index entry does not lead to a whole WARC record")
    payload = remainder[: int(length)]
    status = None
    payload_headers = headers
    if headers.get("content-type", "").startswith("application/http") and (
        http_match := HTTP_HEADER_PATTERN.match(payload)
    ):
        payload = payload[http_match.end() :]
        status = int(http_match[1])
        payload_headers = _parse_headers(http_match[2])
        if "chunked" in payload_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    page_id = headers.get(PAGE_ID_FIELD.lower())
    url = headers.get("warc-target-uri")
    return WarcRecord(
        record_id=headers.get("warc-record-id"),
        record_type=record_type,
        page_id=int(page_id) if page_id else None,
        url=url and url.strip("<>"),
        captured_at=headers.get("warc-date"),
        status=status,
        content_type=payload_headers.get("content-type"),
        content_encoding=payload_headers.get("content-encoding"),
        declared_digest=headers.get("warc-payload-digest"),
        refers_to_record=headers.get("warc-refers-to"),
        payload=None if record_type == "revisit" else payload,
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = FOLDED_LINE_PATTERN.sub(" ", header_bytes.decode(errors="replace")).split(
        "\n"
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers decode it but keep the header; such bodies are returned as is."""
    chunks, position = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return body
