"""Write web pages as WARC records in ZIP packages that follow the WACZ layout.

    packages/<name>.wacz    archive/data.warc.gz   one gzip member per record, ZIP-stored to allow range reads
                            indexes/index.cdxj     the offset and length of every record, sorted by URL key
                            pages/pages.jsonl, datapackage.json
    manifest/               Parquet, one row per package

Each task attempt writes to unique file names, and the manifest lists only the output of successful attempts. Orphaned
files from a lost executor are therefore never read, and a folder without a manifest is an incomplete write.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import iter_chunks
from duebook.llm.warc_records import PAGE_ID_FIELD, encode_record
from duebook.operators.skew import lookup_join
from duebook.sources.files import Folder
from duebook.sources.scratch import materialize, scratch_scope

MANIFEST_SCHEMA = "name string, n_records long"

# Roll over to a new package at either limit, which bounds the size of the index a task has to sort.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 200_000

# Below this size, storing the payload takes less space than referencing it.
MIN_REVISIT_BYTES = 100

DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1)
DEFAULT_URL = "about:blank"

# WARC and WACZ format constants, and the characters allowed unescaped in a URI.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
WARC_NAME = "data.warc.gz"


def write_web_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder, dated `captured_at` in UTC.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the lowest id becomes a response record and the others become revisit records. Duplicate rows produce
    identical records. A page with a null id can be a revisit, but never the target of one. A null URL becomes
    `about:blank`, and invalid URI characters are percent-encoded. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        sub_batches = (
            pa.record_batch(chunk, schema=batch.schema)
            for batch in batches
            for chunk in iter_chunks(batch.columns)
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        for first_row in rows:
            name = f"packages/{uuid4().hex}.wacz"
            fs.create_dir(f"{root}/packages")
            with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                record_count = _write_package(
                    stream, chain([first_row], rows), captured_at, package_bytes
                )
            yield pa.record_batch({"name": [name], "n_records": [record_count]})

    with scratch_scope(pages.sparkSession):
        manifest = materialize(
            _plan_records(pages, min_revisit_bytes).mapInArrow(
                write_partition, MANIFEST_SCHEMA
            ),
            "packages",
        )
        manifest.write.parquet(f"{folder.path}/manifest")


def url_key(url: Column) -> Column:
    """Build the index sort key for a URL: lowercased, without scheme or fragment, and with the host labels reversed."""
    parts = (
        F.regexp_extract(
            F.lower(url), r"^(?:[^/]*//)?(?:www\.)?([^/?#]*)/?([^#]*)", group
        )
        for group in (1, 2)
    )
    host, path_and_query = parts
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")/"), path_and_query
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload size and digest, plus either the payload or a reference to the `original`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(DEFAULT_URL)).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    digests = materialize(records.drop("payload"), "digests")
    original_page = F.min_by(F.struct("page_id", "url"), "page_id").alias("original")
    groups = (
        digests.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_page, F.count("*").alias("copies"))
    )
    originals = materialize(
        groups.filter(F.col("copies") > 1).drop("copies"), "originals"
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    record_columns = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(~is_revisit, F.col("payload")),
        "key": url_key(F.col("url")),
    }
    return lookup_join(
        records, originals, "digest", "left", census=digests
    ).withColumns(record_columns)


def _write_package(
    stream: pa.NativeFile,
    rows: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write rows to one package until it reaches its size or record limit, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    index_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [json.dumps(PAGES_HEADER)]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            url = quote(row["url"], URI_SAFE_CHARS)
            record = _build_warc_record(row, url, date)
            entry = {
                "url": url,
                "mime": "warc/revisit" if row["original"] else "text/html",
                "status": "200",
                "digest": f"sha256:{row['digest']}",
                "offset": offset,
                "length": len(record),
                "filename": WARC_NAME,
            }
            index_lines.append(
                f"{quote(row['key'], URI_SAFE_CHARS)} {index_timestamp} {json.dumps(entry)}"
            )
            page_lines.append(json.dumps({"url": url, "ts": date}))
            yield record
            offset += len(record)
            if offset >= package_bytes or len(index_lines) >= MAX_PACKAGE_RECORDS:
                return

    with ZipFile(stream, "w") as package:
        resources = [
            _add_member(package, f"archive/{WARC_NAME}", iter_records()),
            _add_member(
                package, "indexes/index.cdxj", [_encode_lines(sorted(index_lines))]
            ),
            _add_member(package, "pages/pages.jsonl", [_encode_lines(page_lines)]),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _build_warc_record(row: dict, url: str, date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": _make_record_id(row, row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := row["original"]:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["digest"], date),
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % row["size"]
    )
    return encode_record(warc_headers, http_headers + (row["payload"] or b""))


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response in another package."""
    name = f"{page['page_id']} {digest} {date} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _add_member(package: ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member of any size into the ZIP package and return its resource descriptor."""
    entry, digest = ZipInfo(path), hashlib.sha256()
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": entry.file_size,
    }


def _encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()
