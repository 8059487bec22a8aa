"""Tests for WACZ web archives: round trips, third-party packages and corruption. All pages are synthetic."""

import gzip
import hashlib
import json
import struct
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from duebook.llm.archive_index import iter_lines_in_range
from duebook.llm.archive_reader import (
    list_packages,
    read_index,
    read_records,
    read_web_archives,
    resolve_revisits,
)
from duebook.llm.archive_writer import write_web_archives
from duebook.llm.queries import archived_pages
from duebook.llm.zip_directory import (
    CorruptArchiveError,
    iter_member_bytes,
    read_central_directory,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, sort_nulls_last, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic payload that mimics a WARC record boundary and a ZIP end-of-central-directory record.
HTML_WITH_ARCHIVE_MARKERS = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\nPK\x05\x06"
    + "\0" * 60
)


def reference_summary(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_id_by_payload = {}
    rows = []
    for page_id, payload in sort_nulls_last(payloads):
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return sort_nulls_last(rows)


def site(num_pages):
    return [
        (page_id, f"https://www.news.example/{page_id}", generate_text(page_id, 300))
        for page_id in range(num_pages)
    ]


def contents(path):
    with pa.OSFile(str(path)) as file:
        return {
            name: b"".join(iter_member_bytes(file, member))
            for name, member in read_central_directory(file).items()
        }


def write_third_party_package(
    path,
    records,
    index_name,
    index_method=zipfile.ZIP_STORED,
    archive_method=zipfile.ZIP_STORED,
):
    """Write a third-party-style package: one gzipped WARC, one plain WARC, and string offsets and lengths in the index."""
    archives = {"one.warc.gz": b"", "two.warc": b""}
    lines = ['!meta 0 {"format": "cdxj"}']
    for i, record in enumerate(records):
        name = list(archives)[i % 2]
        stored_bytes = gzip.compress(record) if name.endswith(".gz") else record
        location = {
            "filename": name,
            "offset": str(len(archives[name])),
            "length": str(len(stored_bytes)),
        }
        lines.append(f"example)/{i} 20240101000000 {json.dumps(location)}")
        archives[name] += stored_bytes
    index_lines = [f"{line}\n".encode() for line in lines]
    with zipfile.ZipFile(path, "w") as package:
        content = b"".join(
            map(gzip.compress, index_lines)
            if index_name.endswith(".gz")
            else index_lines
        )
        package.writestr(f"indexes/{index_name}", content, index_method)
        for name, content in archives.items():
            package.writestr(f"archive/{name}", content, archive_method)


def build_third_party_record(
    record_type, block, extra_headers="Content-Type: application/http;msgtype=response"
):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n <http://example/>\r\n{extra_headers}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_sample_pages_round_trip(spark):
    expected = reference_summary(load_sample_rows("pages", "page_id", "url", "html"))
    assert (
        collect_sorted_rows(archived_pages(spark, get_data_folder("sf0.01")))
        == expected
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(either, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        HTML_WITH_ARCHIVE_MARKERS,
        "x" * 99,
        "ñ" * 50,
        "long " * 1_000_000,
    ] * 2 + [generate_text(0, 50)] * 40
    pages = [(100 - i, f"https://a.example/{i}", html) for i, html in enumerate(texts)]
    pages += [
        pages[-1],
        pages[-2],
        (None, None, "ñ" * 50),
        *[(None, "", generate_text(1, 50))] * 2,
    ]
    with_conflicting_columns(
        create_df(either, pages, PAGES_SCHEMA), "digest", "payload"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(
        archived_pages(either, str(tmp_path))
    ) == reference_summary(pages)


def test_payloads_and_urls_round_trip_through_revisits(spark, tmp_path):
    pages = [
        (1, "https://a.example/ñ b\r\nPage-ID: 9", HTML_WITH_ARCHIVE_MARKERS),
        (2, None, HTML_WITH_ARCHIVE_MARKERS),
        (3, "x?q=%20", None),
    ]
    write_web_archives(create_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/odd name")
    records_df = with_conflicting_columns(
        read_web_archives(spark, f"{tmp_path}/odd name"),
        "digest",
        "source",
        "refers_to",
    ).cache()
    resolved_df = resolve_revisits(records_df, "payload", "record_id")
    assert collect_sorted_rows(
        resolved_df, "page_id", "url", "payload", "refers_to"
    ) == [
        (
            1,
            "https://a.example/%C3%B1%20b%0D%0APage-ID:%209",
            HTML_WITH_ARCHIVE_MARKERS.encode(),
            None,
        ),
        (2, "about:blank", HTML_WITH_ARCHIVE_MARKERS.encode(), 1),
        (3, "x?q=%20", b"", None),
    ]
    assert collect_sorted_rows(
        resolved_df.filter(F.col("record_id") == F.col("refers_to_record")), "page_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        resolve_revisits(records_df.filter("page_id = 2"), "payload"),
        "payload",
        "refers_to",
    ) == [(None, None)]
    assert_conflicting_columns_preserved(resolved_df)


def test_packages_are_readable_by_standard_tools(spark, tmp_path):
    write_web_archives(
        create_df(spark, site(30), PAGES_SCHEMA), f"{tmp_path}/out", package_bytes=5000
    )
    packages = list(Path(tmp_path, "out/packages").iterdir())
    payloads = []
    for path in packages:
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            index_lines = package.read("indexes/index.cdxj").decode().splitlines()
            assert index_lines == sorted(index_lines) and all(
                line.startswith("example,news)/") for line in index_lines
            )
            payloads += (
                gzip.decompress(package.read("archive/data.warc.gz"))
                .decode()
                .split("\r\n\r\n")[2::3]
            )
    assert len(packages) > 6 and sorted(payloads) == sorted(
        html for *_, html in site(30)
    )


def test_reads_only_requested_byte_ranges_and_reports_corrupt_package(spark, tmp_path):
    write_web_archives(
        create_df(spark, site(40), PAGES_SCHEMA).coalesce(1), f"{tmp_path}/out"
    )
    index_df = read_index(list_packages(spark, f"{tmp_path}/out"), slice_bytes=700)
    byte_ranges = {row.url: (row.start, row.length) for row in index_df.collect()}
    [path], (_, url, html) = Path(tmp_path, "out/packages").iterdir(), site(40)[17]
    assert len(byte_ranges) == index_df.count() == 40

    # Deliberately corrupt the output: zero all records except the target and add an orphan file from a failed attempt.
    with path.open("r+b") as file:
        for start, length in (
            byte_range
            for record_url, byte_range in byte_ranges.items()
            if record_url != url
        ):
            file.seek(start)
            file.write(bytes(length))
    path.with_name("lost.wacz").write_bytes(b"PK")
    assert collect_sorted_rows(
        read_records(index_df.filter(F.col("url") == url)), "payload"
    ) == [(html.encode(),)]
    with pytest.raises(PythonException, match=f"{path.name} is damaged"):
        read_records(index_df).collect()


def test_single_package_is_split_across_partitions(spark, tmp_path):
    write_web_archives(
        create_df(spark, site(60), PAGES_SCHEMA).coalesce(1), f"{tmp_path}/out"
    )
    records_df = read_records(
        read_index(list_packages(spark, f"{tmp_path}/out")), span_bytes=4000
    )
    partition_sizes = [
        count
        for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 15


def test_key_prefix_filters_to_site_section(spark, tmp_path):
    sections = [
        "https://www.news.example/año",
        "http://news.example/año",
        "https://news.example/a",
        "http://b.example",
    ]
    pages = [
        (page_id, f"{sections[page_id % 4]}/{page_id}", generate_text(page_id, 20))
        for page_id in range(40)
    ]
    write_web_archives(create_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/out")
    records_df = read_web_archives(
        spark, f"{tmp_path}/out", key_prefix="example,news)/año/"
    )
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (page_id, html.encode()) for page_id, _, html in pages if page_id % 4 < 2
    ]


def test_reads_third_party_packages(spark, tmp_path):
    chunked_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Type: text/html\r\n\r\n"
    records = [
        build_third_party_record(
            "response",
            chunked_headers + b"3;note\r\nabc\r\nA\r\n0\r\n\r\n56789\r\n0\r\n\r\n",
        ),
        build_third_party_record("response", chunked_headers + b"already plain"),
        build_third_party_record("response", b"HTTP/2 404\n\ngone"),
        build_third_party_record(
            "resource", b"HTTP/1.1 200 OK\r\n\r\n", "Content-Type: text/plain"
        ),
    ]
    write_third_party_package(tmp_path / "a b.wacz", records, "index.cdx.gz")
    write_third_party_package(
        tmp_path / "c.wacz", records, "index.cdx", zipfile.ZIP_DEFLATED
    )
    counts_df = (
        read_web_archives(spark, str(tmp_path))
        .groupBy("status", "content_type", "payload", "url")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (200, "text/html", b"abc0\r\n\r\n56789", "http://example/", 2),
        (200, "text/html", b"already plain", "http://example/", 2),
        (404, None, b"gone", "http://example/", 2),
        (None, "text/plain", b"HTTP/1.1 200 OK\r\n\r\n", "http://example/", 2),
    ]


def test_rejects_archive_that_does_not_support_range_reads(spark, tmp_path):
    records = [build_third_party_record("response", b"")]
    write_third_party_package(
        tmp_path / "a.wacz", records, "index.cdxj", archive_method=zipfile.ZIP_DEFLATED
    )
    with pytest.raises(PythonException, match="compressed as a whole"):
        read_web_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_existing_or_incomplete_output(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_web_archives(create_df(spark, site(1), PAGES_SCHEMA), f"{tmp_path}/out")
    Path(tmp_path, "stopped/packages").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_web_archives(spark, f"{tmp_path}/stopped")


def test_reads_zip64_members_at_offsets_beyond_4_gib(tmp_path):
    members = {"añejo": b"far away", "deflated": b"again " * 900_000}
    # Seeking past the end creates a sparse file, so the gap uses no disk space.
    with Path(tmp_path, "far.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.comment = b"PK\x05\x06" + bytes(30)
            package.writestr("añejo", members["añejo"])
            package.writestr("deflated", members["deflated"], zipfile.ZIP_DEFLATED)
    assert contents(tmp_path / "far.zip") == members


def test_reads_zip64_sizes_and_counts_with_other_extra_fields(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 4)
    members = {str(i): b"x" * (i % 9) for i in range(70_000)}
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as package:
        for name, content in members.items():
            entry = zipfile.ZipInfo(name)
            entry.extra = struct.pack("<HH3s", 0xCAFE, 3, b"abc")
            package.writestr(entry, content)
    assert contents(tmp_path / "many.zip") == members


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(40, None)])
def test_rejects_truncated_file(tmp_path, kept):
    with zipfile.ZipFile(tmp_path / "whole.zip", "w") as package:
        package.writestr("member", b"content" * 10)
    # Deliberately truncate the file to simulate corruption.
    Path(tmp_path, "cut.zip").write_bytes(
        Path(tmp_path, "whole.zip").read_bytes()[kept]
    )
    with pytest.raises(CorruptArchiveError):
        contents(tmp_path / "cut.zip")


def test_each_line_is_read_exactly_once_for_any_slice_size():
    text = b"a\nbcd\nef\nghijklm\nn"
    for size in range(1, len(text) + 2):
        starts = range(0, len(text), size)
        slices = (
            iter_lines_in_range(
                [text[start : start + 3], text[start + 3 :]], start, start + size
            )
            for start in starts
        )
        assert [line for lines in slices for line in lines] == text.split()
