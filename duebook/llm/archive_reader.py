"""Read WARC records from ZIP packages (WACZ) without extracting them.

The central directory locates a package's indexes and stored archives. The index is loaded as a DataFrame of byte
ranges that can be filtered as usual, and only the remaining ranges are read. Both steps are partitioned by byte range
rather than by file, so one very large package gets the same parallelism as many small ones.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.functions.money import integer_divide
from duebook.llm.archive_index import plan_index_slices, read_slice_lines
from duebook.llm.archive_writer import MANIFEST_SCHEMA, URI_SAFE_CHARS
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
)
from duebook.llm.warc_records import WARC_RECORD_SCHEMA, decode_record
from duebook.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_data_offset,
    read_central_directory,
    read_exactly,
)
from duebook.operators.skew import large_lookup_join, get_shuffle_partitions
from duebook.sources.files import Folder

SLICE_SCHEMA = "package string, member string, start long, end long"
INDEX_ENTRY_SCHEMA = "package string, url_key string, timestamp string, url string, mime string, start long, length long"

# Bytes per work unit, for index slices and record spans respectively.
SLICE_BYTES = 32 << 20
SPAN_BYTES = 4 << 20

# Records at most this many bytes apart are coalesced into a single read.
MAX_GAP_BYTES = 16 << 10

BATCH_BYTES = 4 << 20


def read_web_archives(
    spark: SparkSession, path: str, *, key_prefix: str = ""
) -> DataFrame:
    """Read indexed records from the packages in a directory. See `list_packages`, `read_index` and `read_records`."""
    return read_records(read_index(list_packages(spark, path), key_prefix=key_prefix))


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """List `package` URIs from a directory's manifest, falling back to its `*.wacz` files from any crawler."""
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{folder.path}/manifest"
        )
        return manifest_df.select(
            F.concat(F.lit(f"{folder.uri()}/"), "name").alias("package")
        )
    if folder.exists("packages"):
        raise FileNotFoundError(f"{path} has no manifest, so its writer did not finish")
    files_df = spark.read.load(
        folder.path, format="binaryFile", pathGlobFilter="*.wacz"
    )
    return files_df.select(F.col("_metadata.file_path").alias("package"))


def read_index(
    packages_df: DataFrame, slice_bytes: int = SLICE_BYTES, *, key_prefix: str = ""
) -> DataFrame:
    """Read the packages' CDXJ lines as `INDEX_ENTRY_SCHEMA` rows, where `start` is a byte offset into the package.

    A `key_prefix`, such as `com,example)/news/` for `www.example.com/news/`, selects the lines whose `url_key` starts
    with it. Indexes are sorted by that key, so a prefix search avoids a full scan.

    An index may be uncompressed (ZIP STORED), deflated or gzipped. The job fails with an error naming the package if
    its index is missing, an entry is malformed, a checksum does not match, or its archives are not STORED and so do
    not support range reads. Checksum validation is skipped only for an uncompressed index that is read in parts.
    """
    prefix = quote(key_prefix, URI_SAFE_CHARS).encode()
    slices_df = _distribute_reads(
        packages_df.select("package").dropna(),
        partial(_list_index_slices, prefix, slice_bytes),
        SLICE_SCHEMA,
    )
    return _distribute_reads(
        slices_df, partial(_read_index_entries, prefix), INDEX_ENTRY_SCHEMA
    )


def read_records(entries_df: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Read each record referenced by the index entries once, with the columns of `warc_records.WarcRecord`.

    Payloads are read in full, regardless of size. Revisit records have a null payload; see `resolve_revisits`. Only
    `package`, `start` and `length` are used, and entries with a null in any of them are skipped. Empty input returns
    no records.
    """
    ranges_df = entries_df.select("package", "start", "length").dropna()
    spans = ranges_df.groupBy(
        "package", integer_divide("start", span_bytes).alias("span")
    )
    spans = spans.agg(
        F.sort_array(F.collect_set(F.array("start", "length"))).alias("ranges")
    )
    return _distribute_reads(
        spans.drop("span"), _read_package_records, WARC_RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Join revisit records to responses on digest, copying `columns` and the response's page id as `refers_to`.

    These columns are null if no response matches. If several match, the one with the lowest id is used. Other columns
    pass through, as do non-revisit records, which get a null `refers_to`. The input is scanned several times, so
    materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    digest = F.col("declared_digest")
    source_struct = F.struct(F.col("page_id").alias("refers_to"), *columns)
    revisit_digests_df = (
        records_df.where(is_revisit).select(digest.alias("digest")).distinct()
    )
    responses_df = records_df.where(~is_revisit).select(
        digest.alias("digest"), source_struct.alias("source")
    )
    min_id_source = F.min_by(
        "source", F.struct(F.isnull("source.refers_to"), "source.refers_to")
    )
    sources_df = (
        large_lookup_join(responses_df, revisit_digests_df, "digest", "left_semi")
        .groupBy("digest")
        .agg(min_id_source.alias("source"))
    )

    revisits_df = large_lookup_join(
        with_passthrough_columns(records_df.where(is_revisit), digest=digest),
        sources_df,
        "digest",
        "left",
    )
    resolved_columns = {name: F.col("source")[name] for name in (*columns, "refers_to")}
    original_columns = {
        name: passthrough_column(records_df, name) for name in columns
    } | {"refers_to": F.lit(None).cast("long")}
    return restore_columns(
        with_passthrough_columns(records_df.where(~is_revisit)),
        records_df,
        **original_columns,
    ).union(restore_columns(revisits_df, records_df, **resolved_columns))


def _distribute_reads(
    work_units_df: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Repartition small rows that describe expensive reads evenly across tasks, and stream the results in batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffer_size = [], 0
        for row in chain.from_iterable(
            read_fn(**unit) for batch in batches for unit in _iter_batch_rows(batch)
        ):
            buffered_rows.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_size >= BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffered_rows, strict=True)), schema=arrow_schema
                )
                buffered_rows, buffer_size = [], 0
        if buffered_rows:
            yield pa.record_batch(
                list(zip(*buffered_rows, strict=True)), schema=arrow_schema
            )

    return work_units_df.repartition(get_shuffle_partitions(work_units_df)).mapInArrow(
        read_partition, schema
    )


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (row.as_py() for row in batch.to_struct_array())


@contextmanager
def _opened(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = FileSystem.from_uri(quote(package, "%/:@"))
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as exc:
            raise ValueError(f"{package} is damaged: {exc!r}") from exc


def _list_index_slices(
    prefix: bytes, slice_bytes: int, package: str
) -> Iterator[tuple]:
    with _opened(package) as file:
        yield from (
            (package, *index_slice)
            for index_slice in plan_index_slices(
                file, read_central_directory(file), prefix, slice_bytes
            )
        )


def _read_index_entries(
    prefix: bytes, package: str, member: str, start: int, end: int
) -> Iterator[tuple]:
    with _opened(package) as file:
        members = read_central_directory(file)

        @cache
        def get_archive_range(filename: str) -> tuple[int, int]:
            archive = members[f"archive/{filename}"]
            if archive.method != STORED:
                raise CorruptArchiveError(
                    f"{archive.name} is compressed as a whole, and cannot be read by range"
                )
            return read_data_offset(file, archive), archive.size

        for line in read_slice_lines(file, members[member], start, end):
            if line.startswith(prefix):
                key, timestamp, entry_json = line.decode().split(" ", 2)
                entry = json.loads(entry_json)
                (base_offset, archive_size), offset, length = (
                    get_archive_range(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if not 0 <= offset < offset + length <= archive_size:
                    raise CorruptArchiveError(
                        f"the entry of {key} lies outside {entry['filename']}"
                    )
                yield package, key, timestamp, entry.get("url"), entry.get(
                    "mime"
                ), base_offset + offset, length


def _read_package_records(package: str, ranges: list[list[int]]) -> Iterator[tuple]:
    with _opened(package) as file:
        for group in _group_nearby_ranges(ranges):
            base_offset = group[0][0]
            data = read_exactly(file, base_offset, max(map(sum, group)) - base_offset)
            yield from (
                decode_record(data[start - base_offset : start - base_offset + length])
                for start, length in group
            )


def _group_nearby_ranges(ranges: list[list[int]]) -> Iterator[list[list[int]]]:
    """Group sorted `[start, length]` ranges, starting a new group when the gap exceeds `MAX_GAP_BYTES`."""
    group = []
    for start, length in ranges:
        if group and start - sum(group[-1]) > MAX_GAP_BYTES:
            yield group
            group = []
        group.append([start, length])
    yield group
