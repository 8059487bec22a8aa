"""Read and write token ids as flat binary files that a training job can memory-map.

A folder stores the corpus in parts, sorted by ascending `doc_id`. All numbers are little-endian.

    <part>.tokens    the concatenated token ids of its documents, as unsigned integers of `id_bytes` bytes
    <part>.offsets   n + 1 unsigned 64-bit offsets into those token ids, starting at 0
    <part>.docs      each non-null `doc_id` as a signed 64-bit integer; documents with a null id sort last
    manifest/        Parquet, one row per part, with its `base`: the total token count of all preceding parts

Each task attempt writes to unique file names, and the manifest lists only the output of successful attempts. Files
left by a lost executor are therefore never read, and a folder without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.arrays import run_start_mask
from duebook.llm.frames import iter_chunks, with_prefix_sums
from duebook.llm.tokenizing import SharedTokenizer
from duebook.operators.skew import get_shuffle_partitions
from duebook.sources.files import Folder
from duebook.sources.scratch import materialize, scratch_scope

PART_TOKENS = 1 << 28
ENCODE_BYTES = 3 << 20
READ_TOKENS = 1 << 21

MANIFEST_SCHEMA = "name string, id_bytes int, n_docs long, n_tokens long, base long"
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# A chunk of tokenized documents: document ids, concatenated token ids, and per-document token bounds.
EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    *,
    part_tokens: int = PART_TOKENS,
) -> None:
    """Tokenize each row's `text`, append `end_id`, and write the tokens with their `doc_id` to an empty folder.

    A null text is treated as empty and produces only `end_id`. Null ids sort last, ties are broken by a hash of the
    text, and duplicate rows are kept. Empty input produces an empty manifest. Other columns are not read.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must fit an unsigned 32-bit integer")
    uri = folder.uri()
    id_bytes = 2 if max(tokenizer.highest_id, end_id) < 1 << 16 else 4

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedChunk]:
        for batch in batches:
            for doc_ids, texts in iter_chunks(batch.columns, ENCODE_BYTES):
                token_ids, bounds = tokenizer.encode(texts)
                terminated_ids = np.insert(
                    token_ids.astype(f"<u{id_bytes}"), bounds[1:], end_id
                )
                yield doc_ids, terminated_ids, bounds + np.arange(len(bounds))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = encode_batches(batches)
        for part_index, first_chunk in enumerate(chunks):
            name = f"{partition_id:07d}-{part_index:05d}-{uuid4().hex}"
            n_docs, n_tokens = _write_shard(
                uri, name, _take_until_token_limit(first_chunk, chunks, part_tokens)
            )
            yield pa.record_batch(
                {"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    # Avoid skew: the text hash spreads a hot doc_id across tasks, and the source partition id spreads duplicate rows.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = (
        input_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
    )
    with scratch_scope(docs.sparkSession):
        parts_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, "name string, n_docs long, n_tokens long"
        )
        parts_df = with_prefix_sums(
            materialize(parts_df, "parts"), ["name"], {"end": F.col("n_tokens")}
        )
        base_offset = (F.col("end") - F.col("n_tokens")).alias("base")
        manifest_df = parts_df.select(
            "name", F.lit(id_bytes).alias("id_bytes"), "n_docs", "n_tokens", base_offset
        )
        manifest_df.write.parquet(f"{folder.path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus-wide offset), `n_tokens`, and `ids` (packed uint32)."""
    folder = Folder(spark, path)
    uri = folder.uri()
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder.path}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenPart(uri, entry["name"], entry["id_bytes"]) as part:
                    yield from _read_document_batches(part, entry["base"])

    partitioned_df = manifest_df.repartition(
        get_shuffle_partitions(manifest_df), "name"
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenPart(ExitStack):
    """Random-access reader for one part under a folder URI. Local files are memory-mapped; others use range reads."""

    def __init__(self, uri: str, name: str, id_bytes: int):
        super().__init__()
        fs, folder = FileSystem.from_uri(uri)
        opener = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self._tokens, offsets_file, docs_file = (
            self.enter_context(opener(path)) for path in _get_part_paths(folder, name)
        )
        self._id_bytes = id_bytes
        self.offsets = np.frombuffer(offsets_file.read_buffer(), "<u8")
        self.doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of this part's documents in the range `[start_doc, end_doc)`."""
        start_byte, end_byte = (
            int(self.offsets[index]) * self._id_bytes for index in (start_doc, end_doc)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), f"<u{self._id_bytes}"
        )


def _get_part_paths(folder: str, name: str) -> list[str]:
    return [
        f"{folder}/{name}.{extension}" for extension in ("tokens", "offsets", "docs")
    ]


def _take_until_token_limit(
    first_chunk: EncodedChunk, chunks: Iterator[EncodedChunk], token_budget: int
) -> Iterator[EncodedChunk]:
    chunk: EncodedChunk | None = first_chunk
    while chunk:
        yield chunk
        token_budget -= len(chunk[1])
        chunk = next(chunks, None) if token_budget > 0 else None


def _write_shard(
    uri: str, name: str, chunks: Iterable[EncodedChunk]
) -> tuple[int, int]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(path))
            for path in _get_part_paths(folder, name)
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, token_ids, bounds in chunks:
            tokens_file.write(token_ids)
            offsets_file.write((bounds[1:] + n_tokens).astype("<u8"))
            docs_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
    return n_docs, n_tokens


def _read_document_batches(
    part: TokenPart, base_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = part.offsets.astype(np.int64)
    n_docs = len(offsets) - 1
    doc_ids = pa.concat_arrays(
        [pa.array(part.doc_ids), pa.nulls(n_docs - len(part.doc_ids), pa.int64())]
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(offsets[:-1] // READ_TOKENS)), n_docs]
    ):
        bounds = offsets[start : end + 1]
        buffers = [
            ((bounds - bounds[0]) * 4).astype(np.int32),
            part.ids(start, end).astype("<u4"),
        ]
        token_ids = pa.Array.from_buffers(
            pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            [doc_ids[start:end], base_offset + bounds[:-1], np.diff(bounds), token_ids],
            DOCUMENT_SCHEMA,
        )
