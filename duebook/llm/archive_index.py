"""Locate and read the byte ranges of a package's sorted CDXJ index that match a URL key prefix.

An uncompressed index is binary searched, with one small range read per step. A block-gzipped index is searched
through its secondary index, which stores the first key and offset of each block. Both are split into slices that
tasks can read in parallel. An index compressed as a single stream is not splittable and must be read in full.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise

import pyarrow as pa

from duebook.llm.zip_directory import (
    GZIP,
    READ_CHUNK_BYTES,
    STORED,
    CorruptArchiveError,
    ZipMember,
    inflate,
    iter_member_bytes,
)

INDEX_MEMBER_PATTERN = re.compile(r"(indexes/.+)\.cdxj?(?:\.gz)?")

# Read size for each binary search step, and the approximate gzip compression ratio of an index.
PROBE_BYTES = 2 << 10
GZIP_RATIO = 8

# Sorts after any valid UTF-8 string.
MAX_KEY_SENTINEL = b"\xff"


def plan_index_slices(
    file: pa.NativeFile,
    members: Mapping[str, ZipMember],
    prefix: bytes,
    slice_bytes: int,
) -> Iterator[tuple[str, int, int]]:
    """Yield `(member, start, end)` slices that cover every index line with the prefix exactly once."""
    index_matches = [
        match for name in members if (match := INDEX_MEMBER_PATTERN.fullmatch(name))
    ]
    if not index_matches:
        raise CorruptArchiveError("there is no index")
    for match in index_matches:
        member, secondary_index = members[match[0]], members.get(f"{match[1]}.idx")
        if _is_uncompressed(member):
            start, end = (
                _find_prefix_range(file, member, prefix) if prefix else (0, member.size)
            )
            split_offsets = [*range(start, end, slice_bytes), end]
        elif member.method == STORED and secondary_index:
            split_offsets = _get_block_split_offsets(
                _blocks(file, secondary_index, member),
                member.size,
                prefix,
                slice_bytes // GZIP_RATIO,
            )
        else:
            split_offsets = [0, member.stored_size]
        yield from (
            (member.name, *byte_range) for byte_range in pairwise(split_offsets)
        )


def read_slice_lines(
    file: pa.NativeFile, member: ZipMember, start: int, end: int
) -> Iterator[bytes]:
    """Read the entry lines in a slice. Slices of a compressed index may include entries with other prefixes."""
    if _is_uncompressed(member):
        chunks = iter_member_bytes(
            file,
            member,
            start,
            read_bytes=min(end - start + PROBE_BYTES, READ_CHUNK_BYTES),
        )
        return _filter_entry_lines(iter_lines_in_range(chunks, start, end))
    chunks = iter_member_bytes(file, member, start, end)
    return _filter_entry_lines(
        iter_lines_in_range(
            inflate(chunks, GZIP) if member.name.endswith(".gz") else chunks
        )
    )


def iter_lines_in_range(
    chunks: Iterable[bytes], start: int = 0, end: int | None = None
) -> Iterator[bytes]:
    """Yield the lines that begin in `(start, end]` or at offset 0, given chunks read from offset `start`."""
    position, partial_line = start, b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if end is not None and position > end:
                return
            if position > start or not position:
                yield line
            position += len(line) + 1


def _is_uncompressed(member: ZipMember) -> bool:
    return member.method == STORED and not member.name.endswith(".gz")


def _filter_entry_lines(lines: Iterable[bytes]) -> Iterator[bytes]:
    return (line for line in lines if line.strip() and not line.startswith(b"!meta "))


def _find_prefix_range(
    file: pa.NativeFile, member: ZipMember, prefix: bytes
) -> tuple[int, int]:
    def read_next_key(position: int) -> bytes:
        entry_lines = _filter_entry_lines(
            iter_lines_in_range(
                iter_member_bytes(file, member, position, read_bytes=PROBE_BYTES),
                position,
            )
        )
        return next(entry_lines, MAX_KEY_SENTINEL)[: len(prefix)]

    start = bisect_left(range(member.size), prefix, key=read_next_key)
    return start, bisect_right(range(member.size), prefix, lo=start, key=read_next_key)


def _blocks(
    file: pa.NativeFile, secondary_index: ZipMember, index: ZipMember
) -> Iterator[tuple[bytes, int]]:
    """Yield the first key and offset of each gzip block in an index."""
    previous_offset = -1
    for line in _filter_entry_lines(
        iter_lines_in_range(iter_member_bytes(file, secondary_index))
    ):
        key, _, entry_json = line.split(b" ", 2)
        offset = int(json.loads(entry_json)["offset"])
        if not previous_offset < offset < index.size:
            raise CorruptArchiveError(
                f"{secondary_index.name} lists a block out of order, or outside {index.name}"
            )
        yield key, offset
        previous_offset = offset


def _get_block_split_offsets(
    blocks: Iterable[tuple[bytes, int]], size: int, prefix: bytes, slice_bytes: int
) -> list[int]:
    split_offsets = [0]
    for key, offset in blocks:
        if key[: len(prefix)] < prefix:
            split_offsets = [offset]
        elif not key.startswith(prefix):
            return [*split_offsets, offset]
        elif offset - split_offsets[-1] > slice_bytes:
            split_offsets.append(offset)
    return [*split_offsets, size]
