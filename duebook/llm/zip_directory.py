"""Locate the members of a ZIP file with a few range reads, regardless of file size or storage backend."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

# ZIP record types as (signature, struct format) pairs. Unused fields are skipped as pad bytes.
END_OF_CENTRAL_DIRECTORY = b"PK\x05\x06", "<4x H 4x H I I H"
ZIP64_LOCATOR = b"PK\x06\x07", "<8x Q 4x"
ZIP64_END_OF_CENTRAL_DIRECTORY = b"PK\x06\x06", "<16x I 12x Q Q Q"
DIRECTORY_ENTRY = b"PK\x01\x02", "<8x H H 4x I I I H H H 8x I"
LOCAL_HEADER = b"PK\x03\x04", "<26x H H"
EXTRA_FIELD_FORMAT = "<H H"

# ZIP format constants: compression methods, flag bits, and the ZIP64 extra field id and sentinel value.
STORED, DEFLATED = 0, 8
ENCRYPTED, UTF8_NAME = 1, 1 << 11
ZIP64_FIELD, IN_ZIP64 = 1, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF

# zlib `wbits` values for raw deflate and gzip streams.
RAW, GZIP = -zlib.MAX_WBITS, 16 + zlib.MAX_WBITS

READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class ZipMember(NamedTuple):
    """A central directory entry. The member's `stored_size` bytes follow the local header at `header_offset`."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members of a ZIP file, keyed by name."""
    count, size, offset = _locate_central_directory(file)
    directory = read_exactly(file, offset, size)
    position = 0
    members = {}
    for _ in range(count):
        flags, method, crc, stored_size, size, *lengths, header_offset = _unpack_record(
            DIRECTORY_ENTRY, directory, position
        )
        name_start = position + calcsize(DIRECTORY_ENTRY[1])
        name_end = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        resolved_values = _resolve_zip64_values(
            [size, stored_size, header_offset],
            directory[name_end : name_end + lengths[1]],
        )
        members[name] = ZipMember(name, method, crc, *resolved_values)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. This requires reading the local header, which has its own extra fields."""
    size = calcsize(LOCAL_HEADER[1])
    return (
        member.header_offset
        + size
        + sum(
            _unpack_record(LOCAL_HEADER, read_exactly(file, member.header_offset, size))
        )
    )


def iter_member_bytes(
    file: pa.NativeFile,
    member: ZipMember,
    start: int = 0,
    end: int | None = None,
    read_bytes: int = READ_CHUNK_BYTES,
) -> Iterator[bytes]:
    """Stream a member's content in chunks of bounded size. Only uncompressed members support partial reads.

    Full reads are verified against the CRC-32 in the central directory.
    """
    end = member.stored_size if end is None else end
    is_full_read = (start, end) == (0, member.stored_size)
    if member.method != STORED and not (is_full_read and member.method == DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} cannot be read from byte {start} under compression method {member.method}"
        )
    data_offset = read_data_offset(file, member)
    chunks = (
        read_exactly(file, data_offset + offset, min(read_bytes, end - offset))
        for offset in range(start, end, read_bytes)
    )
    chunks = chunks if member.method == STORED else inflate(chunks, RAW)
    return _verify_crc(chunks, member) if is_full_read else chunks


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, READ_CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("a compressed stream is cut short")


def read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read `size` bytes at `offset`, raising `CorruptArchiveError` if the range is out of bounds."""
    if min(offset, size) < 0 or offset + size > file.size():
        raise CorruptArchiveError(f"{size} bytes at {offset} lie outside the file")
    return file.read_at(size, offset)


def _verify_crc(chunks: Iterable[bytes], member: ZipMember) -> Iterator[bytes]:
    crc = 0
    for chunk in chunks:
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise CorruptArchiveError(f"{member.name} does not match its checksum")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    (signature, layout), locator_size = END_OF_CENTRAL_DIRECTORY, calcsize(
        ZIP64_LOCATOR[1]
    )
    tail_size = min(file.size(), locator_size + calcsize(layout) + MAX_COMMENT_BYTES)
    tail = read_exactly(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    position = tail.rfind(
        signature, 0, max(tail_size - calcsize(layout) + len(signature), 0)
    )
    while (
        position >= 0
        and position
        + calcsize(layout)
        + _unpack_record(END_OF_CENTRAL_DIRECTORY, tail, position)[-1]
        != tail_size
    ):
        position = tail.rfind(signature, 0, position)
    if position < 0:
        raise CorruptArchiveError("the file does not end with a ZIP directory")
    disk_number, count, size, offset, _ = _unpack_record(
        END_OF_CENTRAL_DIRECTORY, tail, position
    )
    if position >= locator_size and tail.startswith(
        ZIP64_LOCATOR[0], position - locator_size
    ):
        (zip64_offset,) = _unpack_record(ZIP64_LOCATOR, tail, position - locator_size)
        disk_number, count, size, offset = _unpack_record(
            ZIP64_END_OF_CENTRAL_DIRECTORY,
            read_exactly(
                file, zip64_offset, calcsize(ZIP64_END_OF_CENTRAL_DIRECTORY[1])
            ),
        )
    if disk_number:
        raise CorruptArchiveError("the file is one volume of several")
    return count, size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those, in order."""
    n_overflowed = values.count(IN_ZIP64)
    while n_overflowed and len(extra) >= calcsize(EXTRA_FIELD_FORMAT):
        (field_id, length), extra = (
            unpack_from(EXTRA_FIELD_FORMAT, extra),
            extra[calcsize(EXTRA_FIELD_FORMAT) :],
        )
        if field_id == ZIP64_FIELD and len(extra) >= length >= 8 * n_overflowed:
            zip64_values = iter(unpack_from(f"<{n_overflowed}Q", extra))
            return [
                next(zip64_values) if value == IN_ZIP64 else value for value in values
            ]
        extra = extra[length:]
    if n_overflowed:
        raise CorruptArchiveError("a directory entry lacks its ZIP64 field")
    return values


def _unpack_record(
    record_type: tuple[bytes, str], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_type
    if not data.startswith(signature, position) or position + calcsize(layout) > len(
        data
    ):
        raise CorruptArchiveError(
            f"a ZIP record {signature!r} is not where the directory says"
        )
    return unpack_from(layout, data, position)
