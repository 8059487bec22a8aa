"""Test archive index lookups against a full scan of the index lines. All URL keys are synthetic."""

import gzip
import json
import zipfile
from io import BytesIO

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.archive_index import plan_index_slices, read_slice_lines
from duebook.llm.zip_directory import CorruptArchiveError, read_central_directory

CDXJ_META_LINE = b'!meta 0 {"format": "cdxj"}\n'
KEY_STRATEGY = st.text("abñ)/", max_size=4).map(str.encode)


class ByteCountingFile(pa.BufferReader):
    bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return super().read_at(size, offset)


def build_index_lines(keys):
    return sorted(
        b'%s 20240101000000 {"offset": %d}' % (key, offset)
        for offset, key in enumerate(keys)
    )


def build_package(lines, form, lines_per_block=3, shift=0):
    stream = BytesIO()
    text = CDXJ_META_LINE + b"\n".join(lines)
    with zipfile.ZipFile(stream, "w") as package:
        if form == "blocks":
            blocks, secondary_index = bytearray(), CDXJ_META_LINE
            for start in range(0, len(lines), lines_per_block):
                offset_json = json.dumps(
                    {"offset": len(blocks) + shift * bool(start)}
                ).encode()
                secondary_index += (
                    b" ".join([*lines[start].split(b" ")[:2], offset_json]) + b"\n"
                )
                blocks += gzip.compress(
                    b"\n".join([*lines[start : start + lines_per_block], b""])
                )
            package.writestr("indexes/index.cdx.gz", bytes(blocks))
            package.writestr("indexes/index.idx", secondary_index, zipfile.ZIP_DEFLATED)
        elif form == "gzipped":
            package.writestr("indexes/index.cdx.gz", gzip.compress(text))
        else:
            package.writestr(
                "indexes/index.cdxj",
                text,
                zipfile.ZIP_DEFLATED if form == "deflated" else None,
            )
    return stream.getvalue()


def search_index(content, prefix=b"", slice_bytes=1 << 30):
    """Return the lines of each index slice and the total number of bytes read."""
    members = read_central_directory(pa.BufferReader(content))
    file = ByteCountingFile(content)
    slices = plan_index_slices(file, members, prefix, slice_bytes)
    return [
        list(read_slice_lines(file, members[name], start, end))
        for name, start, end in slices
    ], file.bytes_read


@pytest.mark.parametrize("form", ["plain", "blocks", "gzipped", "deflated"])
@settings(max_examples=150)
@given(
    st.lists(KEY_STRATEGY.filter(bool) | st.just(b"b" * 5000), max_size=30),
    KEY_STRATEGY,
    st.integers(20, 3000),
)
def test_slices_contain_each_prefix_match_exactly_once(form, keys, prefix, slice_bytes):
    lines = build_index_lines(keys)
    slices, _ = search_index(build_package(lines, form), prefix, slice_bytes)
    matches = [
        line
        for slice_lines in slices
        for line in slice_lines
        if form == "plain" or line.startswith(prefix)
    ]
    assert matches == [line for line in lines if line.startswith(prefix)]


@pytest.mark.parametrize("form", ["plain", "blocks"])
def test_large_index_is_split_and_prefix_lookup_avoids_full_scan(form):
    content = build_package(
        build_index_lines(
            b"example,site%d)/%d" % divmod(page, 50) for page in range(100_000)
        ),
        form,
        1000,
    )
    slices, full_scan_bytes = search_index(content, slice_bytes=200_000)
    assert sum(map(len, slices)) == 100_000 and max(map(len, slices)) < 10_000
    [lines], lookup_bytes = search_index(content, b"example,site1234)/")
    assert (
        sum(line.startswith(b"example,site1234)/") for line in lines) == 50
        and lookup_bytes < full_scan_bytes / 20
    )


def test_detects_blanked_line_and_invalid_block_offsets():
    lines = build_index_lines(b"example)/%d" % page for page in range(9))
    # Deliberately corrupted for the test.
    with pytest.raises(CorruptArchiveError, match="checksum"):
        search_index(
            build_package(lines, "plain").replace(lines[4], b" " * len(lines[4]))
        )
    with pytest.raises(CorruptArchiveError, match="cut short"):
        search_index(build_package(lines, "blocks", shift=-1), slice_bytes=1)
    with pytest.raises(CorruptArchiveError, match="outside"):
        search_index(build_package(lines, "blocks", shift=10_000))
