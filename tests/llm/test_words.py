"""Tests that byte-level word splitting and hashing match a regex-based reference on strings."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import merge_spans
from duebook.llm.frames import iter_chunks
from duebook.llm.words import LOWERCASE_TABLE, WordBuffer
from tests.llm.corpus import ascii_lower, runs, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\x00é😀 \n\t", max_size=60), min_size=1, max_size=8
)


def is_same_partition(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_word_counts_codes_and_hashes_match_reference(texts):
    words = WordBuffer(
        pa.array(["skipped", *texts], pa.string())[1:], fold=LOWERCASE_TABLE
    )
    expected = [split_words(ascii_lower(text)) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    codes, vocabulary = words.encode()
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in vocabulary.take(codes).to_pylist()] == all_words
    assert is_same_partition(words.hashes().tolist(), all_words)


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    hashes, offsets = WordBuffer(pa.array(texts, pa.string())).shingles(width)
    expected = [
        (
            runs(doc_words, min(width, len(doc_words)))
            if (doc_words := split_words(text))
            else []
        )
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert is_same_partition(
        hashes.tolist(),
        [shingle for doc_shingles in expected for shingle in doc_shingles],
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * index + "b" + "a" * (39 - index) for index in range(40)] + [
        "a" * size for size in range(1, 41)
    ]
    assert len(set(WordBuffer(pa.array([" ".join(words)])).hashes().tolist())) == len(
        words
    )


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered_positions = {
        pos for start, size in spans for pos in range(start, start + size)
    }
    assert [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ] == sorted(covered_positions)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_chunking_preserves_all_rows_and_splits_after_oversized_row():
    texts = pa.array(["ab", None, "x" * 50, "c", "d"])
    assert [len(chunk[0]) for chunk in iter_chunks([texts], 10)] == [3, 2]
