"""Tests that token files store the exact tokenizer output for each full text, ordered by document ID."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import tokenizing
from duebook.llm.queries import token_checksums
from duebook.llm.token_files import TokenPart, read_token_files, write_token_files
from duebook.llm.tokenizing import SharedTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    "a",
    "B",
    "'s",
    "'",
    "7",
    ".",
    "?",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "Σ",
    "İ",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(WORD_BPE_PATH)


@pytest.fixture(scope="module")
def wordwise(spark):
    return SharedTokenizer(spark, WORD_BPE_PATH, wordwise=True)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def read_stored_tokens(spark, path):
    rows = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(plain, wordwise, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_WORDS", 30)
        ids, offsets = wordwise.encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        ids_of(plain, text) for text in texts
    ]


def test_wordwise_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        SharedTokenizer(spark, BYTE_BPE_PATH, wordwise=True)


def test_edge_case_rows_round_trip_in_doc_id_order(either, plain, wordwise, tmp_path):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, "no id", None),
        (-4, "x", None),
    ]
    rows += [(3, "again", None)] * 2
    write_token_files(
        with_conflicting_columns(create_df(either, rows), "origin"),
        f"{tmp_path}/with space",
        wordwise,
        end_id=1,
    )
    result = read_stored_tokens(either, f"{tmp_path}/with space")
    assert Counter(result) == Counter(
        (doc_id, (*ids_of(plain, text), 1)) for doc_id, text, _ in rows
    )
    assert [doc_id for doc_id, _ in result] == [-4, 0, 1, 2, 3, 3, 3, 4, 5, 6, 7, None]


@pytest.mark.parametrize(("end_id", "kind"), [(50_256, "<u2"), (70_000, "<u4")])
def test_files_can_be_memory_mapped_as_flat_arrays_without_spark(
    spark, tmp_path, end_id, kind
):
    session = spark.newSession()
    texts = [generate_text(seed, seed) for seed in range(30)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    docs_df = create_df(session, numbered(texts))
    write_token_files(
        docs_df,
        str(tmp_path),
        SharedTokenizer(spark, BYTE_BPE_PATH),
        end_id,
        part_tokens=300,
    )
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    documents = []
    parts = pq.read_table(tmp_path / "manifest").sort_by("base").to_pylist()
    for part in parts:
        assert part["base"] == sum(map(len, documents))
        ids = np.memmap(tmp_path / f"{part['name']}.tokens", kind)
        offsets = np.memmap(tmp_path / f"{part['name']}.offsets", "<u8")
        documents += [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ]
    assert len(parts) > 2 and documents == [
        [*ids_of(tokenizer, text), end_id] for text in texts
    ]
    with TokenPart(tmp_path.as_uri(), parts[0]["name"], parts[0]["id_bytes"]) as part:
        assert tokenizer.decode(part.ids(5, 6)[:-1]) == texts[5]


def test_ignores_failed_attempt_files_and_does_not_overwrite_output(
    spark, plain, wordwise, tmp_path
):
    write_token_files(
        create_df(spark, numbered(["one"])), str(tmp_path), wordwise, end_id=1
    )
    (tmp_path / "0000000-00000-lost.tokens").write_bytes(b"\x07")
    with pytest.raises(FileExistsError):
        write_token_files(
            create_df(spark, numbered(["two"])), str(tmp_path), wordwise, end_id=1
        )
    assert read_stored_tokens(spark, tmp_path) == [(0, (*ids_of(plain, "one"), 1))]


def test_handles_empty_input(spark, wordwise, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path), wordwise, end_id=1)
    assert read_stored_tokens(spark, tmp_path) == []


def test_sample_corpus_checksums_match_reference(large, plain):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_rows("documents", "doc_id", "text")):
        ids = np.array([*ids_of(plain, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        token_checksums(large, get_data_folder("sf0.01")).orderBy("doc_id").collect()
        == expected
    )
