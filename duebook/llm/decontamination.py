"""Detect benchmark contamination in training data using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words and searches the index for all benchmark n-grams.
Words are compared exactly rather than by hash. The benchmark is broadcast in blocks of bounded size, one block per pass
over the corpus. With a single block, the documents are neither materialized nor shuffled. With more, they are
materialized once, each additional pass keeps only row ids and hits, and a single join merges those back in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.llm.arrays import distinct, segment_ids, ranges, run_start_mask
from duebook.llm.fm_index import FmIndex
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
    with_prefix_sums,
    with_computed_columns,
)
from duebook.llm.spans import SPANS_SCHEMA, merge_word_spans, unpack_spans
from duebook.llm.words import ALPHANUMERIC_MASK, LOWERCASE_TABLE, WordBuffer
from duebook.operators.mutations import union_all
from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize

SHARD_BYTES = 1 << 22
BLOCK_BYTES = 1 << 23

# Reserved symbol ids, which come before a shard's word ids. The index itself reserves 0.
END_OF_DOCUMENT = 1
NOT_IN_SHARD = 2
FIRST_WORD = 3

HITS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"

# The distinct n-grams of one length as a matrix of word codes, then the bounds and indices of the items containing each.
NgramWindows = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each row's `text` for every n-gram of `window` words from a benchmark of (`item_id`, `text`) rows.

    Words are runs of letters and digits, with A-Z lowercased. An item shorter than `window` is treated as one n-gram,
    unless it has no words. Adds `n_words`; `n_hit`, the number of words covered by a match; `contaminated`; the matched
    `item_ids`, as sorted strings; and the merged code point `spans`, which can be passed to `remove_spans`.

    Null texts have no words. Items with a null id are matched but omitted from `item_ids`, and duplicate items are
    listed once. Each row is checked independently and never truncated. Other columns pass through unless an output
    column has the same name. Empty input returns no rows, and an empty benchmark produces no hits.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    df = with_passthrough_columns(
        docs,
        item_ids=F.array().cast("array<string>"),
        word_spans=F.array().cast(SPANS_SCHEMA),
    )

    def search(input_df: DataFrame, block: pa.Table) -> DataFrame:
        return _search_block(
            input_df.withColumn("text", passthrough_column(docs, "text")),
            block,
            window,
            shard_bytes,
        )

    blocks = _blocks(benchmark, block_bytes)
    first_block = next(blocks)
    df = search(_with_hits(df, blocks, search), first_block)
    output_columns = {
        name: F.col(name) for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return restore_columns(df, docs, **output_columns, contaminated=F.col("n_hit") > 0)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, each exceeding `block_bytes` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = with_prefix_sums(items, ["item_id"], {"end": item_bytes})
    with_offsets = materialize(
        with_offsets.withColumn(
            "block", integer_divide(F.col("end") - item_bytes, block_bytes)
        ),
        "benchmark",
    )
    for block_id in range(-(-total_bytes // block_bytes)):
        if len(
            block := with_offsets.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
        ):
            yield block


def _with_hits(
    df: DataFrame,
    blocks: Iterable[pa.Table],
    search: Callable[[DataFrame, pa.Table], DataFrame],
) -> DataFrame:
    """Populate each row's matched item ids and unmerged word spans from all the given benchmark blocks."""
    hits = []
    for block in blocks:
        if not hits:
            df = materialize(
                df.withColumn("row", F.monotonically_increasing_id()), "texts"
            )
        hits.append(
            materialize(
                search(df, block)
                .filter("n_hit > 0")
                .select("row", "item_ids", "word_spans"),
                "hits",
            )
        )
    if not hits:
        return df
    # Each group has at most one row per block, which bounds collect_list.
    aggregations = {
        name: F.sort_array(F.array_distinct(F.flatten(F.collect_list(name))))
        for name in hits[0].columns[1:]
    }
    merged_hits = (
        union_all(hits)
        .groupBy("row")
        .agg(*(expr.alias(f"found_{name}") for name, expr in aggregations.items()))
    )
    df = lookup_join(df, materialize(merged_hits, "hits"), "row", "left")
    return df.withColumns(
        {name: F.coalesce(f"found_{name}", name) for name in aggregations}
    )


def _search_block(
    df: DataFrame, block: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    """Search for one benchmark block and merge its hits with each row's existing hits."""
    items = WordBuffer(
        block["text"].combine_chunks(), ALPHANUMERIC_MASK, LOWERCASE_TABLE
    )
    codes, vocabulary = items.encode()
    windows = list(_iter_ngram_windows(codes, items.bounds, window))
    broadcast_block = df.sparkSession.sparkContext.broadcast(
        (vocabulary, windows, block["item_id"].to_pylist())
    )

    def search_shard(texts: pa.Array, item_ids: pa.Array, word_spans: pa.Array) -> list:
        item_vocabulary, item_windows, block_item_ids = broadcast_block.value
        words = WordBuffer(texts, ALPHANUMERIC_MASK, LOWERCASE_TABLE)
        matched_ids = item_ids.to_pylist()
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        hits = [unpack_spans(word_spans, doc_offsets)]
        for starts, ends, items_by_doc in _find_ngram_matches(
            words, doc_offsets, item_vocabulary, item_windows
        ):
            hits.append((starts, ends))
            for doc_index, item_indices in items_by_doc:
                matched_ids[doc_index] = sorted(
                    {
                        *matched_ids[doc_index],
                        *(block_item_ids[i] for i in item_indices),
                    }
                    - {None}
                )
        hit_counts, merged_word_spans, char_spans = merge_word_spans(
            words, doc_offsets, *map(np.concatenate, zip(*hits, strict=True))
        )
        return [words.counts, hit_counts, matched_ids, merged_word_spans, char_spans]

    return with_computed_columns(
        df, search_shard, ["text", "item_ids", "word_spans"], HITS_SCHEMA, shard_bytes
    )


def _iter_ngram_windows(
    codes: np.ndarray, bounds: np.ndarray, window: int
) -> Iterator[NgramWindows]:
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, window)
    for length in distinct(lengths[lengths > 0]):
        ngram_counts = np.where(lengths == length, word_counts - length + 1, 0)
        ngrams = np.lib.stride_tricks.sliding_window_view(
            codes.astype(np.int32), length
        )[ranges(bounds[:-1], ngram_counts)]
        order = np.lexsort(ngrams.T)
        run_starts = np.flatnonzero(run_start_mask(*ngrams[order].T))
        yield ngrams[order[run_starts]], np.append(run_starts, len(order)), segment_ids(
            ngram_counts
        )[order]


def _find_ngram_matches(
    words: WordBuffer,
    doc_offsets: np.ndarray,
    item_vocabulary: pa.Array,
    item_windows: list[NgramWindows],
) -> Iterator:
    """For each n-gram length, yield the matching spans of the shard's symbols and the matched items per document."""
    codes, vocabulary = words.encode()
    index = FmIndex(
        np.insert(codes + FIRST_WORD, words.bounds[1:], END_OF_DOCUMENT),
        len(vocabulary) + FIRST_WORD,
    )
    symbols = (
        pc.add(pc.index_in(item_vocabulary, value_set=vocabulary), FIRST_WORD)
        .fill_null(NOT_IN_SHARD)
        .to_numpy()
    )
    for ngrams, item_bounds, item_indices in item_windows:
        ngram_indices, start_rows, counts = index.search(
            symbols.astype(np.int32)[ngrams]
        )
        positions = index.locate(ranges(start_rows, counts))
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        items_by_doc = _group_items_by_document(
            doc_indices, np.repeat(ngram_indices, counts), item_bounds, item_indices
        )
        yield positions, positions + ngrams.shape[1], items_by_doc


def _group_items_by_document(
    doc_indices: np.ndarray,
    ngram_indices: np.ndarray,
    item_bounds: np.ndarray,
    item_indices: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    packed_pairs = distinct(doc_indices << 32 | ngram_indices)
    for doc_pairs in np.split(
        packed_pairs, np.flatnonzero(run_start_mask(packed_pairs >> 32))
    )[1:]:
        ngram_indices = doc_pairs & 0xFFFFFFFF
        starts = item_bounds[ngram_indices]
        yield int(doc_pairs[0] >> 32), distinct(
            item_indices[ranges(starts, item_bounds[ngram_indices + 1] - starts)]
        )
