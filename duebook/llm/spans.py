"""Utilities for merging half-open text spans and removing them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import to_list_array, merge_spans, segment_ids, segment_sums
from duebook.llm.frames import with_computed_columns
from duebook.llm.words import WordBuffer, to_python_strings

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove each row's `spans` (ascending code point offsets) from its `text`. A null text or span list is a no-op."""
    return with_computed_columns(
        docs,
        lambda texts, spans: [remove_spans_from_texts(texts, spans)],
        ["text", "spans"],
        "text string",
    )


def remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the texts with their spans removed. Only texts with at least one span are decoded."""
    affected_indices = np.flatnonzero(
        spans.value_lengths().fill_null(0).to_numpy() * np.asarray(texts.is_valid())
    )
    cleaned = []
    for text, text_spans in zip(
        to_python_strings(texts.take(affected_indices)),
        spans.take(affected_indices).to_pylist(),
        strict=True,
    ):
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        cleaned.append(
            "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        )
    take_indices = np.arange(len(texts))
    take_indices[affected_indices] = len(texts) + np.arange(len(affected_indices))
    return pa.concat_arrays([texts, pa.array(cleaned, texts.type)]).take(take_indices)


def merge_word_spans(
    words: WordBuffer, base_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Merge word spans whose positions include their text's base offset. Base offsets must leave a gap between texts.

    Returns each text's covered word count and its spans (`SPANS_SCHEMA`) as word offsets and as code point offsets.
    """
    starts, ends = merge_spans(starts, ends)
    bounds = np.searchsorted(starts, base_offsets)
    text_indices = segment_ids(np.diff(bounds))
    word_spans = np.stack([starts, ends]) - base_offsets[text_indices]
    char_spans = words.character_spans(
        text_indices, *(word_spans + words.bounds[text_indices])
    )
    return (
        segment_sums(ends - starts, bounds),
        _to_span_lists(bounds, *word_spans),
        _to_span_lists(bounds, *char_spans),
    )


def unpack_spans(
    spans: pa.ListArray, base_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a `SPANS_SCHEMA` column into start and end arrays, adding each row's base offset."""
    flat_spans = spans.flatten()
    shifts = np.repeat(
        base_offsets[: len(spans)], spans.value_lengths().fill_null(0).to_numpy()
    )
    return (
        flat_spans.field("start").to_numpy() + shifts,
        flat_spans.field("end").to_numpy() + shifts,
    )


def _to_span_lists(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        bounds, pa.record_batch({"start": starts, "end": ends}).to_struct_array()
    )
