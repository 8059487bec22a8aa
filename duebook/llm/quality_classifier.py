"""A multiple-instance quality classifier that learns passage attention from document-level labels.

Each document is a bag of passages. Every passage is encoded, so low-quality text near the end of a long document
still affects its score. The network is trained on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    factorize,
    distinct,
    segment_ids,
    ranges,
    segment_sums,
)
from duebook.llm.frames import with_computed_columns
from duebook.llm.gated_attention import GatedAttention, TrainingConfig
from duebook.llm.text_statistics import flag_repeated_words
from duebook.llm.words import WordBuffer
from duebook.sources.scratch import materialize, scratch_scope

# Byte classes whose frequencies are used as passage features. Bytes from other scripts share one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t\r",
    *string.punctuation,
)
BYTE_TO_CLASS = np.array(
    [
        next(
            (
                index
                for index, chars in enumerate(BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
WORD_BUCKETS = 64
NUM_SHAPE_FEATURES = 5
NUM_FEATURES = len(BYTE_CLASSES) + 1 + WORD_BUCKETS + NUM_SHAPE_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the maximum passage length, in words, used to train it."""

    network: GatedAttention
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 200_000,
    passage_words: int = 64,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a binary classifier on `text` alone, using 0/1 labels joined on `doc_id`.

    Documents are sampled by a hash of their id. The sample has at most `max_documents` whole documents and
    `max_passages` passages in total, which bounds both the broadcast and the data collected to the driver. Null labels,
    conflicting labels for an id and labels without an id are ignored. With no usable labels, every score is 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
    ).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg(label).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(training.seed)))
        .orderBy("draw")
        .limit(max_documents)
    )

    def encode_batch(texts: pa.Array) -> list:
        features, bag_sizes = encode_passages(texts, passage_words)
        return [
            bag_sizes,
            to_list_array(counts_to_bounds(bag_sizes) * NUM_FEATURES, features.ravel()),
        ]

    with scratch_scope(docs.sparkSession):
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = sample.groupBy("draw", "label").agg(F.max("text").alias("text"))
        bags = with_computed_columns(
            sample, encode_batch, ["text"], "size long, features array<float>"
        )
        bags = materialize(
            bags.filter(F.col("size") <= max_passages).drop("text"), "bags"
        )
        sizes_by_hash = bags.select("draw", "size").toArrow().sort_by("draw")
        cutoff_index = np.searchsorted(
            np.cumsum(sizes_by_hash["size"].to_numpy()), max_passages, "right"
        )
        if cutoff_index < len(sizes_by_hash):
            bags = bags.filter(
                F.col("draw") < sizes_by_hash["draw"][cutoff_index].as_py()
            )
        table = bags.toArrow().sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    network = GatedAttention.fit(
        features, table["size"].to_numpy(), table["label"].to_numpy(), training
    )
    return QualityModel(network, passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 and a `predicted` label to each row, based on its full `text`.

    `top_passage` is the zero-based index of the passage with the highest attention out of `n_passages`, with ties going
    to the first. A null or empty text counts as one empty passage. Other columns pass through unless an output column
    has the same name. Duplicate rows get the same score, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, bag_sizes = encode_passages(texts, model.passage_words)
        scores, attention = model.network.score(features, bag_sizes)
        starts = counts_to_bounds(bag_sizes)[:-1]
        top_passages = np.lexsort((-attention, segment_ids(bag_sizes)))[starts] - starts
        return [scores, (scores >= 0.5).astype(np.int32), bag_sizes, top_passages]

    return with_computed_columns(
        docs,
        score_batch,
        ["text"],
        "score double, predicted int, n_passages long, top_passage long",
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages. Return one feature row per passage and the passage count per text.

    The features are byte class and hashed word frequencies, followed by the shape features: distinct word ratio,
    fraction of words repeated within the document, mean word length, passage length and document length.
    """
    words = WordBuffer(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    doc_idx = segment_ids(bag_sizes)
    passage_idx = ranges(0, bag_sizes)
    word_bounds = np.append(
        words.bounds[doc_idx]
        + passage_idx * words.counts[doc_idx] // bag_sizes[doc_idx],
        len(words.starts),
    )
    byte_bounds = np.append(words.starts, len(words.data))[word_bounds]
    byte_bounds[np.flatnonzero(passage_idx == 0)] = words.text_bounds[:-1]

    lengths = np.diff(word_bounds)
    hashes = words.hashes()
    codes = factorize(hashes)
    divisor = np.maximum(lengths, 1)
    shape_features = [
        np.bincount(
            distinct(segment_ids(lengths) << 32 | codes) >> 32, minlength=len(lengths)
        )
        / divisor,
        segment_sums(flag_repeated_words(codes, words.bounds), word_bounds) / divisor,
        np.log1p(segment_sums(words.ends - words.starts, word_bounds) / divisor),
        np.log1p(lengths),
        np.log1p(words.counts[doc_idx]),
    ]
    columns = [
        _sqrt_frequencies(
            BYTE_TO_CLASS[words.data], np.diff(byte_bounds), len(BYTE_CLASSES) + 1
        ),
        _sqrt_frequencies(hashes.view(np.int64) % WORD_BUCKETS, lengths, WORD_BUCKETS),
        *shape_features,
    ]
    return np.column_stack(columns).astype(np.float32), bag_sizes


def _sqrt_frequencies(
    bin_ids: np.ndarray, lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths)
    flat_indices += bin_ids
    histograms = np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return np.sqrt(histograms / np.maximum(lengths, 1)[:, None])
