"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import re
import zlib
from collections import Counter
from itertools import pairwise
from math import ceil, exp, log1p, sqrt, tanh

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.gated_attention import GatedAttention, TrainingConfig
from duebook.llm.quality_classifier import (
    BYTE_CLASSES,
    WORD_BUCKETS,
    encode_passages,
    fit_quality_model,
    score_quality,
)
from duebook.llm.queries import quality_scores
from duebook.llm.words import WordBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    numbered,
    generate_text,
    runs,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic, deliberately corrupted text.
JUNK_PASSAGE = " ".join(f"{word}$$$" for word in generate_text(0, 64).split())


def generate_text_with_junk(seed: int, num_passages: int, place: int) -> str:
    return " ".join(
        JUNK_PASSAGE if i == place else generate_text(1000 * seed + i, 64)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = numbered(
        generate_text_with_junk(seed, 5, place=seed % 10) for seed in range(200)
    )
    labels = [(seed, int(seed % 10 >= 5)) for seed in range(200)]
    return fit_quality_model(
        create_df(spark, docs),
        create_df(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(steps=400),
    )


def reference_features(text, passage_words):
    """Yield the feature vector for each passage of a text, computed without vectorization."""
    data = (text or "").encode() + b"\n"
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    words = [match[0] for match in matches]
    num_passages = max(ceil(len(matches) / passage_words), 1)
    trigram_counts = Counter(runs(words, 3))
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(runs(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    for start, end in pairwise(
        i * len(words) // num_passages for i in range(num_passages + 1)
    ):
        passage, size = words[start:end], max(end - start, 1)
        passage_bytes = data[
            matches[start].start() if start else 0 : (
                matches[end].start() if end < len(words) else None
            )
        ]
        class_counts = Counter(
            next(
                (
                    n
                    for n, byte_class in enumerate(BYTE_CLASSES, 1)
                    if chr(byte) in byte_class
                ),
                0,
            )
            for byte in passage_bytes
        )
        bucket_counts = Counter(
            int(WordBuffer(pa.array([word])).hashes()[0]) % WORD_BUCKETS
            for word in passage
        )
        yield [
            *(
                sqrt(class_counts[class_id] / len(passage_bytes))
                for class_id in range(len(BYTE_CLASSES) + 1)
            ),
            *(sqrt(bucket_counts[bucket] / size) for bucket in range(WORD_BUCKETS)),
            len(set(passage)) / size,
            len(repeated_indices.intersection(range(start, end))) / size,
            *map(log1p, (sum(map(len, passage)) / size, len(passage), len(words))),
        ]


def reference_score(network, passages):
    """Compute the gated attention pooling score using scalar arithmetic."""

    def dot(values, weights):
        return sum(
            value * float(weight) for value, weight in zip(values, weights, strict=True)
        )

    def apply_layer(values, name):
        return [dot(values, column) for column in network.weights[name].T]

    def sigmoid(value):
        return 1 / (1 + exp(-value))

    weighted_logits = []
    for features in passages:
        scaled = [
            (value - mean) / scale
            for value, mean, scale in zip(features, network.mean, network.spread)
        ]
        encoded = [
            tanh(value + bias)
            for value, bias in zip(
                apply_layer(scaled, "encoder"), network.weights["encoder_bias"]
            )
        ]
        gated = [
            tanh(content) * sigmoid(gate)
            for content, gate in zip(
                apply_layer(encoded, "content"), apply_layer(encoded, "gate")
            )
        ]
        weighted_logits.append(
            (
                exp(dot(gated, network.weights["relevance"])),
                dot(encoded, network.weights["output"]),
            )
        )
    pooled_logit = sum(attention * logit for attention, logit in weighted_logits) / sum(
        attention for attention, _ in weighted_logits
    )
    return sigmoid(pooled_logit + network.weights["output_bias"][0])


def test_features_and_scores_match_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text_with_junk(seed, seed, place=2)} {generate_text(0, 7 * seed)}"
            for seed in range(1, 6)
        ),
    ]
    expected = [list(reference_features(text, model.passage_words)) for text in texts]
    features, sizes = encode_passages(pa.array(texts), model.passage_words)
    assert sizes.tolist() == list(map(len, expected)) and np.allclose(
        features, np.concatenate(expected), atol=1e-6
    )
    scores = [
        row.score
        for row in score_quality(create_df(spark, numbered(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_score(model.network, passages) for passages in expected], rel=1e-3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])
    features = rng.normal(size=(8, 5))
    network = GatedAttention.fit(
        features, sizes, labels, TrainingConfig(width=4, attention_width=3, steps=20)
    )

    def compute_loss() -> float:
        scores, _ = network.score(features, sizes)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(features, sizes, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        base_loss = compute_loss()
        network.weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        ), name
        network.weights[name] -= step


def test_attention_detects_single_junk_passage_at_end_of_long_text(spark, model):
    docs = create_df(
        spark,
        numbered(
            [
                generate_text_with_junk(500, 40, place=39),
                generate_text_with_junk(501, 40, place=-1),
            ]
        ),
    )
    junk_row, clean_row = score_quality(docs, model).orderBy("doc_id").collect()
    assert (junk_row.predicted, junk_row.n_passages, junk_row.top_passage) == (
        0,
        40,
        39,
    )
    assert clean_row.predicted == 1


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200), "  " + generate_text(2, 65)]
    unbatched_features = [
        encode_passages(pa.array([text], pa.string()), 64)[0] for text in texts
    ]
    assert np.array_equal(
        encode_passages(pa.array(texts), 64)[0], np.vstack(unbatched_features)
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, "same", None),
        (None, "same", None),
    ]
    scored = score_quality(create_df(spark, rows), model).orderBy("doc_id").collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == pytest.approx(scored[1].score) and scored[
        2
    ].score == pytest.approx(scored[3].score)
    assert score_quality(create_df(spark, []), model).collect() == []
    assert_conflicting_columns_preserved(
        score_quality(
            with_conflicting_columns(
                create_df(spark, numbered(EDGE_CASE_TEXTS)), "score"
            ),
            model,
        )
    )


def test_invalid_labels_yield_neutral_score(spark):
    docs = create_df(spark, [*numbered(["a", "b", "c"]), (None, "d", None)])
    labels = create_df(
        spark, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (9, 1)], LABELS_SCHEMA
    )
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert {(row.score, row.predicted) for row in scored} == {(0.5, 1)}


@pytest.mark.parametrize(
    ("bound", "bags"), [({"max_documents": 7}, 7), ({"max_passages": 9}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, bags):
    monkeypatch.setattr(
        GatedAttention, "fit", lambda features, sizes, labels, training: sizes.tolist()
    )
    docs = numbered(generate_text(seed, 100) for seed in range(20))
    labels = [(seed, seed % 2) for seed in range(20)]
    assert (
        fit_quality_model(
            create_df(spark, docs * 2),
            create_df(spark, labels * 2, LABELS_SCHEMA),
            **bound,
        ).network
        == [2] * bags
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    scored = quality_scores(spark, get_data_folder("sf0.1")).collect()
    labels = dict(load_sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.95
