"""A multiple instance learning classifier, trained on bag-level labels.

Implements the gated attention pooling of Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning"
(2018): each instance is encoded and weighted by a softmax over its bag, and the weighted mean is classified.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import counts_to_bounds, ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Layer widths and Adam hyperparameters. Training runs `steps` mini-batches of `batch` bags each."""

    width: int = 24
    attention_width: int = 12
    steps: int = 1200
    batch: int = 96
    rate: float = 0.01
    decay: float = 0.002
    seed: int = 0


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Feature scaling statistics and model weights. Bags must be non-empty and stored contiguously in `features`."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def fit(
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> GatedAttention:
        """Train by minimising cross-entropy on the bag labels. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        model = GatedAttention._untrained(features, config, rng)
        if not len(bag_sizes):
            return model
        offsets = counts_to_bounds(bag_sizes)
        first_moment = {
            name: np.zeros_like(weight) for name, weight in model.weights.items()
        }
        second_moment = {
            name: np.zeros_like(weight) for name, weight in model.weights.items()
        }
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(bag_sizes), size=config.batch)
            gradients = model.gradients(
                features[ranges(offsets[batch], bag_sizes[batch])],
                bag_sizes[batch],
                labels[batch],
            )
            step_size = (
                config.rate
                * (1 - step / (config.steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, weight in model.weights.items():
                gradient = gradients[name] + (
                    config.decay * weight if name == "encoder" else 0
                )
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                weight -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def score(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and the instance attention weights, which sum to 1 per bag."""
        outputs = self._forward(self._scaled(features), bag_sizes)
        return outputs.score, outputs.attention

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        scaled = self._scaled(features)
        encoded, content, gate, attention, pooled, score = self._forward(
            scaled, bag_sizes
        )
        grad_logit = (score - labels).astype(scaled.dtype) / len(bag_sizes)
        weighted_grad = np.repeat(grad_logit, bag_sizes) * attention
        grad_attention_logits = weighted_grad * (
            encoded @ weights["output"]
            - np.repeat(pooled @ weights["output"], bag_sizes)
        )
        grad_product = np.outer(grad_attention_logits, weights["relevance"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, weights["output"])
            + grad_content @ weights["content"].T
        )
        grad_encoded = (grad_encoded + grad_gate @ weights["gate"].T) * (1 - encoded**2)
        return {
            "encoder": scaled.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": grad_attention_logits @ (content * gate),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    @staticmethod
    def _untrained(
        features: np.ndarray, config: TrainingConfig, rng: np.random.Generator
    ) -> GatedAttention:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(features.dtype)

        sample = (
            features
            if len(features)
            else np.zeros((1, features.shape[1]), features.dtype)
        )
        weights = {
            "encoder": init_weights(features.shape[1], config.width),
            "encoder_bias": np.zeros(config.width, features.dtype),
            "content": init_weights(config.width, config.attention_width),
            "gate": init_weights(config.width, config.attention_width),
            "relevance": init_weights(config.attention_width),
            "output": np.zeros(config.width, features.dtype),
            "output_bias": np.zeros(1, features.dtype),
        }
        # Pad the standard deviation so a feature that is nearly constant in the sample cannot dominate when it varies.
        return GatedAttention(sample.mean(axis=0), sample.std(axis=0) + 0.05, weights)

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread

    def _forward(self, scaled: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        weights = self.weights
        offsets = counts_to_bounds(bag_sizes)[:-1]
        encoded = np.tanh(scaled @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["relevance"]
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        score = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(np.float64)
        )
        return _ForwardPass(encoded, content, gate, attention, pooled, score)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
