"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Every filter is convolved over a chunk and max-pooled. The chunk
features are averaged, weighted by length, and a logistic output unit converts them to a single probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spillgate.llm import batches

CHUNK_BYTES = 256
OVERLAP_BYTES = 32
FILTER_WIDTH = 5
FILTERS = 24

# The filters are too narrow to detect repeated words, so each byte has a second channel that flags
# whether the n-gram ending at that byte also occurs within the lookback window.
REPEAT_BYTES = 4
REPEAT_LOOKBACK = OVERLAP_BYTES - FILTER_WIDTH - REPEAT_BYTES
PADDING = 512

CHUNKS_PER_BATCH = 32
BATCH_TEXTS = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.1


class Chunks(NamedTuple):
    """Model input, one row per chunk: its `symbols`, source text index (`owners`) and length weight (`shares`)."""

    symbols: np.ndarray
    owners: np.ndarray
    shares: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts into overlapping chunks that cover every byte. Empty or null text yields one padding chunk."""
    data, offsets = batches.raw_bytes(texts.cast(pa.large_binary()).fill_null(b""))
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    text_indices, chunk_indices = batches.expand_runs(
        np.maximum(1, -((OVERLAP_BYTES - sizes) // stride))
    )
    remaining_bytes = sizes[text_indices] - chunk_indices * stride
    # Shift the last chunk back so that it is full, and weight it only by the new bytes it covers.
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * stride, np.maximum(sizes[text_indices] - CHUNK_BYTES, 0)
    )
    raw_chunks = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )[starts]

    symbols = raw_chunks + (_find_repeats(raw_chunks).astype(np.uint16) << 8)
    symbols[np.arange(CHUNK_BYTES) >= sizes[text_indices, None]] = PADDING
    new_bytes = np.maximum(
        1,
        np.minimum(remaining_bytes, CHUNK_BYTES) - OVERLAP_BYTES * (chunk_indices > 0),
    )
    return Chunks(symbols, text_indices, new_bytes / np.maximum(1, sizes[text_indices]))


@dataclass
class ByteNetwork:
    """Byte-level CNN classifier. `filters` is indexed by kernel position, input symbol and filter."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> ByteNetwork:
        filters = np.zeros((FILTER_WIDTH, PADDING + 1, 1), np.float32)
        return cls(filters, np.zeros(1), np.log([probability / (1 - probability)]))

    @classmethod
    def fit(
        cls, examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
    ) -> ByteNetwork:
        """Train with Adam on class-balanced mini-batches sampled from the examples' chunks."""
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.02, (FILTER_WIDTH, PADDING + 1, FILTERS)).astype(
            np.float32
        )
        network = cls(filters, np.resize([0.3, -0.3], FILTERS), np.zeros(1))
        parameters = [network.filters, network.weights, network.bias]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, BATCH_TEXTS // 2) for indices in indices_by_label]
            )
            # Randomly crop each text, often to one chunk, so the network also learns to classify short texts.
            suffixes = (
                examples[index][rng.integers(len(examples[index])) :] for index in batch
            )
            crops = [suffix[: rng.integers(1, 5)] for suffix in suffixes]
            counts = np.array([len(crop) for crop in crops])
            text_indices, _ = batches.expand_runs(counts)
            grads = network.gradients(
                Chunks(np.concatenate(crops), text_indices, 1 / counts[text_indices]),
                labels[batch],
            )
            learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for param, grad, first_moment, second_moment in zip(
                parameters, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4)
                )
                param -= learning_rate * (update + WEIGHT_DECAY * param)
        return network

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        pooled = np.concatenate(
            [
                self._responses(chunks.symbols[start : start + CHUNKS_PER_BATCH]).max(
                    axis=0
                )
                for start in range(0, len(chunks.symbols), CHUNKS_PER_BATCH)
            ]
        )
        return self._combine(np.maximum(pooled, 0), chunks)

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `filters`, `weights` and `bias`."""
        responses = self._responses(chunks.symbols)
        max_positions = responses.argmax(axis=0)
        features = np.maximum(responses.max(axis=0), 0)
        errors = (self._combine(features, chunks) - labels) / len(labels)
        chunk_errors = (errors[chunks.owners] * chunks.shares)[:, None]

        filter_grads = np.zeros_like(self.filters)
        response_grads = chunk_errors * self.weights * (features > 0)
        for offset, offset_grads in enumerate(filter_grads):
            input_symbols = np.take_along_axis(
                chunks.symbols, max_positions + offset, axis=1
            )
            np.add.at(
                offset_grads,
                (input_symbols, np.arange(len(self.weights))),
                response_grads,
            )
        return [
            filter_grads,
            (chunk_errors * features).sum(axis=0),
            errors.sum(keepdims=True),
        ]

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return responses by position, chunk and filter. Convolving one-hot inputs reduces to a sum of lookups."""
        by_position = np.ascontiguousarray(symbols.T, np.intp)
        num_positions = len(by_position) - FILTER_WIDTH + 1
        responses = self.filters[0].take(by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            responses += self.filters[offset].take(
                by_position[offset : offset + num_positions], axis=0
            )
        return responses

    def _combine(self, features: np.ndarray, chunks: Chunks) -> np.ndarray:
        logits = (
            np.bincount(
                chunks.owners, (features * self.weights).sum(axis=1) * chunks.shares
            )
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_repeats(raw_chunks: np.ndarray) -> np.ndarray:
    ngrams = np.zeros(raw_chunks.shape, np.uint32)
    for lag in range(REPEAT_BYTES):
        ngrams[:, lag:] |= raw_chunks[:, : CHUNK_BYTES - lag].astype(np.uint32) << (
            8 * lag
        )
    is_repeat = np.zeros(raw_chunks.shape, bool)
    for distance in range(1, REPEAT_LOOKBACK + 1):
        is_repeat[:, distance:] |= ngrams[:, distance:] == ngrams[:, :-distance]
    return is_repeat
