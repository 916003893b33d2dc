"""A small byte-level convolutional network that classifies a string in its surrounding context.

The layers are an embedding, one convolution with ReLU, max pooling over each of three regions (left
context, string, right context), one hidden layer and a logit. Examples are concatenated into one
array, so strings of any length are processed without truncation or padding to a common length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gatepulse.llm.arrays import counts_to_offsets, run_start_mask

# (left context, string, right context)
Example = tuple[str, str, str]

EMBEDDING = 12
KERNEL = 5
FILTERS = 32
HIDDEN = 32
REGIONS = 3
# Bytes that never occur in UTF-8: one separates regions, and the other pads each example.
_MARK, _PADDING = b"\xfe", b"\xff" * (KERNEL // 2)
_POSITIONS_PER_BLOCK = 32_768
_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.01


class _EncodedBatch(NamedTuple):
    """The convolution window and the region index of every byte position."""

    windows: np.ndarray
    regions: np.ndarray


class Network(NamedTuple):
    """The network's weights and biases, in layer order."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return each example's logit, convolving in blocks to bound memory on long inputs."""
        batch = _encode(examples)
        pooled = np.zeros((len(examples) * REGIONS, FILTERS), self.kernel.dtype)
        for offset in range(0, len(batch.regions), _POSITIONS_PER_BLOCK):
            windows, regions = (
                array[offset : offset + _POSITIONS_PER_BLOCK] for array in batch
            )
            starts = np.flatnonzero(run_start_mask(regions))
            maxima = np.maximum.reduceat(self._convolve(windows)[1], starts, axis=1).T
            pooled[regions[starts]] = np.maximum(pooled[regions[starts]], maxima)
        return self._head(pooled.reshape(-1, REGIONS * FILTERS))[1]

    def gradients(self, examples: Sequence[Example], labels: np.ndarray) -> Network:
        """Return the gradients of the mean cross-entropy loss, shaped like the weights."""
        windows, regions = _encode(examples)
        inputs, conv_out = self._convolve(windows)
        starts = np.flatnonzero(run_start_mask(regions))
        maxima = np.maximum.reduceat(conv_out, starts, axis=1)
        max_positions = np.where(
            conv_out == maxima[:, regions], np.arange(len(regions)), 0
        )
        argmax_indices = np.maximum.reduceat(max_positions, starts, axis=1)
        pooled = np.maximum(maxima.T, 0).reshape(-1, REGIONS * FILTERS)
        hidden, logits = self._head(pooled)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden.T * (pooled > 0)).reshape(-1, FILTERS)
        d_conv_out = np.zeros_like(conv_out)
        np.put_along_axis(d_conv_out, argmax_indices, d_pooled.T, axis=1)
        d_inputs = d_conv_out.T @ self.kernel
        indices = (
            windows.astype(np.int64)[:, :, None] * EMBEDDING + np.arange(EMBEDDING)
        ).ravel()
        d_embedding = np.bincount(indices, d_inputs.ravel(), self.embedding.size)
        return Network(
            d_embedding.reshape(self.embedding.shape),
            d_conv_out @ inputs,
            d_pooled.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(windows, axis=0).reshape(-1, KERNEL * EMBEDDING)
        return inputs, self.kernel @ inputs.T + self.kernel_bias[:, None]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def init_network(random: np.random.Generator) -> Network:
    def he_normal(fan_in: int, *shape: int) -> np.ndarray:
        return random.normal(0, (2 / fan_in) ** 0.5, shape).astype(np.float32)

    return Network(
        he_normal(EMBEDDING, 256, EMBEDDING),
        he_normal(KERNEL * EMBEDDING, FILTERS, KERNEL * EMBEDDING),
        np.zeros(FILTERS, np.float32),
        he_normal(REGIONS * FILTERS, REGIONS * FILTERS, HIDDEN),
        np.zeros(HIDDEN, np.float32),
        he_normal(HIDDEN, HIDDEN),
        np.zeros(1, np.float32),
    )


def train(
    examples: Sequence[Example], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network with AdamW on random mini-batches, with linear learning rate decay to 0."""
    random = np.random.default_rng(seed)
    network = init_network(random)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = random.integers(len(examples), size=_BATCH)
        gradients = network.gradients(
            [examples[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _encode(examples: Sequence[Example]) -> _EncodedBatch:
    segments = [
        segment
        for left_context, value, right_context in examples
        for segment in (
            _PADDING + left_context.encode(),
            _MARK + value.encode(),
            _MARK + right_context.encode() + _PADDING,
        )
    ]
    sizes = [len(segment) for segment in segments]
    data = b"".join([_PADDING, *segments, _PADDING])
    windows = np.ndarray(
        (counts_to_offsets(sizes)[-1], KERNEL), np.uint8, data, strides=(1, 1)
    )
    return _EncodedBatch(
        windows, np.repeat(np.arange(len(segments), dtype=np.int32), sizes)
    )
