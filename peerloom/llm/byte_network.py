"""A small byte-level convolutional network for binary document classification.

Each document is split into overlapping chunks. Learned filters are convolved over each chunk's bytes and
max-pooled. A logistic output layer then combines each filter's mean across chunks, which captures
document-wide patterns, with its maximum, which captures patterns in any single chunk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from peerloom.llm.batches import lengths_to_offsets, concat_ranges, utf8_bytes

CHUNK_BYTES = 128
_STRIDE = 112
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_WIDTH, _FILTERS = 4, 32
_POSITIONS = CHUNK_BYTES - _WIDTH + 1
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
_INITIAL_SPREAD = 0.1
_LEARNING_RATE = 0.1
_RIDGE = 1.0
_MOMENTUM, _SQUARES_KEPT = 0.5, 0.9
_NEWTON_STEPS = 12
# Multiples of this value sum exactly, so gradients do not depend on how the examples are partitioned.
_GRADIENT_UNIT = 2.0**-32


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks of `CHUNK_BYTES` bytes and return the chunks and the count per text (at least one).

    The last chunk is aligned with the end of its text. Only texts shorter than one chunk are padded.
    """
    content, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // _STRIDE) + 1
    chunk_starts = np.minimum(
        _STRIDE * concat_ranges(np.zeros_like(counts), counts),
        np.repeat(last_start, counts),
    )
    windows = sliding_window_view(np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[np.repeat(offsets[:-1], counts) + chunk_starts]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    return chunks, counts


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. `filters` holds the weights by (tap, byte, filter), and `output` the weights of `features`."""

    filters: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        extract_features: Callable[["ByteNetwork"], tuple[np.ndarray, np.ndarray]],
        compute_gradient: Callable[["ByteNetwork"], np.ndarray],
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Minimise the log loss on training examples accessed through callbacks.

        Given a network, `extract_features` returns the examples' `features` and labels, and `compute_gradient`
        returns their summed `filter_gradient`. Each call is a full pass over the data, so the output layer is
        refitted after every Adam step on the filters to keep the number of steps low. If either class is
        missing, the model predicts the smoothed positive rate for every text.
        """
        filters = (
            np.random.default_rng(seed)
            .normal(0, _INITIAL_SPREAD, (_WIDTH, 256, _FILTERS))
            .astype(np.float32)
        )
        zero_weights = np.zeros(2 * _FILTERS + 1)
        first_moment = 0
        second_moment = 0
        features, labels = extract_features(cls(filters, zero_weights))
        if (num_positive := labels.sum()) in (0, len(labels)):
            return cls(
                filters,
                np.append(
                    zero_weights[:-1],
                    np.log((num_positive + 1) / (len(labels) - num_positive + 1)),
                ),
            )
        network = cls(filters, _fit_logistic(features, labels))
        for step in range(1, steps + 1):
            gradients = compute_gradient(network)
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradients
            second_moment = (
                _SQUARES_KEPT * second_moment + (1 - _SQUARES_KEPT) * gradients**2
            )
            direction = (
                first_moment
                / (1 - _MOMENTUM**step)
                / (np.sqrt(second_moment / (1 - _SQUARES_KEPT**step)) + 1e-8)
            )
            filters = (filters - _LEARNING_RATE * direction).astype(np.float32)
            network = cls(
                filters, _fit_logistic(*extract_features(cls(filters, zero_weights)))
            )
        return network

    def predict(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's positive-class probability, given the output of `chunk_texts`."""
        return _predict_proba(self.features(chunks, counts), self.output)

    def features(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's features: the per-filter means and maxima across its chunks, and a bias term of 1."""
        pooled = np.empty((len(chunks), _FILTERS))
        for batch_slice, activations in self._responses(chunks):
            pooled[batch_slice] = activations.max(axis=0)
        return _aggregate_chunk_features(pooled, counts)

    def filter_gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed log loss with respect to `filters`.

        Max pooling routes each filter's gradient to one window per chunk.
        """
        pooled = np.empty((len(chunks), _FILTERS))
        max_positions = np.empty((len(chunks), _FILTERS), np.intp)
        for batch_slice, activations in self._responses(chunks):
            pooled[batch_slice] = max_activations = activations.max(axis=0)
            max_positions[batch_slice] = (activations == max_activations).argmax(axis=0)
        features = _aggregate_chunk_features(pooled, counts)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_max = pooled == features[text_idx, _FILTERS:-1]
        max_pool_weights = (
            is_max / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[text_idx]
        )
        logit_gradients = (
            self.output[:_FILTERS] / counts[text_idx, None]
            + self.output[_FILTERS:-1] * max_pool_weights
        )
        errors = _predict_proba(features, self.output) - labels
        gradients = (
            np.rint(errors[text_idx, None] * logit_gradients / _GRADIENT_UNIT).ravel()
            * _GRADIENT_UNIT
        )

        def compute_tap_gradient(tap: int) -> np.ndarray:
            flat_idx = np.take_along_axis(chunks, max_positions + tap, axis=1).astype(
                np.intp
            ) * _FILTERS + np.arange(_FILTERS)
            return np.bincount(flat_idx.ravel(), gradients, 256 * _FILTERS)

        return np.reshape(
            [compute_tap_gradient(tap) for tap in range(_WIDTH)], self.filters.shape
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and the activations, shaped (position, chunk, filter), for each batch of chunks."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            by_position = np.ascontiguousarray(chunks[batch_slice].T, np.intp)
            activations = self.filters[0].take(by_position[:_POSITIONS], axis=0)
            for tap in range(1, _WIDTH):
                activations += self.filters[tap].take(
                    by_position[tap : tap + _POSITIONS], axis=0
                )
            yield batch_slice, activations


def _aggregate_chunk_features(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(counts)[:-1]
    means = np.add.reduceat(pooled, starts) / counts[:, None]
    return np.column_stack(
        [means, np.maximum.reduceat(pooled, starts), np.ones(len(counts))]
    )


def _predict_proba(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, this sum does not depend on a text's position in its batch.
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method with step halving. The L2 penalty excludes the bias."""
    l2_penalty = np.append(np.full(features.shape[1] - 1, _RIDGE), 1e-9)
    weights = np.zeros(features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalty @ candidate**2 / 2

    for _ in range(_NEWTON_STEPS):
        probs = _predict_proba(features, weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(
            hessian, (probs - labels) @ features + l2_penalty * weights
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss + 1e-9:
            step /= 2
        weights = weights - step
    return weights
