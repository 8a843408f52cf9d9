"""Gradient-boosted decision trees for a yes-or-no label, as arrays that a task can apply to a batch."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 10.0
_MIN_FEATURES = 8
_ROWS_PER_BATCH = 256
_ROWS_PER_THREAD = 20_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, a row each. Node n leads to 2n, or to 2n + 1 if its feature is above its threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.25,
        rows_per_tree: int = 12_000,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Add trees by Newton steps on the log loss, with splits chosen from histograms.

        Each tree sees half of the features, and a sample that prefers the rows which are still judged badly,
        weighted to be unbiased.
        """
        rng = np.random.default_rng(seed)
        logits = np.zeros(len(rows), np.float32)
        grown = []
        parts = np.split(rows, range(_ROWS_PER_THREAD, len(rows), _ROWS_PER_THREAD))
        with ThreadPoolExecutor() as threads:
            edges, columns = map(np.array, zip(*threads.map(_bin_feature, rows.T)))
            binned = np.ascontiguousarray(columns.T)
            for _ in range(trees):
                probabilities = (1 + np.tanh(logits / 2)) / 2
                slopes, curvatures = probabilities - labels, probabilities * (
                    1 - probabilities
                )
                need = np.abs(slopes) + 0.3 * np.abs(slopes).mean() + 1e-12
                chances = np.minimum(1, rows_per_tree * need / need.sum())
                drawn = np.flatnonzero(rng.random(len(rows), np.float32) < chances)
                weighted = [
                    values[drawn] / chances[drawn] for values in (slopes, curvatures)
                ]
                offered = rng.permutation(rows.shape[1])[
                    : max(rows.shape[1] // 2, _MIN_FEATURES)
                ]
                chosen, bins, leaves = _grow_tree(
                    binned[drawn].take(offered, axis=1), *weighted, depth
                )
                grown.append(
                    (
                        offered[chosen],
                        edges[offered[chosen], bins],
                        learning_rate * leaves,
                    )
                )
                newest = cls(*(part[None] for part in grown[-1]))
                logits += np.concatenate(
                    list(threads.map(newest._sum_of_leaves, parts))
                )
        return cls(*map(np.array, zip(*grown)))

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of yes for each row of features."""
        parts = np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
        return np.concatenate([self._sum_of_leaves(part) for part in parts])

    def _sum_of_leaves(self, rows: np.ndarray) -> np.ndarray:
        trees, width = self.leaves.shape
        row_starts = np.arange(len(rows))[:, None] * rows.shape[1]
        tree_starts = np.arange(trees) * width
        nodes = np.ones((len(rows), trees), np.intp)
        for _ in range(width.bit_length() - 1):
            at = nodes + tree_starts
            nodes += nodes + (
                rows.take(row_starts + self.features.take(at))
                > self.thresholds.take(at)
            )
        return self.leaves.take(nodes + (tree_starts - width)).sum(axis=1)


def _bin_feature(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper bounds of `_BINS` bins, which are the values if they are few and else quantiles; and each row's bin."""
    column = np.ascontiguousarray(column)
    ordered = np.sort(column)
    values = ordered[np.append(True, ordered[1:] != ordered[:-1])]
    if len(values) >= _NUM_BINS:
        values = np.unique(
            ordered[np.arange(_NUM_BINS - 1) * len(ordered) // (_NUM_BINS - 1)]
        )
    edges = np.pad(values, (0, _NUM_BINS - len(values)), constant_values=np.inf)
    return edges, np.searchsorted(edges, column).astype(np.uint8)


def _grow_tree(
    binned: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree, level by level: each node's feature and last bin on the left, and each leaf's value."""
    count, width = binned.shape
    features, bins = np.zeros((2, 1 << depth), np.intp)
    cells, nodes = binned + np.arange(width) * _NUM_BINS, np.zeros(count, np.intp)
    repeated = [
        np.repeat(values.astype(np.float64), width) for values in (slopes, curvatures)
    ]

    def worth(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return slope**2 / (curvature + _LEAF_L2_PENALTY)

    for level in (1 << step for step in range(depth)):
        keys = (cells + nodes[:, None] * (width * _NUM_BINS)).ravel()
        slope, curvature = (
            np.bincount(keys, values, level * width * _NUM_BINS)
            .reshape(level, width, _NUM_BINS)
            .cumsum(axis=2)
            for values in repeated
        )
        gains = worth(slope, curvature) + worth(
            slope[..., -1:] - slope, curvature[..., -1:] - curvature
        )
        feature, last_bin = np.divmod(
            gains.reshape(level, -1).argmax(axis=1), _NUM_BINS
        )
        features[level : 2 * level], bins[level : 2 * level] = feature, last_bin
        nodes = 2 * nodes + (binned[np.arange(count), feature[nodes]] > last_bin[nodes])
    totals = [np.bincount(nodes, values, 1 << depth) for values in (slopes, curvatures)]
    return features, bins, -totals[0] / (totals[1] + _LEAF_L2_PENALTY)
