"""Gradient-boosted decision trees for two classes, small enough to train on
a bounded sample and to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. Node ``i`` asks whether ``feature[i]`` exceeds
    ``limit[i]`` and goes on to ``2i + 2`` if so, else to ``2i + 1``."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees one after another to the gradient of the logistic loss.

    Splits are sought among at most ``BINS`` quantiles of each feature.
    """
    count, width = rows.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T, strict=True)], axis=1)
    mean = labels.mean()
    start = float(np.log(mean / (1 - mean)))
    total = np.full(count, start)
    inner, parts = 2**depth - 1, ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        features, limits, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(count, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            gains = np.zeros((width, size, BINS))
            for feature in range(width):
                place = (node - first) * BINS + binned[:, feature]
                g = np.bincount(place, gradient, size * BINS).reshape(size, BINS).cumsum(axis=1)
                h = np.bincount(place, weight, size * BINS).reshape(size, BINS).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gains[feature] = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
            for at in range(size):
                feature, cut = np.unravel_index(gains[:, at].argmax(), (width, BINS))
                if gains[feature, at, cut] > 1e-6 and cut < len(edges[feature]):
                    features[first + at], limits[first + at] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(count), features[node]] > limits[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += leaves[leaf]
        for part, value in zip(parts, (features, limits, leaves), strict=True):
            part.append(value)
    return BoostedTrees(start, *map(np.array, parts))
