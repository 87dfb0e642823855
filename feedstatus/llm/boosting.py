"""Gradient-boosted decision trees for two classes, on features that are small whole numbers."""

import numpy as np

BINS = 16


class BoostedTrees:
    """Complete trees of one depth, fitted one after another to the gradient of the logistic loss."""

    def __init__(self, depth: int = 4, trees: int = 100, rate: float = 0.3):
        self.depth, self.trees, self.rate = depth, trees, rate
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        x, which, n = np.unique(x, axis=0, return_inverse=True, return_counts=True)  # equal rows count as one with a weight
        y, total = np.bincount(which.ravel(), y), np.zeros(len(x))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            tree = self.grow(x, y - n * p, n * p * (1 - p))
            self.splits.append(tree)
            total += self.apply(tree, x)
        return self

    def grow(self, x: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node = np.zeros(len(x), np.int64)
        feature, limit = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, BINS)
        for level in range(self.depth):
            width, best = 2**level, np.full(2**level, 1e-9)
            first = width - 1
            for f in range(x.shape[1]):
                cell = node * BINS + x[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                cut = gain[:, :-1].argmax(axis=1)
                gain = gain[np.arange(width), cut]
                better = gain > best
                best[better] = gain[better]
                feature[first:first + width][better], limit[first:first + width][better] = f, cut[better]
            node = node * 2 + (x[np.arange(len(x)), feature[first + node]] > limit[first + node])
        leaf = np.bincount(node, slope, 2**self.depth) / (np.bincount(node, weight, 2**self.depth) + 1)
        return feature, limit, self.rate * leaf

    def apply(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, limit, leaf = tree
        node = np.zeros(len(x), np.int64)
        for level in range(self.depth):
            at = 2**level - 1 + node
            node = node * 2 + (x[np.arange(len(x)), feature[at]] > limit[at])
        return leaf[node]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum((self.apply(t, x) for t in self.splits), np.zeros(len(x)))
