"""A small gradient-boosted tree classifier for features that are few and mostly whole numbers."""

from __future__ import annotations

import numpy as np

_DEPTH = 3
_DECAY = 1.0


class BoostedTrees:
    """Logistic boosting of complete trees; all nodes of a level share one split, so a row's leaf is a bit pattern."""

    def __init__(self, trees: int = 60, rate: float = 0.3, bins: int = 16):
        self.n_trees, self.rate, self.bins = trees, rate, bins
        self.base, self.trees = 0.0, []  # a tree: its splits (feature, limit) and the values of its leaves

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        limits = [(f, v) for f in range(x.shape[1]) for v in np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)))[:-1]]
        above = np.stack([x[:, f] > v for f, v in limits], 1) if limits else np.empty((len(x), 0), bool)
        total = np.full(len(x), self.base)
        for _ in range(self.n_trees if limits else 0):
            p = 1 / (1 + np.exp(-total))
            slope, curve, leaf, splits = y - p, p * (1 - p), np.zeros(len(x), np.int64), []
            for depth in range(_DEPTH):
                gain = np.zeros(len(limits))
                for own in range(1 << depth):
                    rows = leaf == own
                    g, h = slope[rows], curve[rows]
                    g1, h1 = g @ above[rows], h @ above[rows]
                    gain += g1 ** 2 / (h1 + _DECAY) + (g.sum() - g1) ** 2 / (h.sum() - h1 + _DECAY)
                best = int(gain.argmax())
                splits.append(limits[best])
                leaf = leaf * 2 + above[:, best]
            values = self.rate * np.bincount(leaf, slope, 1 << _DEPTH) / (np.bincount(leaf, curve, 1 << _DEPTH) + _DECAY)
            self.trees.append((splits, values))
            total += values[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for splits, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, limit in splits:
                leaf = leaf * 2 + (x[:, feature] > limit)
            total += values[leaf]
        return 1 / (1 + np.exp(-total))
