"""Gradient-boosted trees for two classes, small enough to ship to every task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Depth-limited trees on binned features, fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, least: int = 10) -> None:
        self.count, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
        score = np.zeros(len(y))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p) + 1e-6
            size = 2 ** (self.depth + 1) - 1
            feature, cut, value = np.full(size, -1), np.zeros(size), np.zeros(size)
            at = np.zeros(len(y), int)
            for node in range(size):
                rows = np.flatnonzero(at == node)
                if not len(rows):
                    continue
                g, h = slope[rows], curve[rows]
                value[node] = self.rate * g.sum() / (h.sum() + 1)
                if node >= size // 2 or len(rows) < 2 * self.least:
                    continue
                best = (1e-3, -1, 0)
                for f in range(x.shape[1]):
                    b = binned[rows, f]
                    n, gs, hs = (np.cumsum(np.bincount(b, w, self.bins + 1))[:-1] for w in (None, g, h))
                    fits = (n >= self.least) & (len(rows) - n >= self.least)
                    gain = np.where(fits, gs**2 / (hs + 1) + (g.sum() - gs)**2 / (h.sum() - hs + 1), 0) - g.sum()**2 / (h.sum() + 1)
                    k = int(gain.argmax())
                    if gain[k] > best[0]:
                        best = (gain[k], f, k)
                if best[1] >= 0:
                    feature[node], cut[node] = best[1], cuts[best[1]][best[2]]
                    at[rows] = 2 * node + 1 + (binned[rows, best[1]] > best[2])
            self.trees.append((feature, cut, value))
            score += self._leaf(x, feature, cut, value)
        return self

    def _leaf(self, x: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            f = feature[at]
            at = np.where(f >= 0, 2 * at + 1 + (x[rows, f] > cut[at]), at)
        return value[at]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1."""
        return sum((self._leaf(x, *tree) for tree in self.trees), np.zeros(len(x)))
