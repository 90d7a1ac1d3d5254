"""Gradient-boosted trees for small tables of whole-number features.

Trains on distinct feature rows with their numbers of positive and negative
cases, so a large sample stays small; scores numpy arrays inside tasks.
"""

from __future__ import annotations

import numpy as np

ROUNDS, DEPTH, RATE = 40, 3, 0.3


class BoostedTrees:
    """Log-odds of the positive class as a sum of regression trees."""

    def __init__(self, rows: np.ndarray, positive: np.ndarray, negative: np.ndarray):
        self.trees: list[list[tuple[int, int, float]]] = []
        weight = positive + negative
        self.base = float(np.log((positive.sum() + 1) / (negative.sum() + 1)))
        odds = np.full(len(rows), self.base)
        for _ in range(ROUNDS if len(rows) else 0):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._grow(rows, positive - weight * chance, weight * chance * (1 - chance))
            self.trees.append(tree)
            odds += self._values(tree, rows)

    @staticmethod
    def _grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> list[tuple[int, int, float]]:
        """Nodes ``(feature, limit, value)``; the children of node i are 2i + 1 (at most the limit) and 2i + 2."""
        tree = [(-1, 0, 0.0)] * (2 ** (DEPTH + 1) - 1)
        at = np.zeros(len(rows), np.int64)
        for node in range(len(tree)):
            own = at == node
            g, h, x = slope[own], curve[own], rows[own]
            value = RATE * g.sum() / (h.sum() + 1)
            best = (1e-6, -1, 0)
            for feature in range(rows.shape[1] if node < 2 ** DEPTH - 1 and len(g) > 1 else 0):
                left_g = np.cumsum(np.bincount(x[:, feature], g))[:-1]
                left_h = np.cumsum(np.bincount(x[:, feature], h))[:-1]
                gain = left_g ** 2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), feature, int(gain.argmax()))
            tree[node] = (best[1], best[2], float(value))
            if best[1] >= 0:
                at[own] = 2 * node + 1 + (x[:, best[1]] > best[2])
        return tree

    @staticmethod
    def _values(tree: list[tuple[int, int, float]], rows: np.ndarray) -> np.ndarray:
        feature, limit, value = (np.array(x) for x in zip(*tree, strict=True))
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            split = feature[at] >= 0
            right = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] > limit[at]
            at = np.where(split, 2 * at + 1 + right, at)
        return value[at]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Estimated chance that each row is positive."""
        odds = np.full(len(rows), self.base)
        for tree in self.trees:
            odds += self._values(tree, rows)
        return 1 / (1 + np.exp(-odds))
