"""Gradient-boosted trees for a yes/no label, in numpy, with monotonic features.

Trees grow on binned features by the usual gain of first and second
derivatives. A split on a constrained feature is taken only if the values of
its sides stand in the asked order, and their middle bounds everything below,
so the whole score moves one way in that feature. A fitted model is a handful
of flat arrays, and scoring walks all rows down all levels at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Nodes of all trees back to back: a leaf points at itself, so every walk has the same number of steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def _grow(bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, signs: np.ndarray, n_bins: int, depth: int, ridge: float, least: float) -> list[list]:
    """One tree as rows of (feature, last bin on the left, left, right, value)."""
    nodes: list[list] = []

    def add(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[rows].sum(), hess[rows].sum()
        me = len(nodes)
        nodes.append([0, n_bins, me, me, float(np.clip(-g / (h + ridge), low, high))])
        if level == depth or h < 2 * least:
            return me
        best, found = 1e-9, None
        for f in range(bins.shape[1]):
            gl = np.cumsum(np.bincount(bins[rows, f], grad[rows], n_bins))[:-1]
            hl = np.cumsum(np.bincount(bins[rows, f], hess[rows], n_bins))[:-1]
            vl, vr = np.clip(-gl / (hl + ridge), low, high), np.clip(-(g - gl) / (h - hl + ridge), low, high)
            gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
            gain[(hl < least) | (h - hl < least) | (signs[f] * (vr - vl) < 0)] = 0
            if gain.max() > best:
                b = int(gain.argmax())
                best, found = gain[b], (f, b, vl[b], vr[b])
        if found is None:
            return me
        f, b, vl, vr = found
        middle, goes_left = (vl + vr) / 2, bins[rows, f] <= b
        lows, highs = (low, low), (high, high)
        if signs[f] > 0:
            lows, highs = (low, middle), (middle, high)
        elif signs[f] < 0:
            lows, highs = (middle, low), (high, middle)
        nodes[me][:2] = f, b
        nodes[me][2] = add(rows[goes_left], level + 1, lows[0], highs[0])
        nodes[me][3] = add(rows[~goes_left], level + 1, lows[1], highs[1])
        return me

    add(np.arange(len(bins)), 0, -np.inf, np.inf)
    return nodes


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> BoostedTrees:
    """Fit to labels 0 and 1. ``signs`` has +1, -1 or 0 per feature: the direction in which the score may move.

    No rows, or labels of one kind only, give a constant score.
    """
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    margin, flat, roots = np.full(len(x), base), [], []
    for _ in range(trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-margin))
        nodes = _grow(bins, p - y, p * (1 - p), signs, n_bins, depth, ridge, least)
        start = len(flat)
        roots.append(start)
        flat += [[f, edges[f][b] if b < len(edges[f]) else np.inf, a + start, c + start, v * rate] for f, b, a, c, v in nodes]
        at = np.zeros(len(x), np.int64)
        t = np.array(nodes)
        for _ in range(depth):
            at = np.where(bins[np.arange(len(x)), t[at, 0].astype(int)] <= t[at, 1], t[at, 2], t[at, 3]).astype(np.int64)
        margin += t[at, 4] * rate
    table = np.array(flat, dtype=np.float64).reshape(-1, 5)
    ints = table[:, [0, 2, 3]].astype(np.int64)
    return BoostedTrees(ints[:, 0], table[:, 1], ints[:, 1], ints[:, 2], table[:, 4], np.array(roots, np.int64), depth, base)
