"""Small gradient-boosted trees with monotonic constraints, flattened into node arrays.

Training takes a bounded sample in memory; scoring is a walk through numpy arrays for all rows at
once, so a fitted model is a few kilobytes that tasks can share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """All trees' nodes one after the other; a leaf's children are the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                above = rows[at_row, self.feature[node]] > self.threshold[node]
                node = np.where(above, self.right[node], self.left[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, least: float = 5.0, smooth: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels by logistic loss.

    ``directions`` has 1 for a feature whose growth must never lower the score, -1 for one whose
    growth must never raise it, and 0 for the others. A leaf keeps at least ``least`` rows. With no
    rows or one label the model gives every row that label's share.
    """
    share = float(np.clip(labels.mean() if len(labels) else 1.0, 1e-6, 1 - 1e-6))
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1) if len(rows) else rows
    nodes: list[list[float]] = []
    roots, total = [], np.full(len(rows), start)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[members], hessian[members]
        value = float(np.clip(g.sum() / (h.sum() + smooth), low, high))
        own = len(nodes)
        nodes.append([0, np.inf, own, own, rate * value])
        best = _best_split(binned[members], g, h, directions, least, smooth, low, high) if level < depth else None
        if best is None:
            total[members] += rate * value
            return own
        column, cut, below, above = best
        bounds = ((low, high), (low, high))
        if directions[column]:
            # Everything left of the split stays on its side of the middle, in later splits as well.
            middle = (below + above) / 2
            bounds = ((low, middle), (middle, high)) if directions[column] > 0 else ((middle, high), (low, middle))
        goes_left = binned[members, column] <= cut
        left = grow(members[goes_left], level + 1, *bounds[0])
        right = grow(members[~goes_left], level + 1, *bounds[1])
        nodes[own] = [column, edges[column][cut], left, right, 0.0]
        return own

    for _ in range(trees if len(np.unique(labels)) == 2 else 0):
        chance = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    return BoostedTrees(np.array(roots, int), feature.astype(int), threshold, left.astype(int), right.astype(int),
                        value, start, depth)


def _best_split(binned, gradient, hessian, directions, least, smooth, low, high):
    """The split of largest gain whose leaf values respect the directions: column, bin and both values."""
    best, gain = None, 1e-6
    whole = gradient.sum() ** 2 / (hessian.sum() + smooth)
    for column, direction in enumerate(directions):
        sums = [np.cumsum(np.bincount(binned[:, column], w, BINS))[:-1] for w in (None, gradient, hessian)]
        counts, g, h = sums
        g_rest, h_rest = gradient.sum() - g, hessian.sum() - h
        below, above = np.clip(g / (h + smooth), low, high), np.clip(g_rest / (h_rest + smooth), low, high)
        gains = g**2 / (h + smooth) + g_rest**2 / (h_rest + smooth) - whole
        gains[(counts < least) | (len(binned) - counts < least) | (direction * (above - below) < 0)] = -np.inf
        cut = int(gains.argmax())
        if gains[cut] > gain:
            best, gain = (column, cut, below[cut], above[cut]), gains[cut]
    return best
