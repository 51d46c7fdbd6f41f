"""Gradient-boosted regression trees with monotonic constraints, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4


@dataclass(frozen=True)
class BoostedTrees:
    """All trees are full and ``DEPTH`` deep: node i has the children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node,
    ``value`` a column per leaf. A row goes right if its feature is above the threshold.
    """
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
        tree, row = np.arange(len(self.feature))[None, :], np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return _sigmoid(self.start + self.value[tree, node - self.feature.shape[1]].sum(axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], rounds: int = 80, rate: float = 0.15,
              bins: int = 64, ridge: float = 1.0, least_rows: int = 10) -> BoostedTrees:
    """Fit the probability of ``y`` = 1.

    ``directions`` has 1 for a feature that may only raise the result, -1 for one
    that may only lower it, else 0. With no rows, or one label only, every
    probability is the (smoothed) share of 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(np.zeros((1, inner), int), np.zeros((1, inner)), np.zeros((1, inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total, trees = np.full(len(y), start), []
    for _ in range(rounds):
        p = _sigmoid(total)
        tree = _fit_tree(binned, edges, y - p, p * (1 - p), directions, ridge, least_rows)
        trees.append((tree[0], tree[1], tree[2] * rate))
        total += rate * tree[2][tree[3]]
    return BoostedTrees(*(np.stack(part) for part in zip(*trees)), start)


def _fit_tree(binned, edges, slope, curve, directions, ridge, least_rows):
    inner = 2 ** DEPTH - 1
    feature, threshold, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)
    leaf_of = np.zeros(len(slope), int)
    # each node's rows and the range that its values must keep to
    nodes = [(np.arange(len(slope)), -np.inf, np.inf)]
    for node in range(2 * inner + 1):
        rows, low, high = nodes[node]
        if node >= inner:
            g, h = slope[rows].sum(), curve[rows].sum()
            value[node - inner] = np.clip(g / (h + ridge), low, high)
            leaf_of[rows] = node - inner
            continue
        split = _best_split(binned[rows], edges, slope[rows], curve[rows], directions, ridge, least_rows, low, high)
        if split is None:  # everything goes left
            nodes += [(rows, low, high), (rows[:0], low, high)]
            continue
        column, at, left, right = split
        feature[node], threshold[node] = column, edges[column][at]
        goes_right, middle = binned[rows, column] > at, (left + right) / 2
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
            directions[column], ((low, high), (low, high)))
        nodes += [(rows[~goes_right], *bounds[0]), (rows[goes_right], *bounds[1])]
    return feature, threshold, value, leaf_of


def _best_split(binned, edges, slope, curve, directions, ridge, least_rows, low, high):
    best, chosen = 1e-6, None
    g, h, n = slope.sum(), curve.sum(), len(slope)
    for column, direction in enumerate(directions):
        size = len(edges[column])
        if n < 2 * least_rows or not size:
            continue
        left_g, left_h, left_n = (np.bincount(binned[:, column], weights=w, minlength=size + 1).cumsum()[:-1]
                                  for w in (slope, curve, None))
        left = np.clip(left_g / (left_h + ridge), low, high)
        right = np.clip((g - left_g) / (h - left_h + ridge), low, high)
        gain = left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g ** 2 / (h + ridge)
        allowed = (left_n >= least_rows) & (n - left_n >= least_rows) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        at = int(np.argmax(gain))
        if gain[at] > best:
            best, chosen = gain[at], (column, at, left[at], right[at])
    return chosen
