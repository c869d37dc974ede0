"""Gradient-boosted decision trees in numpy, with monotonic constraints on chosen features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth as flat arrays: a row for each tree.

    Node ``i`` goes to ``2i + 1``, or to ``2i + 2`` where the feature exceeds the threshold; nodes
    that were not split have an infinite threshold. ``leaf`` holds the values of the last level.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        tree, row = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        while inner and node.size and node[0, 0] < inner:
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.bias + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def best_split(bins, gradient, weight, directions, bounds, n_bins, smoothing, least):
    """(gain, feature, bin, left value, right value) of the best allowed split of one node."""
    best = (1e-6, -1, 0, 0.0, 0.0)
    all_g, all_w = gradient.sum(), weight.sum()
    for f, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, f], gradient, n_bins))[:-1]
        w = np.cumsum(np.bincount(bins[:, f], weight, n_bins))[:-1]
        left = np.clip(g / (w + smoothing), *bounds)
        right = np.clip((all_g - g) / (all_w - w + smoothing), *bounds)
        gain = g * g / (w + smoothing) + (all_g - g) ** 2 / (all_w - w + smoothing)
        gain -= all_g * all_g / (all_w + smoothing)
        allowed = (w >= least) & (all_w - w >= least) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], f, at, left[at], right[at])
    return best


def grow_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, n_trees: int = 40,
               depth: int = 3, rate: float = 0.3, n_bins: int = 64, smoothing: float = 1.0,
               least: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by logistic loss.

    ``directions`` holds -1 or 1 for a feature that may only lower or raise the score, else 0. A
    split on such a feature must order its sides that way, and their midpoint bounds everything
    below it. Without labels of both kinds no tree is grown.
    """
    inner, shape = 2 ** depth - 1, (n_trees, 2 ** depth - 1)
    if len(np.unique(y)) < 2:
        share = float(y.mean()) if len(y) else 1.0
        empty = np.zeros((0, inner))
        return Trees(20.0 if share else -20.0, empty.astype(int), empty, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    trees = Trees(bias, np.zeros(shape, int), np.full(shape, np.inf), np.zeros((n_trees, inner + 1)))
    total = np.full(len(y), bias)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        value, bounds = {0: 0.0}, {0: (-4.0, 4.0)}
        for i in range(inner):
            at = node == i
            low, high = bounds[i]
            _, f, b, left, right = best_split(bins[at], gradient[at], weight[at], directions,
                                              bounds[i], n_bins, smoothing, least)
            if f < 0:
                left = right = value[i]
            else:
                trees.feature[t, i], trees.threshold[t, i] = f, cuts[f][min(b, len(cuts[f]) - 1)]
            node[at] = 2 * i + 1 + (x[at, f] > trees.threshold[t, i] if f >= 0 else 0)
            value |= {2 * i + 1: left, 2 * i + 2: right}
            middle, way = (left + right) / 2, directions[f] if f >= 0 else 0
            bounds[2 * i + 1] = (middle, high) if way < 0 else (low, middle if way > 0 else high)
            bounds[2 * i + 2] = (low, middle) if way < 0 else (middle if way > 0 else low, high)
        trees.leaf[t] = [rate * value[i] for i in range(inner, 2 * inner + 1)]
        total += trees.leaf[t, node - inner]
    return trees
