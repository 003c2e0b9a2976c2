"""Gradient-boosted decision trees with monotonic constraints, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """A forest of complete binary trees: node i has the children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` hold one row per tree and one column per inner
    node, ``value`` one column per leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...], rounds: int = 60, depth: int = 3, rate: float = 0.2,
        smooth: float = 1.0) -> Trees:
    """Boost ``rounds`` trees on log loss.

    ``monotone`` has one entry per feature: 1 if the probability may only rise
    with it, 0 if it is free. A split on a constrained feature must keep its left
    value at or below the right one, and the midpoint bounds everything below it.
    """
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1)
    rate_of = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(rate_of / (1 - rate_of)))
    score, inner = np.full(len(y), start), 2 ** depth - 1
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for i in range(inner):
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            rows = np.flatnonzero(node == i)
            best = _best_split(binned[rows], gradient[rows], weight[rows], monotone, low[i], high[i], smooth)
            if best is not None and best[1] < len(edges[best[0]]):
                j, cut, middle = best
                feature[i], threshold[i] = j, edges[j][cut]
                if monotone[j]:
                    high[2 * i + 1], low[2 * i + 2] = middle, middle
                node[rows] = 2 * i + 1 + (binned[rows, j] > cut)
            else:
                node[rows] = 2 * i + 1
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value = rate * np.clip(g / (h + smooth), low[inner:], high[inner:])
        score += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), start)


def _best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, monotone: tuple[int, ...], low: float,
                high: float, smooth: float) -> tuple[int, int, float] | None:
    """Feature, last bin on the left and midpoint of the split that lowers the loss most."""
    best, found = 1e-6, None
    if len(binned) < 2:
        return None
    total_g, total_h = gradient.sum(), weight.sum()
    for j in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, j], gradient, BINS + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, j], weight, BINS + 1))[:-1]
        n = np.cumsum(np.bincount(binned[:, j], minlength=BINS + 1))[:-1]
        left, right = np.clip(g / (h + smooth), low, high), np.clip((total_g - g) / (total_h - h + smooth), low, high)
        gain = g * g / (h + smooth) + (total_g - g) ** 2 / (total_h - h + smooth) - total_g ** 2 / (total_h + smooth)
        allowed = (n > 0) & (n < len(binned)) & ((left <= right) | (monotone[j] == 0))
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (j, cut, (left[cut] + right[cut]) / 2)
    return found
