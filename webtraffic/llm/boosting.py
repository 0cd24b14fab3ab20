"""Gradient-boosted trees for binary labels, trained on a bounded sample in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: split feature and threshold per inner node, value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Fit trees to the gradients of the logistic loss, with splits between quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)])
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(rows), start), 2**depth - 1
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cell = (node - first) * BINS
            for f, column in enumerate(binned):
                g, h = (
                    np.bincount(cell + column, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (gradient, weight)
                )
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
                gain = gain[:, : len(cuts[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                better = np.flatnonzero(value > best + 1e-9)
                best[better] = value[better]
                feature[first + better], threshold[first + better] = f, cuts[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        step = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        score += rate * step[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(rate * step)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), start)
