"""Small decision trees and boosted trees, fitted on bounded tables of examples and applied inside tasks."""

from __future__ import annotations

import numpy as np


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int, least: int = 2):
    """A regression tree: a leaf's mean, or (feature, limit, tree up to the limit, tree above it)."""
    best = (1e-9, None, None)
    if depth and len(y) >= 2 * least:
        whole = y.sum() ** 2 / len(y)
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature], kind="stable")
            values, sums = x[order, feature], np.cumsum(y[order])
            at = np.arange(least, len(y) - least + 1)
            at = at[values[at - 1] < values[at]]
            if len(at):
                gain = sums[at - 1] ** 2 / at + (sums[-1] - sums[at - 1]) ** 2 / (len(y) - at) - whole
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], feature, (values[at[k] - 1] + values[at[k]]) / 2)
    _, feature, limit = best
    if feature is None:
        return float(y.mean())
    low = x[:, feature] <= limit
    return feature, limit, fit_tree(x[low], y[low], depth - 1, least), fit_tree(x[~low], y[~low], depth - 1, least)


def apply_tree(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, limit, low, high = tree
    return np.where(x[:, feature] <= limit, apply_tree(low, x), apply_tree(high, x))


def fit_boosted(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3) -> list:
    """Gradient boosting of the logistic loss for labels 0 and 1."""
    trees, score = [], np.zeros(len(y))
    for _ in range(rounds):
        tree = fit_tree(x, y - 1 / (1 + np.exp(-score)), depth, least=5)
        trees.append(tree)
        score += 4 * rate * apply_tree(tree, x)
    return [4 * rate, *trees]


def boosted_probability(model: list, x: np.ndarray) -> np.ndarray:
    rate, *trees = model
    return 1 / (1 + np.exp(-rate * sum((apply_tree(t, x) for t in trees), np.zeros(len(x)))))
