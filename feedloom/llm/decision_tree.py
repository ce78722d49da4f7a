"""A binary decision tree using Gini impurity (Breiman et al., 1984), small enough to serialise with each task."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to boolean ``labels`` with at least ``min_samples_leaf`` rows per leaf. Empty input gives False."""
    majority = bool(2 * labels.sum() > len(labels))
    if (
        max_depth == 0
        or labels.all()
        or not labels.any()
        or len(labels) < 2 * min_samples_leaf
    ):
        return majority
    splits = [
        _find_best_split(column, labels, min_samples_leaf) for column in features.T
    ]
    feature = min(range(len(splits)), key=lambda index: splits[index][0])
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority
    low_mask = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    low_mask = features[:, tree.feature] <= tree.threshold
    predictions = np.empty(len(features), bool)
    predictions[low_mask] = predict(tree.low, features[low_mask])
    predictions[~low_mask] = predict(tree.high, features[~low_mask])
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the (impurity, threshold) of the split that minimises total impurity for one feature."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_low = np.arange(1, len(values))
    n_pos_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best] + values[best + 1]) / 2
