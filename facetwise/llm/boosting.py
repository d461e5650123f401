"""Gradient-boosted trees on small integer features, compact enough to be applied inside a map task."""

from typing import NamedTuple

import numpy as np

from facetwise.llm.training import sigmoid

# Feature values range from 0 to ``HISTOGRAM_BINS - 1``.
HISTOGRAM_BINS = 64


class Tree(NamedTuple):
    """A complete binary decision tree. A row goes to the right child if its feature value exceeds the threshold."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        for features, thresholds in zip(self.features, self.thresholds):
            nodes = _route_to_children(rows, nodes, features, thresholds)
        return self.leaves[nodes]


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1. Each tree takes a Newton step on the logistic loss."""
    # Deduplicate the rows, weighting each by its number of examples and of positive labels.
    rows, inverse, counts = np.unique(
        rows, axis=0, return_inverse=True, return_counts=True
    )
    positive_counts = np.bincount(inverse, labels)
    trees, logits = [], np.zeros(len(rows))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(
                rows,
                counts * probs - positive_counts,
                counts * probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        logits += trees[-1].apply(rows)
    return trees


def log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return sum((tree.apply(rows) for tree in trees), np.zeros(len(rows)))


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])


def _grow_tree(
    rows: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, choosing each node's highest-gain split from gradient and Hessian histograms."""
    n_features = rows.shape[1]
    feature_bins = rows + np.arange(n_features) * HISTOGRAM_BINS
    nodes, features, thresholds = np.zeros(len(rows), np.int64), [], []
    for level in range(depth):
        bin_ids = (nodes[:, None] * n_features * HISTOGRAM_BINS + feature_bins).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                bin_ids,
                np.repeat(values, n_features),
                n_features * HISTOGRAM_BINS << level,
            )
            .reshape(-1, n_features, HISTOGRAM_BINS)
            .cumsum(2)
            for values in (gradients, hessians)
        )
        right_gradient, right_hessian = (
            left[:, :, -1:] - left for left in (left_gradient, left_hessian)
        )
        gains = left_gradient**2 / (left_hessian + 1) + right_gradient**2 / (
            right_hessian + 1
        )
        feature, threshold = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), HISTOGRAM_BINS
        )
        features.append(feature)
        thresholds.append(threshold)
        nodes = _route_to_children(rows, nodes, feature, threshold)
    leaf_gradient, leaf_hessian = (
        np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
    )
    return Tree(
        features, thresholds, -learning_rate * leaf_gradient / (leaf_hessian + 1)
    )
