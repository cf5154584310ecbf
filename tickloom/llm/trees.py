"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 128
LEARNING_RATE = 0.25

# The L2 penalty on leaf values, and the minimum hessian sum required on each side of a split.
L2_REGULARIZATION = 1.0
MIN_HESSIAN = 0.2


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Ensemble of complete binary trees, one per array row; node i has children 2i + 1 and 2i + 2.

    A node without a split has an infinite threshold, so all samples go to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, traversing all trees together level by level."""
        num_trees, num_internal_nodes = self.features.shape
        rows, trees = np.ogrid[: len(feature_matrix), :num_trees]
        nodes = np.zeros((len(feature_matrix), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                feature_matrix[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> GradientBoostedTrees:
    """Fit the ensemble with Newton steps on logistic loss. With no rows, the model predicts 0.5."""
    num_internal_nodes = 2**depth - 1
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = GradientBoostedTrees(
        np.zeros((trees, num_internal_nodes), np.intp),
        np.full((trees, num_internal_nodes), np.inf),
        np.zeros((trees, num_internal_nodes + 1)),
        base_logit,
    )
    if not len(labels):
        return model
    bin_edges = np.quantile(feature_matrix, np.arange(1, NUM_BINS) / NUM_BINS, axis=0)
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges.T, feature_matrix.T)
        ]
    )
    rows = np.arange(len(labels))
    logits = np.full(len(labels), base_logit)
    for tree in range(trees):
        probabilities = _sigmoid(logits)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, residuals, hessians
            )
            goes_right = binned[features[nodes], rows] > split_bins[nodes]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level] = features
            feature_values = feature_matrix[rows, features[nodes]]
            model.thresholds[tree, level] = _midpoint_thresholds(
                feature_values, nodes, goes_right, num_nodes
            )
            nodes = 2 * nodes + goes_right
        residual_sums, hessian_sums = (
            np.bincount(nodes, w, num_internal_nodes + 1) for w in (residuals, hessians)
        )
        model.leaves[tree] = (
            LEARNING_RATE * residual_sums / (hessian_sums + L2_REGULARIZATION)
        )
        logits += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-side bin for each node in a level."""
    histogram_indices = binned + nodes * NUM_BINS

    def sum_left_and_right(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(row, weights, num_nodes * NUM_BINS)
                for row in histogram_indices
            ]
        )
        left_sums = (
            histograms.reshape(-1, num_nodes, NUM_BINS).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.array([left_sums, left_sums[..., -1:] - left_sums])

    residual_sums = sum_left_and_right(residuals)
    hessian_sums = sum_left_and_right(hessians)
    parent_scores = residual_sums.sum(axis=0) ** 2 / (
        hessian_sums.sum(axis=0) + L2_REGULARIZATION
    )
    gains = (residual_sums**2 / (hessian_sums + L2_REGULARIZATION)).sum(
        axis=0
    ) - parent_scores
    gains = np.where(hessian_sums.min(axis=0) >= MIN_HESSIAN, gains, 0).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, NUM_BINS)


def _midpoint_thresholds(
    values: np.ndarray, nodes: np.ndarray, goes_right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the midpoint between the two sides of each split, which generalizes best."""
    left_max = np.full(num_nodes, values.min())
    right_min = np.full(num_nodes, np.inf)
    np.maximum.at(left_max, nodes[~goes_right], values[~goes_right])
    np.minimum.at(right_min, nodes[goes_right], values[goes_right])
    return (left_max + right_min) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
