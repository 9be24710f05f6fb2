"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.learning.descent import prior_margin, sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree shape and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.15
    penalty: float = 1.0
    least_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, with one tree per array row.

    Node ``n`` routes a sample to node ``2n + 2`` if its feature exceeds the threshold, otherwise to ``2n + 1``. Nodes
    without a split have an infinite threshold. Node IDs for ``leaves`` start after the last internal node.
    """

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Each traversal level is vectorized over samples and trees."""
        tree_count, node_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.intp)
        for _ in range(node_count.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.intercept + self.leaves[trees, nodes - node_count].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. If either class is missing, the model predicts the prior."""
    node_shape = (settings.trees, 2**settings.depth - 1)
    leaves = np.zeros((settings.trees, 2**settings.depth))
    forest = Forest(
        prior_margin(labels, weights),
        np.zeros(node_shape, np.intp),
        np.full(node_shape, np.inf),
        leaves,
    )
    if len(set(labels)) < 2:
        return forest
    edges = np.array([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(edges[index], column)
            for index, column in enumerate(samples.T)
        ]
    )
    margins = np.full(len(samples), forest.intercept)
    for tree in range(settings.trees):
        probs = sigmoid(margins)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        node_indices = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(settings.depth):
            features, split_bins = _best_splits(
                binned, node_indices, num_nodes, gradients, hessians, settings
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            node_indices = 2 * node_indices + (
                binned[np.arange(len(samples)), features[node_indices]]
                > split_bins[node_indices]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_indices, values, leaves.shape[1])
            for values in (gradients, hessians)
        )
        leaves[tree] = (
            -settings.learning_rate * gradient_sums / (hessian_sums + settings.penalty)
        )
        margins += leaves[tree, node_indices]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins, placed midway between adjacent distinct values and padded with infinity."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    return np.append(
        (distinct[indices] + distinct[indices + 1]) / 2,
        np.full(num_bins - len(indices), np.inf),
    )


def _best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    shape = (num_nodes, binned.shape[1], settings.bins)
    flat_indices = (
        (node_indices[:, None] * shape[1] + np.arange(shape[1])) * settings.bins
        + binned
    ).ravel()
    histograms = [
        np.bincount(flat_indices, values, np.prod(shape))
        for values in (
            np.repeat(gradients, shape[1]),
            np.repeat(hessians, shape[1]),
            None,
        )
    ]
    left = np.reshape(histograms, (3, *shape)).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.penalty)

    is_valid = np.minimum(left[2], right[2]) >= settings.least_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, settings.bins - 1)
