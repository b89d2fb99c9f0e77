"""Histogram-based gradient boosting for binary classification, with trees stored as arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_hessian: float = 0.5


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. The children of node ``i`` are ``2i + 1``, ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold, so all trees have the same depth and can be traversed together.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the feature matrix."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return _sigmoid(
            self.intercept
            + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(axis=1)
        )


def fit(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With no samples, it predicts 0.5."""
    bin_edges = np.full((samples.shape[1], params.bins), np.inf)
    if len(samples):
        bin_edges[:, :-1] = np.quantile(
            samples, np.arange(1, params.bins) / params.bins, axis=0
        ).T
    binned = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )

    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(samples), intercept)
    trees = []
    for _ in range(params.trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        split_features, split_bins, leaf_idx = _grow_tree(
            binned, gradients, hessians, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, x, 2**params.depth) for x in (gradients, hessians)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += leaf_values[leaf_idx]
        trees.append(
            (split_features, bin_edges[split_features, split_bins], leaf_values)
        )
    return TreeEnsemble(*map(np.array, zip(*trees)), intercept)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature, each node's split bin (the last bin that goes left), and
    each sample's leaf index.
    """
    node_idx = np.zeros(len(gradients), np.int64)
    split_features, split_bins = [], []
    for level in range(params.depth):
        num_nodes = 2**level
        histogram_idx = node_idx * params.bins + binned
        left_grad, left_hess = (
            np.stack(
                [
                    np.bincount(indices, values, num_nodes * params.bins)
                    for indices in histogram_idx
                ]
            )
            .reshape(len(binned), num_nodes, params.bins)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        split_scores = left_grad**2 / (left_hess + params.l2) + right_grad**2 / (
            right_hess + params.l2
        )
        is_valid_split = np.minimum(left_hess, right_hess) >= params.min_leaf_hessian
        gains = ((split_scores - split_scores[..., -1:]) * is_valid_split).reshape(
            num_nodes, -1
        )

        best_feature, best_bin = np.divmod(gains.argmax(axis=1), params.bins)
        best_bin[gains.max(axis=1) <= 0] = params.bins - 1
        goes_right = (
            binned[best_feature[node_idx], np.arange(len(node_idx))]
            > best_bin[node_idx]
        )
        node_idx = 2 * node_idx + goes_right
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_idx


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
