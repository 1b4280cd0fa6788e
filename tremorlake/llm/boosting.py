"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tremorlake.llm.calibration import sigmoid


class BoostingParams(NamedTuple):
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    feature_share: float = 0.5
    l2: float = 1.0
    min_leaf_weight: float = 0.05
    seed: int = 0


class Forest(NamedTuple):
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` value exceeds ``threshold``.
    Leaves point to themselves, so ``depth`` branchless steps take every row to a leaf of every tree.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base_margin: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return sigmoid(self.base_margin + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimize logistic loss with Newton boosting. If a class is missing, the model is just the smoothed prior."""
    num_positives = int(labels.sum())
    base_margin = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    num_trees = params.trees if 0 < num_positives < len(labels) else 0
    nodes_per_tree = 2 ** (params.depth + 1) - 1
    nodes = np.arange(num_trees * nodes_per_tree)
    leaves = (
        np.zeros_like(nodes),
        np.full(len(nodes), np.inf),
        nodes.copy(),
        np.zeros(len(nodes)),
    )
    forest = Forest(nodes[::nodes_per_tree], *leaves, params.depth, base_margin)
    if not num_trees:
        return forest

    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in features.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(len(labels), base_margin)
    rows = np.arange(len(labels))
    for root in forest.roots:
        probs = sigmoid(margins)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(len(binned))[
            : max(round(len(binned) * params.feature_share), 1)
        ]
        node_ids = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            first_node = 2**level - 1
            split_nodes, split_features, split_bins = _find_best_splits(
                binned[sampled_features],
                node_ids,
                first_node,
                gradients,
                hessians,
                params,
            )
            forest.feature[root + split_nodes] = sampled_features[split_features]
            forest.threshold[root + split_nodes] = bin_edges[
                sampled_features[split_features], split_bins
            ]
            forest.left[root + split_nodes] = root + 2 * split_nodes + 1
            flat_ids = root + node_ids
            node_ids = (
                forest.left[flat_ids]
                + (
                    features[rows, forest.feature[flat_ids]]
                    > forest.threshold[flat_ids]
                )
                - root
            )
        leaf_values = -np.bincount(node_ids, gradients, nodes_per_tree) / (
            np.bincount(node_ids, hessians, nodes_per_tree) + params.l2
        )
        forest.value[root : root + nodes_per_tree] = params.learning_rate * leaf_values
        margins += forest.value[root + node_ids]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between each quantile and the next distinct value, padded with infinity."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    return np.pad(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        (0, num_bins - len(lower_idx)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    first_node: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split for each node in the tree level that starts at ``first_node``.

    Returns the nodes with positive gain, and for each its feature (a row of ``binned``) and last left-hand bin.
    """
    num_nodes = 2 * first_node + 1
    histogram_indices = node_ids * params.bins + binned

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(binned), num_nodes, params.bins)[:, first_node:]
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    def leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2)

    left_gradient = cumulative_histograms(gradients)
    left_hessian = cumulative_histograms(hessians)
    gradient = left_gradient[..., -1:]
    hessian = left_hessian[..., -1:]
    gains = leaf_score(left_gradient, left_hessian) + leaf_score(
        gradient - left_gradient, hessian - left_hessian
    )
    gains -= leaf_score(gradient, hessian)
    gains[np.minimum(left_hessian, hessian - left_hessian) < params.min_leaf_weight] = 0
    gains = gains.reshape(len(gains), -1)
    split_nodes = np.flatnonzero(gains.max(axis=1) > 1e-9)
    return first_node + split_nodes, *np.divmod(
        gains[split_nodes].argmax(axis=1), params.bins
    )
