"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Each tree samples a random ``feature_share`` of the features, so that with few labels the
    ensemble does not overfit to a single feature that happens to separate them.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.1
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A node's children are ``left`` and ``left + 1``. A leaf is its own left child with an infinite
    threshold, so traversal takes a fixed number of steps and vectorizes over all rows and trees.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit boosted trees to 0/1 ``labels`` using log loss. With no training rows, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    binned = np.array(
        [
            np.searchsorted(_compute_bin_edges(column, params.bins), column)
            for column in features.T
        ]
    )
    binned = binned.astype(np.min_scalar_type(params.bins))
    margins = np.full(len(labels), prior)
    roots = []
    nodes = []
    rng = np.random.default_rng(params.seed)

    def grow_subtree(node: int, row_indices: np.ndarray, depth: int) -> None:
        node_gradients = gradients[row_indices]
        node_hessians = hessians[row_indices]
        split = depth < params.depth and _find_best_split(
            sampled_binned.take(row_indices, axis=1),
            node_gradients,
            node_hessians,
            params,
        )
        if not split:
            leaf_value = (
                -params.learning_rate
                * node_gradients.sum()
                / (node_hessians.sum() + params.ridge)
            )
            margins[row_indices] += leaf_value
            nodes[node] = (0, np.inf, node, leaf_value)
            return
        feature = sampled_features[split[0]]
        last_left_bin = split[1]
        goes_left = binned[feature, row_indices] <= last_left_bin
        values = features[row_indices, feature]
        left = len(nodes)
        # Use the midpoint between the two sides as the threshold to maximize the margin for unseen rows.
        nodes[node] = (
            feature,
            (values[goes_left].max() + values[~goes_left].min()) / 2,
            left,
            0.0,
        )
        nodes.extend([None, None])
        grow_subtree(left, row_indices[goes_left], depth + 1)
        grow_subtree(left + 1, row_indices[~goes_left], depth + 1)

    for _ in range(params.trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        sampled_features = rng.permutation(len(binned))[
            : math.ceil(params.feature_share * len(binned))
        ]
        sampled_binned = binned[sampled_features]
        roots.append(len(nodes))
        nodes.append(None)
        grow_subtree(roots[-1], np.arange(len(labels)), 0)
    return Forest(prior, params.depth, np.array(roots), *map(np.array, zip(*nodes)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges, half from quantiles and half evenly spaced to resolve sparse tails."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _find_best_split(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[int, int] | None:
    """Return the feature and last left bin of the highest-gain split, or None if none exceeds ``min_gain``."""
    left_count, left_gradient, left_hessian = (
        np.cumsum(
            [np.bincount(column, weights, params.bins) for column in binned], axis=1
        )
        for weights in (None, gradients, hessians)
    )

    def score(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + params.ridge)

    total_gradient = left_gradient[:, -1:]
    total_hessian = left_hessian[:, -1:]
    gains = score(left_gradient, left_hessian) + score(
        total_gradient - left_gradient, total_hessian - left_hessian
    )
    gains -= score(total_gradient, total_hessian)
    gains[
        np.minimum(left_count, len(gradients) - left_count)
        < max(params.min_leaf_rows, 1)
    ] = -np.inf
    return (
        divmod(int(gains.argmax()), params.bins)
        if gains.max() > params.min_gain
        else None
    )
