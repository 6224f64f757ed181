"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 48
LEARNING_RATE = 0.25
L2_REGULARIZATION = 2.0
FEATURE_FRACTION = 0.4

# Each tree samples a row with this probability plus the square root of its absolute error.
# Inverse probability weighting corrects for the sampling bias.
MIN_PROBABILITY = 0.02


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in 1-based heap order: node ``i`` has children ``2 * i`` and ``2 * i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape (n_features, n_samples)."""
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        scores = (
            leaves[_compute_leaf_indices(matrix, features, thresholds)]
            for features, thresholds, leaves in trees
        )
        return sum(scores, np.zeros(matrix.shape[1]))


def fit_trees(
    matrix: np.ndarray, labels: np.ndarray, num_trees: int = 140, depth: int = 6
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Deterministic given the same examples in the same order."""
    shape = (num_trees if len(labels) else 0, 1 << depth)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    if not len(labels):
        return model
    bin_edges = np.stack([_compute_bin_edges(values) for values in matrix])
    bins = np.stack(
        [
            np.searchsorted(edges, x).astype(np.uint8)
            for edges, x in zip(bin_edges, matrix, strict=True)
        ]
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        preds = (1 + np.tanh(log_odds / 2)) / 2
        errors = preds - labels
        sample_probs = np.minimum(MIN_PROBABILITY + np.sqrt(np.abs(errors)), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        gradients, hessians = (
            errors[rows] / sample_probs[rows],
            (preds * (1 - preds))[rows] / sample_probs[rows],
        )
        feature_subset = rng.permutation(len(matrix))[
            : max(round(FEATURE_FRACTION * len(matrix)), 2)
        ]
        sampled_bins, nodes = bins[feature_subset][:, rows], np.zeros(
            len(rows), np.int64
        )
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                sampled_bins, nodes, gradients, hessians, 1 << level
            )
            features[1 << level : 2 << level] = feature_subset[split_features]
            thresholds[1 << level : 2 << level] = bin_edges[
                feature_subset[split_features], split_bins
            ]
            nodes = 2 * nodes + (
                sampled_bins[split_features[nodes], np.arange(len(rows))]
                > split_bins[nodes]
            )
        leaf_grad, leaf_hess = (
            np.bincount(nodes, values, len(leaves)) for values in (gradients, hessians)
        )
        leaves[:] = -LEARNING_RATE * leaf_grad / (leaf_hess + L2_REGULARIZATION)
        log_odds += leaves[_compute_leaf_indices(matrix, features, thresholds)]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges: half are quantiles of all values, half of distinct values so rare ones get a bin."""
    sorted_values = np.sort(values)
    arrays = (sorted_values, np.unique_counts(sorted_values).values)
    edges = np.sort(
        np.concatenate(
            [
                arr[np.linspace(0, len(arr) - 1, NUM_BINS // 2).astype(int)]
                for arr in arrays
            ]
        )
    )
    edges[-1] = np.inf
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    flat_bins = nodes * NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, values, num_nodes * NUM_BINS).reshape(num_nodes, NUM_BINS)
            for row in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + L2_REGULARIZATION) + right_grad**2 / (
        right_hess + L2_REGULARIZATION
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)


def _compute_leaf_indices(
    matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    num_samples = matrix.shape[1]
    flat_values = matrix.ravel()
    sample_indices = np.arange(num_samples)
    feature_offsets = features * num_samples
    nodes = np.ones(num_samples, np.int64)
    for _ in range(len(features).bit_length() - 1):
        nodes = 2 * nodes + (
            flat_values.take(feature_offsets.take(nodes) + sample_indices)
            > thresholds.take(nodes)
        )
    return nodes - len(features)
