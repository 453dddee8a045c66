"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied in tasks.

The model is three small arrays, so candidates are scored in the task that generates them. Scoring
them as separate rows would require a shuffle to join them back to their documents.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in which node `i` has children `2i + 1` and `2i + 2`."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Fit the trees by minimising logistic loss with Newton steps, splitting at feature quantiles."""
        quantiles = np.arange(1, _BINS + 1) / _BINS
        bin_edges = np.array(
            [np.quantile(np.unique(column), quantiles) for column in features.T]
        )
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], axis=1
        )
        rows = np.arange(len(labels))
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            probabilities = logistic(margins)
            gradients = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            nodes = np.zeros(len(labels), np.int64)
            splits = []
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    binned, nodes, 1 << level, gradients, hessians, l2_penalty
                )
                splits.append((split_features, bin_edges[split_features, split_bins]))
                nodes = 2 * nodes + (
                    binned[rows, split_features[nodes]] > split_bins[nodes]
                )
            grad_sums = np.bincount(nodes, gradients, 1 << depth)
            leaf_values = (
                learning_rate
                * grad_sums
                / (np.bincount(nodes, hessians, 1 << depth) + l2_penalty)
            )
            margins += leaf_values[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        rows = np.arange(len(features))
        log_odds = np.zeros(len(features))
        for split_features, split_values, leaf_values in zip(
            self.split_features, self.split_values, self.leaves
        ):
            nodes = np.zeros(len(features), np.int64)
            for _ in range(len(split_features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (features[rows, split_features[nodes]] > split_values[nodes])
                )
            log_odds += leaf_values[nodes - len(split_features)]
        return log_odds


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    n_features = binned.shape[1]
    histogram_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _BINS + binned
    ).ravel()
    grad_sums, hess_sums = (
        np.bincount(
            histogram_indices,
            np.repeat(values, n_features),
            n_nodes * n_features * _BINS,
        )
        .reshape(n_nodes, n_features, _BINS)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    left_gain = grad_sums**2 / (hess_sums + l2_penalty)
    right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
        hess_sums[..., -1:] - hess_sums + l2_penalty
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _BINS
    )
