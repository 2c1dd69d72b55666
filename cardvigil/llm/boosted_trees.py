"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. The children of node `n` are `2n + 1` and `2n + 2`.

    Attributes:
        features: The split feature index of each internal node.
        thresholds: Split thresholds; greater values go right. Infinite where no split reduced the loss.
        leaves: Each leaf's contribution to the log odds.
        prior: The initial log odds, before any tree is applied.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Each tree level is vectorised across samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    num_bins: int = 128,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees to 0/1 labels, minimising logistic loss with Newton steps. With no samples, the model predicts 0.5."""
    bin_edges = np.array([_cuts(values, num_bins) for values in samples.T])
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)],
        np.uint16,
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), prior)
    trees = []
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        features = []
        thresholds = []
        node = np.zeros(len(labels), np.intp)
        for level in range(depth):
            feature, last_left_bin = _find_best_splits(
                binned, num_bins, node, 2**level, residuals, hessians
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(labels))] > last_left_bin[node]
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, last_left_bin])
        leaf_values = np.bincount(node, residuals, 2**depth) / (
            np.bincount(node, hessians, 2**depth) + _L2_PENALTY
        )
        log_odds += learning_rate * leaf_values[node]
        trees.append((features, thresholds, learning_rate * leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)), prior)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cuts(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between quantiles. The last bin and any unused bins end at infinity."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, num_bins), method="nearest"))
        if len(values)
        else values
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    return np.concatenate([midpoints, np.full(num_bins - len(midpoints), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    num_bins: int,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    node_offsets = node * num_bins

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_offsets + feature, weights, num_nodes * num_bins)
            for feature in binned
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, num_bins))
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    left = cumulative_histograms(residuals), cumulative_histograms(hessians)
    parent = [sums[:, :, -1:] for sums in left]
    right = [total - sums for total, sums in zip(parent, left)]
    gains = (score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)).reshape(
        num_nodes, -1
    )
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return feature, np.where(gains.max(axis=1) > 0, last_left_bin, num_bins - 1)
