"""Random forests (Breiman, 2001) and gradient boosting (Friedman, 2001), fitted on one daily series within a task.

Spark ML cannot fit a model per group, so `per_series` uses these two learners. Both return a standard `Forest`.
"""

import numpy as np
import pyarrow as pa

from tillcast.models.candidates import SEED, SIGNIFICANT_DIGITS
from tillcast.models.forest import LEAF, NODE_TYPE, Forest

# Maximum number of quantile bins per feature. The bin edges are the candidate split thresholds.
BINS = 32

_TREES_PER_BATCH = 25


def fit_forest(
    features: np.ndarray, targets: np.ndarray, trees: int, depth: int, min_leaf: int
) -> Forest:
    """Fit a random forest, using a bootstrap sample per tree and a random third of the features at each node."""
    rng = np.random.default_rng(SEED)
    builder = _TreeBuilder(features, depth, min_leaf, rng)
    targets = _round_significant(targets)
    sample_weights = rng.multinomial(
        len(targets), np.full(len(targets), 1 / len(targets)), size=trees
    )
    batches = [
        sample_weights[start : start + _TREES_PER_BATCH]
        for start in range(0, trees, _TREES_PER_BATCH)
    ]
    return Forest(
        pa.concat_arrays([builder.grow(targets, batch)[0] for batch in batches])
    )


def fit_boosting(
    features: np.ndarray, targets: np.ndarray, iterations: int, step: float, depth: int
) -> Forest:
    """Fit gradient-boosted trees to the residuals, starting from the target mean with learning rate `step`.

    Leaf values are scaled and shifted so that averaging the trees gives the boosted sum.
    """
    builder = _TreeBuilder(features, depth, min_leaf=1)
    targets = _round_significant(targets)
    sample_weights = np.ones((1, len(targets)))
    baseline = targets.mean()
    residuals = targets - baseline
    trees = []
    for _ in range(iterations):
        tree, fitted = builder.grow(
            baseline + residuals * step * iterations, sample_weights
        )
        residuals = residuals - (fitted[0] - baseline) / iterations
        trees.append(tree)
    return Forest(pa.concat_arrays(trees))


class _TreeBuilder:
    """Builds regression trees on a fixed training set whose features are discretised into quantile bins."""

    def __init__(
        self,
        features: np.ndarray,
        depth: int,
        min_leaf: int,
        rng: np.random.Generator | None = None,
    ):
        self.depth = depth
        self.min_leaf = min_leaf
        self.random = rng
        self.bounds = np.full((features.shape[1], BINS), np.inf)
        self.bins = np.empty(features.shape, dtype=np.intp)
        for index, values in enumerate(_round_significant(features).T):
            distinct, counts = np.unique(values, return_counts=True)
            bin_edges = (distinct[:-1] + distinct[1:]) / 2
            if len(bin_edges) >= BINS:
                quantile_indices = np.searchsorted(
                    counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
                )
                bin_edges = bin_edges[
                    np.unique(np.minimum(quantile_indices, len(bin_edges) - 1))
                ]
            self.bounds[index, : len(bin_edges)] = bin_edges
            self.bins[:, index] = np.searchsorted(bin_edges, values)

    def grow(
        self, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Grow one tree per row of `weights`, level by level. Return the trees and their in-sample predictions."""
        # Parallel arrays with one entry per active sample: tree index, row index and node index on the current level.
        tree, row = np.nonzero(weights)
        node = tree
        node_to_tree = np.arange(len(weights))
        fitted = np.zeros(weights.shape)
        levels = []
        node_count = 0
        while len(node_to_tree):
            weight = weights[tree, row]
            means = np.bincount(node, weight * targets[row]) / np.bincount(node, weight)
            fitted[tree, row] = means[node]
            if len(levels) < self.depth:
                feature, split_bin = self._best_splits(
                    node, row, weight, targets[row], means
                )
            else:
                feature = np.full(len(means), LEAF)
                split_bin = np.zeros(len(means), dtype=np.intp)

            is_split = feature != LEAF
            left_child = 2 * (is_split.cumsum() - 1)
            node_count += len(means)
            thresholds = np.where(is_split, self.bounds[feature, split_bin], 0.0)
            levels.append(
                (
                    node_to_tree,
                    feature,
                    thresholds,
                    np.where(is_split, node_count + left_child, 0),
                    means,
                )
            )

            is_active = is_split[node]
            tree = tree[is_active]
            row = row[is_active]
            node = node[is_active]
            node = left_child[node] + (self.bins[row, feature[node]] > split_bin[node])
            node_to_tree = node_to_tree[is_split].repeat(2)
        return (
            _group_nodes_by_tree(*map(np.concatenate, zip(*levels, strict=True))),
            fitted,
        )

    def _best_splits(
        self,
        node: np.ndarray,
        row: np.ndarray,
        weight: np.ndarray,
        targets: np.ndarray,
        means: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and last left bin that most reduce each node's squared error, or LEAF if none does."""
        feature_count = self.bins.shape[1]
        feature_subsets = np.tile(np.arange(feature_count), (len(means), 1))
        if self.random:
            feature_subsets = self.random.permuted(feature_subsets, axis=1)[
                :, : max(feature_count // 3, 1)
            ]
        subset_size = feature_subsets.shape[1]
        hist_indices = (
            node[:, None] * subset_size + np.arange(subset_size)
        ) * BINS + self.bins[row[:, None], feature_subsets[node]]

        def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
            histograms = np.bincount(
                hist_indices.ravel(),
                values.repeat(subset_size),
                feature_subsets.size * BINS,
            )
            return histograms.reshape(-1, BINS).cumsum(axis=1).reshape(len(means), -1)

        n_left = build_cumulative_histograms(weight)
        n_right = n_left[:, -1:] - n_left
        residual_sums = build_cumulative_histograms(weight * (targets - means[node]))
        gains = np.divide(
            residual_sums**2,
            n_left * n_right,
            np.zeros_like(n_left),
            where=np.minimum(n_left, n_right) >= self.min_leaf,
        )
        best_split = gains.argmax(axis=1)
        node_indices = np.arange(len(means))
        should_split = (
            np.sqrt(gains[node_indices, best_split])
            > np.abs(means) * 10.0**-SIGNIFICANT_DIGITS
        )
        return (
            np.where(
                should_split, feature_subsets[node_indices, best_split // BINS], LEAF
            ),
            best_split % BINS,
        )


def _group_nodes_by_tree(
    tree: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left_child: np.ndarray,
    value: np.ndarray,
) -> pa.ListArray:
    """Group nodes indexed in level order across all trees into one list per tree."""
    order = tree.argsort(kind="stable")
    offsets = np.r_[0, np.bincount(tree).cumsum()]
    left_child = order.argsort()[left_child] - offsets[tree]
    children = [
        np.where(feature == LEAF, LEAF, child) for child in (left_child, left_child + 1)
    ]
    columns = zip((feature, threshold, *children, value), NODE_TYPE, strict=True)
    arrays = [pa.array(values[order], field.type) for values, field in columns]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.StructArray.from_arrays(arrays, fields=NODE_TYPE),
    )


def _round_significant(values: np.ndarray) -> np.ndarray:
    magnitude = np.floor(np.log10(np.maximum(np.abs(values), 1e-100)))
    scale = 10.0 ** (SIGNIFICANT_DIGITS - 1 - magnitude)
    return np.rint(values * scale) / scale
