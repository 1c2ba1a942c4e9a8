"""Gradient-boosted trees with isotonic calibration, for dense feature matrices of bounded size."""

from typing import NamedTuple

import numpy as np

from partflow.llm.classifying import logistic

_NUM_BINS = 32
_NUM_FOLDS = 3
_L2_PENALTY = 1.0
# Isotonic calibration produces ties. Blend in the raw score at this weight to preserve ranking.
_TIE_BREAK = 0.001


class BoostingConfig(NamedTuple):
    """Gradient boosting hyperparameters."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.3


class _Tree(NamedTuple):
    """A complete binary tree, stored as per-level split features and thresholds, and leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        return self.leaves[nodes]


class CalibratedTrees:
    """One boosted ensemble per cross-validation fold, calibrated on out-of-fold predictions.

    ``monotone_mask`` marks features whose splits may only increase the score. If the training data
    has a single class, the model always predicts that class. If it is empty, the model predicts 0.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_mask: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        self._trees: list[_Tree] = []
        self._constant = float(labels.max(initial=0))
        if len(np.unique(labels)) < 2:
            return
        self._prior = np.log(labels.mean() / (1 - labels.mean()))
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        oof_margins = np.full(len(labels), self._prior)
        for fold in range(_NUM_FOLDS):
            is_train = fold_ids != fold
            trees = _fit_boosted_trees(
                features[is_train], labels[is_train], self._prior, monotone_mask, config
            )
            oof_margins[~is_train] += sum(
                tree.values(features[~is_train]) for tree in trees
            )
            self._trees += trees
        self._calibration = fit_isotonic(oof_margins, labels)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        if not self._trees:
            return np.full(len(features), self._constant)
        margins = (
            self._prior
            + sum(tree.values(features) for tree in self._trees) / _NUM_FOLDS
        )
        calibrated = np.interp(margins, *self._calibration)
        return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * logistic(margins)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        low = high
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_count = blocks.pop()
            positives = positives + prev_positives
            count = count + prev_count
        blocks.append((low, high, positives, count))
    block_stats = np.array(blocks)
    return block_stats[:, :2].ravel(), np.repeat(
        block_stats[:, 2] / block_stats[:, 3], 2
    )


def _fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    monotone_mask: np.ndarray,
    config: BoostingConfig,
) -> list[_Tree]:
    """Fit trees sequentially, each taking a Newton step on the current ensemble's log loss."""
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    rows = np.arange(len(labels))
    margins = np.full(len(labels), prior)
    trees = []
    for _ in range(config.trees):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes, levels = np.zeros(len(labels), np.intp), []
        for level in range(config.depth):
            split_features, split_bins = _find_best_splits(
                nodes * _NUM_BINS + bins, 2**level, residuals, hessians, monotone_mask
            )
            levels.append((split_features, edges[split_features, split_bins]))
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, stat, 2**config.depth) for stat in (residuals, hessians)
        )
        trees.append(
            _Tree(
                levels,
                config.learning_rate * residual_sums / (hessian_sums + _L2_PENALTY),
            )
        )
        margins += trees[-1].leaves[nodes]
    return trees


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges over distinct values, since most rate features are mostly zero."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS)[:-1]), np.inf
    )


def _find_best_splits(
    node_bins: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    weights: np.ndarray,
    monotone_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left-side bin. The final bin means no split."""

    def sum_left_and_right(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(row, values, num_nodes * _NUM_BINS) for row in node_bins]
        )
        left = histograms.reshape(len(node_bins), num_nodes, _NUM_BINS).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    residual_sums = sum_left_and_right(residuals)
    steps = residual_sums / (sum_left_and_right(weights) + _L2_PENALTY)
    violations = (
        monotone_mask[:, None, None]
        & (steps[0] > steps[1])
        & (np.arange(_NUM_BINS) < _NUM_BINS - 1)
    )
    gains = np.where(violations, -1, (residual_sums * steps).sum(axis=0))
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
