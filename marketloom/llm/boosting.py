"""Gradient-boosted trees with isotonic calibration, fitted in memory to a bounded set of labelled rows.

A fitted model is plain data. It can score NumPy arrays inside tasks or be compiled to a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BINS = 64
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5
# Weight of the raw probability blended into the calibrated one, to preserve ranking where the curve is flat.
_UNCALIBRATED_WEIGHT = 0.001


@dataclass(frozen=True)
class Split:
    """An internal tree node: rows whose feature value is at most ``cut`` go to ``low``. Leaves are floats."""

    feature: int
    cut: float
    low: Split | float
    high: Split | float


Tree = Split | float


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose leaves sum to a margin, mapped to a probability by a monotonic curve through ``knots``."""

    trees: tuple[Tree, ...]
    knots: tuple[tuple[float, float], ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _calibrate(predict_margins(self.trees, features), self.knots)

    def probability(self, feature_names: Sequence[str]) -> Column:
        """Return the calibrated probability of label 1 as a SQL expression over the named feature columns."""
        margin_sql = " + ".join(
            _tree_to_sql(tree, feature_names) for tree in self.trees
        )
        when_clauses = [
            f"WHEN m < {x1!r}D THEN {y0!r}D + (m - {x0!r}D) * {(y1 - y0) / (x1 - x0)!r}D"
            for (x0, y0), (x1, y1) in pairwise(self.knots)
        ]
        (min_margin, min_prob), (_, max_prob) = self.knots[0], self.knots[-1]
        calibrated_sql = f"CASE WHEN m < {min_margin!r}D THEN {min_prob!r}D {' '.join(when_clauses)} ELSE {max_prob!r}D END"
        blended_sql = f"{1 - _UNCALIBRATED_WEIGHT}D * {calibrated_sql} + {_UNCALIBRATED_WEIGHT}D / (1 + exp(-m))"
        return F.expr(f"transform(array({margin_sql}), m -> {blended_sql})[0]")


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
) -> tuple[CalibratedTrees, np.ndarray]:
    """Fit trees on all rows and calibrate them on out-of-fold predictions.

    Returns the model and the out-of-fold probabilities. With no training rows, every probability is close to 0.
    """
    oof_margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        in_fold = folds == fold
        oof_margins[in_fold] = predict_margins(
            fit_trees(features[~in_fold], labels[~in_fold], n_trees, depth),
            features[in_fold],
        )
    knots = fit_isotonic_knots(oof_margins, labels) or ((0.0, 0.0),)
    return CalibratedTrees(
        fit_trees(features, labels, n_trees, depth), knots
    ), _calibrate(oof_margins, knots)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> tuple[Tree, ...]:
    """Fit trees on binned features by Newton boosting with logistic loss. The first tree is one leaf: the prior log-odds."""
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T, strict=True)]
    )
    flat_bins = bins + _MAX_BINS * np.arange(len(thresholds))

    def grow_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Tree:
        residual_sum = residuals[rows].sum()
        hessian_sum = hessians[rows].sum()
        leaf = float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY))
        if not remaining_depth:
            return leaf
        left_residual, left_hessian = (
            np.bincount(
                flat_bins[rows].ravel(),
                np.repeat(values[rows], len(thresholds)),
                _MAX_BINS * len(thresholds),
            )
            .reshape(len(thresholds), _MAX_BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        gains = _gain(left_residual, left_hessian) + _gain(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        feature, split_bin = divmod(int(gains.argmax()), _MAX_BINS)
        if (
            gains[feature, split_bin] - _gain(residual_sum, hessian_sum)
            < _MIN_SPLIT_GAIN
        ):
            return leaf
        is_left = bins[rows, feature] <= split_bin
        left, right = (
            grow_tree(rows[mask], residuals, hessians, remaining_depth - 1)
            for mask in (is_left, ~is_left)
        )
        return Split(feature, float(thresholds[feature][split_bin]), left, right)

    trees = [float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))]
    margins = predict_margins(trees, features)
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), depth
            )
        )
        margins += predict_margins(trees[-1:], features)
    return tuple(trees)


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's raw margin: the sum of its leaf values across all trees."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def fit_isotonic_knots(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], ...]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for upper, positives, count in zip(
        unique_scores.tolist(),
        np.bincount(inverse, labels).tolist(),
        counts.tolist(),
        strict=True,
    ):
        lower = upper
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            lower, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((lower, upper, positives, count))
    return tuple(
        (score, positives / count)
        for lower, upper, positives, count in pools
        for score in sorted({lower, upper})
    )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, sampled evenly over the distinct values so rare ones are covered."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _MAX_BINS - 1))
        .round()
        .astype(int)
    ]


def _gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + _L2_PENALTY)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _calibrate(margin: np.ndarray, knots: Sequence[tuple[float, float]]) -> np.ndarray:
    return (1 - _UNCALIBRATED_WEIGHT) * np.interp(
        margin, *zip(*knots, strict=True)
    ) + _UNCALIBRATED_WEIGHT * _sigmoid(margin)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.cut,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Tree, feature_names: Sequence[str]) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    return f"if(`{feature_names[tree.feature]}` <= {tree.cut!r}D, {_tree_to_sql(tree.low, feature_names)}, {_tree_to_sql(tree.high, feature_names)})"
