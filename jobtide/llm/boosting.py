"""Array-backed gradient-boosted trees for binary classification, and isotonic calibration.

Models are fitted on a bounded sample of feature rows, then sent to the tasks that score a corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of candidate splits per feature: at quantiles, and in the widest gaps between values.
_QUANTILE_CUTS, _GAP_CUTS = 111, 16
_BINS = _QUANTILE_CUTS + _GAP_CUTS + 1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree count, tree size, shrinkage and regularization."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees, stored in flat arrays.

    Leaves point to themselves, so every traversal takes exactly `depth` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each feature row, traversing all trees at once."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(rows, self.features[nodes], axis=1)
            nodes = self.children[
                nodes, (feature_values > self.thresholds[nodes]).astype(np.intp)
            ]
        return self.bias + self.values[nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit boosted trees to 0/1 labels with logistic loss. Empty input gives margins of 0.

    `directions` sets a monotonic constraint on the margin for each feature: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        rows, np.array(directions), boosting, np.full(len(rows), bias)
    )
    roots = [builder.add_tree(labels) for _ in range(boosting.trees)]
    return TreeEnsemble(
        bias, boosting.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities, stored as knots."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Calibrate by pooling adjacent violators (PAVA). Empty input gives probabilities of 0."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        min_margin = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((min_margin, margin, positives, count))
    knots = {
        x: positives / count for *bounds, positives, count in pools for x in bounds
    } or {0: 0}
    return Calibration(
        np.array(list(knots), float), np.array(list(knots.values()), float)
    )


class _TreeBuilder:
    """Builds trees on binned features, as `nodes` of (feature, threshold, children, value)."""

    def __init__(
        self,
        rows: np.ndarray,
        directions: np.ndarray,
        boosting: BoostingParams,
        margins: np.ndarray,
    ):
        self.directions = directions
        self.boosting = boosting
        self.margins = margins
        self.cuts = [_compute_bin_thresholds(column) for column in rows.T]
        self.bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.cuts, rows.T)]
        )
        self.nodes = []

    def add_tree(self, labels: np.ndarray) -> int:
        """Fit a tree to the current residuals and return the index of its root."""
        predicted = sigmoid(self.margins)
        weights = labels - predicted, predicted * (1 - predicted), np.ones(len(labels))
        return self._grow(
            np.arange(len(labels)), np.array(weights), self.boosting.depth
        )

    def _grow(
        self,
        row_indices: np.ndarray,
        weights: np.ndarray,
        depth: int,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Add a subtree with leaf values clipped to `bounds` and return the index of its root.

        `weights` has three rows: each sample's residual, its Hessian, and a count of 1.
        """
        split = self._best_split(row_indices, weights, bounds) if depth else None
        if split is None:
            value = (
                self.boosting.learning_rate * self._fit(weights.sum(axis=1), bounds)[0]
            )
            self.margins[row_indices] += value
            self.nodes.append((0, np.inf, [len(self.nodes)] * 2, value))
            return len(self.nodes) - 1

        # To preserve monotonicity, neither subtree of a constrained split may cross the midpoint.
        feature, split_bin, midpoint = split
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
        is_right = self.bins[feature, row_indices] > split_bin
        children = [
            self._grow(row_indices[mask], weights[:, mask], depth - 1, limits)
            for mask, limits in zip(
                (~is_right, is_right), child_bounds[self.directions[feature]]
            )
        ]
        self.nodes.append((feature, self.cuts[feature][split_bin], children, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, row_indices: np.ndarray, weights: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best allowed split as (feature, bin, midpoint of the child values).

        Return None if no allowed split has a positive gain.
        """
        bins = self.bins[:, row_indices]
        histograms = [
            [np.bincount(column, row, _BINS) for column in bins] for row in weights
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._fit(side, bounds) for side in (left, right)
        )
        allowed = (np.minimum(left[2], right[2]) >= self.boosting.min_leaf_rows) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(allowed, left_gain + right_gain - left_gain[:, -1:], 0)
        feature, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, bin_idx] < 1e-9:
            return None
        return (
            feature,
            bin_idx,
            (left_value[feature, bin_idx] + right_value[feature, bin_idx]) / 2,
        )

    def _fit(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its gain, given the summed weights."""
        residual = sums[0]
        hessian = sums[1] + self.boosting.l2
        value = np.clip(residual / hessian, *bounds)
        return value, value * (2 * residual - value * hessian)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds midway between adjacent values, at quantiles and in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    ranks = np.arange(_QUANTILE_CUTS) * len(column) / _QUANTILE_CUTS
    widest_gaps = np.argsort(np.diff(values), kind="stable")[-_GAP_CUTS:]
    split_indices = np.union1d(np.searchsorted(np.cumsum(counts), ranks), widest_gaps)
    split_indices = split_indices[split_indices < len(values) - 1]
    return (values[split_indices] + values[split_indices + 1]) / 2
