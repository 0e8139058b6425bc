"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    n_bins: int = 128
    min_leaf_rows: int = 3
    ridge: float = 1.0


class TreeEnsemble(NamedTuple):
    """All trees in one set of arrays, indexed by node. A leaf's left and right children point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit an ensemble using Newton steps on the logistic loss. With no training rows, every prediction is 0.5.

    `constraints` has one monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    builder = _TreeBuilder(features, np.asarray(constraints), settings)
    roots = [builder.add_tree(labels) for _ in range(settings.n_trees)]
    return TreeEnsemble(
        *map(np.array, zip(*builder.nodes)), np.array(roots), settings.depth
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    return midpoints[:: len(midpoints) // n_bins + 1]


class _TreeBuilder:
    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingConfig
    ):
        self.settings = settings
        self.directions = constraints
        self.features = features
        self.bins = np.stack(
            [
                np.searchsorted(_compute_bin_edges(values, settings.n_bins), values)
                for values in features.T
            ]
        )
        self.log_odds = np.zeros(len(features))
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probabilities = sigmoid(self.log_odds)
        grad_stats = np.stack(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        return self._grow(
            np.arange(len(labels)), grad_stats, self.settings.depth, -np.inf, np.inf
        )

    def _step(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within bounds and its loss reduction, given summed residuals and Hessians."""
        residual = sums[0]
        hessian = sums[1] + self.settings.ridge
        value = np.clip(residual / hessian, low, high)
        return value, residual * value - hessian * value**2 / 2

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple | None:
        """Return (feature, last left bin, midpoint of the child values) for the best valid split, or None."""
        hist_size = self.settings.n_bins + 1
        bins = self.bins[:, rows]
        left = np.array(
            [
                [np.bincount(column, stat, hist_size) for column in bins]
                for stat in grad_stats
            ]
        ).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._step(
            left, low, high
        ), self._step(right, low, high)
        is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        split = self._best_split(rows, grad_stats, low, high) if depth else None
        if split is None:
            value = (
                self.settings.learning_rate
                * self._step(grad_stats.sum(axis=1), low, high)[0]
            )
            self.log_odds[rows] += value
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1

        feature, split_bin, midpoint = split
        # Bound all descendant leaves by the midpoint of the child values, so monotonicity holds across subtrees.
        bounds = {
            0: [(low, high)] * 2,
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }
        left_mask = self.bins[feature, rows] <= split_bin
        values = self.features[rows, feature]
        children = [
            self._grow(rows[mask], grad_stats[:, mask], depth - 1, *child_bounds)
            for mask, child_bounds in zip(
                (left_mask, ~left_mask), bounds[self.directions[feature]]
            )
        ]
        self.nodes.append(
            (
                feature,
                (values[left_mask].max() + values[~left_mask].min()) / 2,
                *children,
                0.0,
            )
        )
        return len(self.nodes) - 1
