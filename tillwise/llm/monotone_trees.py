"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays.

Training uses NumPy because MLlib's trees lack constraints and the labelled sample is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble size and regularisation hyperparameters."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 2
    l2_penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees in parallel arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> Forest:
    """Fit an ensemble to 0/1 labels using Newton boosting on the logistic loss.

    ``directions`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every prediction is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    grower = _TreeGrower(
        features, np.asarray(directions), np.full(len(labels), bias), settings
    )
    roots = [grower.add_tree(labels) for _ in range(settings.trees)]
    return Forest(
        bias, settings.depth, np.array(roots), *map(np.array, zip(*grower.nodes))
    )


class _TreeGrower:
    """Grows trees on binned features and keeps the training rows' log-odds up to date."""

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        log_odds: np.ndarray,
        settings: TreeSettings,
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._features = features
        self._directions = directions
        self._log_odds = log_odds
        self._settings = settings
        self._gradient = self._hessian = np.zeros(len(features))
        ranks = np.column_stack(
            [np.sort(column).searchsorted(column) for column in features.T]
        )
        bins = ranks * settings.bins // max(len(features), 1)
        self._cells = bins + settings.bins * np.arange(features.shape[1])

    def add_tree(self, labels: np.ndarray) -> int:
        probs = sigmoid(self._log_odds)
        self._gradient, self._hessian = probs - labels, probs * (1 - probs)
        return self._grow(np.arange(len(labels)), self._settings.depth, -np.inf, np.inf)

    def _grow(self, rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
        """Add the subtree for ``rows``, with leaf weights bounded by ``lower`` and ``upper``."""
        node = len(self.nodes)
        step, loss = self._step(
            self._gradient[rows].sum(), self._hessian[rows].sum(), lower, upper
        )
        leaf_value = float(self._settings.learning_rate * step)
        self.nodes.append((0, 0.0, node, node, leaf_value))
        split = self._best_split(rows, loss, lower, upper) if depth else None
        if split is None:
            self._log_odds[rows] += leaf_value
            return node

        feature, split_bin, midpoint = split
        left_mask = self._cells[rows, feature] <= split_bin
        values = self._features[rows, feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        below = (lower, midpoint)
        above = (midpoint, upper)
        full = (lower, upper)
        bounds = {1: (below, above), -1: (above, below), 0: (full, full)}[
            self._directions[feature]
        ]
        left = self._grow(rows[left_mask], depth - 1, *bounds[0])
        right = self._grow(rows[~left_mask], depth - 1, *bounds[1])
        self.nodes[node] = (feature, threshold, left, right, 0.0)
        return node

    def _best_split(
        self, rows: np.ndarray, parent_loss: float, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child weight midpoint, or None."""
        n_features = len(self._directions)
        n_bins = self._settings.bins
        bin_ids = self._cells[rows].ravel()
        histograms = [
            np.bincount(
                bin_ids, np.repeat(weights, n_features), n_features * n_bins
            ).reshape(n_features, n_bins)
            for weights in (
                self._gradient[rows],
                self._hessian[rows],
                np.ones(len(rows)),
            )
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_step, left_loss = self._step(left[0], left[1], lower, upper)
        right_step, right_loss = self._step(right[0], right[1], lower, upper)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        split_bin = int(gains.argmax())
        if gains.flat[split_bin] < 1e-6:
            return None
        return (
            split_bin // n_bins,
            split_bin,
            (left_step.flat[split_bin] + right_step.flat[split_bin]) / 2,
        )

    def _step(
        self, gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf weight within the bounds and the resulting change in loss."""
        curvature = hessian + self._settings.l2_penalty
        step = np.clip(-gradient / curvature, lower, upper)
        return step, gradient * step + curvature * step**2 / 2
