"""Gradient-boosted trees for small integer feature matrices, with export to SQL."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 1.0
_MIN_GAIN = 0.5
_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class Leaf:
    """A leaf node that adds ``value`` to the log odds of the rows that reach it."""

    value: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features_sql: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    """A split node that routes rows to ``low`` if their ``feature`` is at most ``limit``, otherwise to ``high``."""

    feature: int
    limit: int
    low: "Tree"
    high: "Tree"

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.where(
            features[:, self.feature] <= self.limit,
            self.low.margins(features),
            self.high.margins(features),
        )

    def sql(self, features_sql: str) -> str:
        return f"IF({features_sql}[{self.feature}] <= {self.limit}, {self.low.sql(features_sql)}, {self.high.sql(features_sql)})"


Tree = Leaf | Split


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree for one Newton step on the log loss, using greedy histogram-based splits."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    splits = []
    for feature, values in enumerate(features.T if max_depth else []):
        low_grad = np.bincount(values, gradients).cumsum()
        low_hess = np.bincount(values, hessians).cumsum()
        scores = low_grad**2 / (low_hess + _RIDGE) + (grad_sum - low_grad) ** 2 / (
            hess_sum - low_hess + _RIDGE
        )
        splits.append(
            (
                scores.max() - grad_sum**2 / (hess_sum + _RIDGE),
                feature,
                int(scores.argmax()),
            )
        )
    gain, feature, threshold = max(splits, default=(0, 0, 0))
    if gain < _MIN_GAIN:
        return Leaf(float(-learning_rate * grad_sum / (hess_sum + _RIDGE)))
    is_low = features[:, feature] <= threshold
    low, high = (
        _grow_tree(
            features[mask],
            gradients[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, low, high)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose margins sum to the log odds of the positive class. Features must be non-negative."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, probs - labels, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += trees[-1].margins(features)
    return trees


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        weights -= (
            np.linalg.pinv(inputs.T * (probs * (1 - probs)) @ inputs)
            @ inputs.T
            @ (probs - targets)
        )
    return float(weights[0]), float(weights[1])
