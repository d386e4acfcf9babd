"""Probability calibration for raw model scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 30
_L2_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class Calibration(NamedTuple):
    """Platt scaling: a logistic regression fitted to the raw scores of held-out rows."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit by Newton's method. Targets are smoothed away from 0 and 1, more strongly for small samples."""
        positive_count = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (positive_count + 1) / (positive_count + 2),
            1 / (len(labels) - positive_count + 2),
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(inputs @ weights)
            hessian = (
                inputs.T * (probs * (1 - probs))
            ) @ inputs + _L2_PENALTY * np.eye(2)
            weights -= np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + _L2_PENALTY * weights
            )
        return cls(*weights)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
