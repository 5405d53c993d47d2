"""Logistic regression on training sets of bounded size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sigmoid:
    """Maps a raw score to a calibrated probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "Sigmoid":
        """Fit Platt scaling to ``scores`` and their binary ``labels``, weighted by ``counts``.

        Labels are smoothed according to their class size, so that even perfectly separable scores give a finite slope.
        """
        positives = counts @ labels
        negatives = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.stack([scores, np.ones(len(scores))], axis=1)
        # Using an upper bound on the Hessian converges more slowly than Newton's method, but never overshoots.
        inv_hessian_bound = np.linalg.pinv(features.T * counts @ features / 4)
        coefs = np.zeros(2)
        for _ in range(1000):
            coefs += inv_hessian_bound @ (
                features.T
                * counts
                @ (targets - (1 + np.tanh(features @ coefs / 2)) / 2)
            )
        return cls(*coefs.tolist())

    def __call__(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * score - self.intercept))


def fit_multilabel_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression for each column of ``labels`` and return the weights (feature by label) and biases.

    Each weight is the sum of a label-specific term and a shared term, so negative evidence for one label carries over
    to all of them. An L1 ``penalty`` makes both terms sparse. Uses accelerated proximal gradient descent.
    """
    features = np.hstack([features, np.ones((len(features), 1))], dtype=np.float32)
    projection = np.vstack(
        [np.eye(labels.shape[1]), np.ones(labels.shape[1])], dtype=np.float32
    )
    coefs = lookahead = np.zeros((features.shape[1], len(projection)), np.float32)
    coefs[-1, -1] = -np.log(len(projection))
    # Step sizes shrink with each coefficient's curvature bound: how often its feature occurs, and with how many others.
    step_sizes = (
        8
        / np.maximum(features.T @ features.sum(axis=1), 100)[:, None]
        / np.sqrt(projection.sum(axis=1))
    )
    for step in range(steps):
        residuals = labels - (1 + np.tanh(features @ (lookahead @ projection) / 2)) / 2
        updated = lookahead + step_sizes * (features.T @ residuals @ projection.T)
        updated[:-1] -= np.clip(
            updated[:-1], -penalty * step_sizes[:-1], penalty * step_sizes[:-1]
        )
        lookahead = updated + step / (step + 3) * (updated - coefs)
        coefs = updated
    weights = (coefs @ projection).astype(float)
    return weights[:-1], weights[-1]
