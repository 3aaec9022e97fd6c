"""Logistic regression fitted on a bounded sample of dense rows and applied as a Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_STEPS = 200
_TOLERANCE = 1e-8
_INTERCEPT_RIDGE = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with log odds ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LogisticModel:
        """Fit an L2-regularised model by running Newton's method to convergence."""
        means = features.sum(axis=0, dtype=float) / max(1, len(features))
        design = np.column_stack([features - means, np.ones(len(features))])
        penalties = np.append(np.full(len(means), l2_penalty), _INTERCEPT_RIDGE)

        def loss(params: np.ndarray) -> float:
            logits = design @ params
            return (
                np.logaddexp(0, logits).sum()
                - labels @ logits
                + penalties @ params**2 / 2
            )

        params = np.zeros(len(penalties))
        for _ in range(_MAX_STEPS):
            probs = np.exp(-np.logaddexp(0, -design @ params))
            gradient = (probs - labels) @ design + penalties * params
            hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step <= _TOLERANCE:
                return cls(params[:-1], float(params[-1] - means @ params[:-1]))
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
        raise RuntimeError(
            f"the logistic regression did not converge in {_MAX_STEPS} steps"
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of ``features``."""
        return features @ self.weights + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return this model calibrated on held-out data using Platt scaling."""
        if len(np.unique(labels)) < 2:
            return self
        calibrator = LogisticModel.fit(self.log_odds(features)[:, None], labels)
        scale = calibrator.weights.item()
        return LogisticModel(
            scale * self.weights, scale * self.intercept + calibrator.intercept
        )

    def expression(self, features: Column) -> Column:
        """Build a Spark expression for the log odds of an array column of features."""
        terms = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
