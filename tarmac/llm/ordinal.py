"""Cumulative-link ordinal regression on sparse binary features.

An example's score is the sum of its features' weights, and its grade exceeds g with probability
sigmoid(score - thresholds[g]). All thresholds share the weights (McCullagh, "Regression Models for
Ordinal Data", 1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from tarmac.llm.ragged import parent_indices

_MIN_GAP = 1e-3
_RIDGE = 0.01
_MAX_STEPS = 100_000


def fit_ordinal(
    feature_ids: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the feature weights and the ascending thresholds between grades 0, 1, ...

    The active features of example i are ``feature_ids[offsets[i]:offsets[i + 1]]``. Weights are
    non-negative and regularised by ``l1_penalty``, so uninformative features get exactly zero.
    """
    example_indices = parent_indices(offsets)
    max_grade = max(1, grades.max(initial=0))
    interior_counts = np.bincount(grades, minlength=max_grade + 1)[1:-1]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        gaps = params[num_features + 1 :]
        thresholds = np.concatenate(
            ([-np.inf], np.cumsum(params[num_features:]), [np.inf])
        )
        scores = np.bincount(example_indices, weights[feature_ids], len(grades))
        # P(grade = g) factorises as P(grade <= g) * P(grade >= g) * (1 - exp(-gap)).
        upper_loss = np.logaddexp(0, scores - thresholds[grades + 1])
        lower_loss = np.logaddexp(0, thresholds[grades] - scores)
        loss = (
            upper_loss.sum()
            + lower_loss.sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
        )

        prob_above = -np.expm1(-upper_loss)
        prob_below = -np.expm1(-lower_loss)
        weight_grad = (
            np.bincount(
                feature_ids, (prob_above - prob_below)[example_indices], num_features
            )
            + l1_penalty
        )
        threshold_grad = np.bincount(grades, prob_below, max_grade + 1)[1:]
        threshold_grad = (
            threshold_grad - np.bincount(grades, prob_above, max_grade + 1)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] - np.append(
            0, interior_counts / np.expm1(gaps)
        )
        loss += l1_penalty * weights.sum() + _RIDGE * params @ params / 2
        return loss, np.concatenate((weight_grad, gap_grad)) + _RIDGE * params

    lower_bounds = np.concatenate(
        (np.zeros(num_features), [-np.inf], np.full(max_grade - 1, _MIN_GAP))
    )
    support = np.append(
        np.bincount(feature_ids, minlength=num_features),
        np.full(max_grade, len(grades)),
    )
    initial_params = np.append(np.zeros(num_features), np.ones(max_grade))
    fitted_params = _minimise(
        loss_and_gradient, initial_params, lower_bounds, np.sqrt(1 + support)
    )
    return fitted_params[:num_features], np.cumsum(fitted_params[num_features:])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return, for each score and threshold, the probability of a grade above that threshold."""
    return np.exp(-np.logaddexp(0, thresholds - scores[:, None]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise a convex objective subject to ``lower_bounds`` using spectral projected gradient."""
    loss, gradient = objective(params)
    recent_losses = deque([loss], maxlen=10)
    step_size = 1.0
    for _ in range(_MAX_STEPS):
        if (
            np.abs(np.maximum(-gradient / preconditioner, lower_bounds - params)).max()
            <= tolerance
        ):
            return params
        step = np.maximum(-step_size * gradient / preconditioner, lower_bounds - params)
        while (trial := objective(params + step))[0] > max(
            recent_losses
        ) + 1e-4 * gradient @ step:
            step /= 2
        curvature = step @ (trial[1] - gradient)
        step_size = (
            min(1e3, step @ (preconditioner * step) / curvature)
            if curvature > 0
            else 1.0
        )
        params, gradient = params + step, trial[1]
        recent_losses.append(trial[0])
    raise RuntimeError(f"the ordinal regression did not converge in {_MAX_STEPS} steps")
