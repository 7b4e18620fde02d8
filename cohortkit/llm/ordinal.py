"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector assigns each row a score s, and ordered thresholds t map the score to ordinal levels:
P(level > k) = sigmoid(s - t[k]).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, storing the `row`, `feature` and `value` of each non-zero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`, with one value per row."""
        return np.bincount(self.row, self.value * weights[self.feature], self.shape[0])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X.T @ row_weights`, with one value per feature."""
        return np.bincount(
            self.feature, self.value * row_weights[self.row], self.shape[1]
        )


def _log_sigmoid(x: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -x)


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(level > k) for each row and each threshold k."""
    return np.exp(_log_sigmoid(scores[:, None] - thresholds))


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 penalty of `l2 / 2 * ||weights||^2`.

    `levels` holds each row's label, numbered consecutively from 0. With a single level, no thresholds are returned.
    """
    n_features = features.shape[1]
    n_thresholds = int(levels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Store the steps between thresholds in log space to keep the thresholds ordered.
        return parameters[:n_features], np.append(
            parameters[n_features], np.exp(parameters[n_features + 1 :])
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, steps = unpack_parameters(parameters)
        bounds = np.concatenate([[-np.inf], np.cumsum(steps), [np.inf]])
        scores = features.times(weights)
        # Avoid catastrophic cancellation with the identity
        # sigmoid(b - s) - sigmoid(a - s) = sigmoid(s - a) * sigmoid(b - s) * (1 - exp(a - b)).
        log_above = _log_sigmoid(scores - bounds[levels])
        log_below = _log_sigmoid(bounds[levels + 1] - scores)
        n_interior = np.bincount(levels)[1:-1]
        gaps = steps[1:]
        loss = (
            l2 / 2 * weights @ weights
            - log_above.sum()
            - log_below.sum()
            - n_interior @ np.log(-np.expm1(-gaps))
        )

        lower_residual = -np.expm1(log_above)
        upper_residual = -np.expm1(log_below)
        threshold_grad = (
            np.bincount(levels, lower_residual)[1:]
            - np.bincount(levels, upper_residual)[:-1]
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1]
        step_grad[1:] = (
            step_grad[1:] + n_interior * np.exp(-gaps) / np.expm1(-gaps)
        ) * gaps
        return loss, np.append(
            l2 * weights + features.transposed_times(upper_residual - lower_residual),
            step_grad,
        )

    weights, steps = unpack_parameters(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_thresholds))
    )
    return weights, np.cumsum(steps)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise `objective` from the initial `point` using L-BFGS with a backtracking line search."""
    history, (loss, gradient) = deque(maxlen=20), objective(point)
    for _ in range(500):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        step = direction / max(1, np.abs(direction).max())
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if improvement <= 1e-11 * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return point
