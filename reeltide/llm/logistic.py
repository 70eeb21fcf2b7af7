"""Logistic regression on label counts that Spark has already aggregated to a bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 50
_HALVINGS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def probability(log_odds: Column) -> Column:
    """Apply :func:`sigmoid` to a Spark column."""
    return 0.5 + 0.5 * tanh(0.5 * log_odds)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        squared_error = residual @ residual
        if squared_error <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step = squared_error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + residual @ residual / squared_error * direction
    return solution


def fit_logistic(
    features: SparseMatrix, positives: np.ndarray, negatives: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and intercept with a ridge (L2) ``penalty``, given each row's label counts.

    The intercept is also lightly regularised, so the fit stays finite with a single class or no data.
    """
    ridge = np.append(np.full(features.n_columns, penalty), 0.01)
    totals = positives + negatives

    def forward(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                features.rows, features.values * weights[features.columns], len(totals)
            )
            + weights[-1]
        )

    def backward(errors: np.ndarray) -> np.ndarray:
        column_sums = np.bincount(
            features.columns,
            features.values * errors[features.rows],
            features.n_columns,
        )
        return np.append(column_sums, errors.sum())

    def loss(weights: np.ndarray) -> float:
        log_odds = forward(weights)
        return (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + ridge @ weights**2 / 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(forward(weights))
        curvature = totals * probabilities * (1 - probabilities)
        neg_gradient = backward(positives - totals * probabilities) - ridge * weights
        return _solve_conjugate_gradient(
            lambda v: backward(curvature * forward(v)) + ridge * v, neg_gradient
        )

    fitted = np.zeros(features.n_columns + 1)
    for _ in range(_NEWTON_STEPS):
        step, loss_threshold = newton_step(fitted), loss(fitted) * (1 - 1e-7)
        candidates = (fitted + step / 2**halvings for halvings in range(_HALVINGS))
        accepted = next(
            (candidate for candidate in candidates if loss(candidate) < loss_threshold),
            None,
        )
        if accepted is None:
            break
        fitted = accepted
    return fitted[:-1], float(fitted[-1])
