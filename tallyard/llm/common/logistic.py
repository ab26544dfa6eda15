"""Logistic regression and probability calibration, for training samples of bounded size."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Hold out every Nth training row for probability calibration.
CALIBRATION_STRIDE = 4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def select_calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the calibration holdout rows, stratified by class."""
    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    return rank_in_class % CALIBRATION_STRIDE == 0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format. Supports ``matrix @ vector`` and ``vector @ matrix``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | None = None,
) -> LinearModel:
    """Minimise the weighted log loss plus an L2 penalty of ``ridge / 2`` times the squared weights.

    With fewer than two distinct targets, return an intercept-only model that predicts the smoothed
    target mean, or 0.5 if there are no targets.
    """
    sample_weights = np.ones(len(targets)) if sample_weights is None else sample_weights
    if len(np.unique(targets[sample_weights > 0])) < 2:
        odds = (sample_weights @ targets + 1) / (sample_weights @ (1 - targets) + 1)
        return LinearModel(np.zeros(features.shape[1]), float(np.log(odds)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features @ weights + params[-1]
        loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        residuals = sample_weights * (sigmoid(margins) - targets)
        gradient = np.append(residuals @ features + ridge * weights, residuals.sum())
        return loss + ridge / 2 * weights @ weights, gradient

    best_params = _minimize_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return LinearModel(best_params[:-1], float(best_params[-1]))


def fit_platt(
    scores: np.ndarray, labels: np.ndarray, ridge: float = 1e-3
) -> LinearModel:
    """Fit Platt scaling: a logistic regression of smoothed labels on the score columns.

    If either class is missing, return a model that treats the scores as log-odds and sums them.
    """
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    if not num_pos or not num_neg:
        return LinearModel(np.ones(scores.shape[1]), 0.0)
    return fit_logistic(
        scores,
        np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)),
        ridge,
    )


def fit_calibrated(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray,
) -> LinearModel:
    """Fit on the rows with positive weight, then calibrate on the zero-weight holdout rows."""
    model = fit_logistic(features, labels, ridge, sample_weights)
    holdout_mask = sample_weights == 0
    calibrator = fit_platt(
        model.margins(features)[holdout_mask, None], labels[holdout_mask]
    )
    return LinearModel(
        model.weights * calibrator.weights[0],
        model.bias * calibrator.weights[0] + calibrator.bias,
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS until relative improvement is below ``tolerance``."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    while True:
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-12:
            step = step / 2
        params = params + step
        if not loss - trial[0] > tolerance * max(loss, 1):
            return params
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        loss, gradient = trial


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over recent parameter and gradient deltas."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step = step + param_delta * (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        )
    return step
