"""Logistic regression on a small sparse matrix, for classifier chains that need many fast fits."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Fixed intercept. With no training examples, a model predicts a probability of about 2%.
PRIOR_LOG_ODDS = -4.0

_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.row, self.value * weights[self.column], self.height)

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a copy with a dense column appended."""
        return SparseMatrix(
            np.append(self.row, np.arange(self.height)),
            np.append(self.column, np.full(self.height, self.width)),
            np.append(self.value, values),
            self.height,
            self.width + 1,
        )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert linear scores to probabilities, using the prior log odds as the intercept."""
    return np.exp(-np.logaddexp(0, -(scores + PRIOR_LOG_ODDS)))


def fit_logistic(
    rows: SparseMatrix,
    marks: np.ndarray,
    counted: np.ndarray,
    usable: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit L2-regularised weights to 0/1 labels, using the ``counted`` rows and ``usable`` columns."""
    mask = counted[rows.row] & usable[rows.column]
    features = SparseMatrix(
        rows.row[mask], rows.column[mask], rows.value[mask], rows.height, rows.width
    )

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.times(weights)
        log_odds = scores + PRIOR_LOG_ODDS
        loss = np.sum(np.logaddexp(0, log_odds) - marks * log_odds, where=counted)
        residuals = sigmoid(scores) - marks
        grad = np.bincount(
            features.column, features.value * residuals[features.row], features.width
        )
        return loss + penalty / 2 * weights @ weights, grad + penalty * weights

    return _minimize(loss_and_grad, np.zeros(rows.width))


def _minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    loss, grad = loss_and_grad(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad / (delta_grad @ delta_grad))
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        if -grad @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := loss_and_grad(x + step))[0] > loss + grad @ step / 1000:
            step = step / 2
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x
