"""Optimizers for training the package's small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    matvec: LinearMap,
    rmatvec: LinearMap,
    labels: np.ndarray,
    penalty: float | np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize the summed logistic loss plus the L2 term `sum(penalty / 2 * weights**2)`.

    The design matrix X is passed as two functions, `matvec` (X @ weights) and `rmatvec` (X.T @ residuals),
    so it may be sparse or implicit.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matvec(weights)
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + 0.5 * (
            penalty * weights**2
        ).sum()
        return loss, rmatvec(sigmoid(logits) - labels) + penalty * weights

    return _minimize_lbfgs(objective, np.zeros(len(rmatvec(np.zeros(len(labels))))))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=10)
    for _ in range(200):
        direction = _descent_direction(gradient, history)
        for step in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(point + step * direction)
            if new_loss <= loss + 1e-4 * step * (gradient @ direction):
                break
        if loss - new_loss <= 1e-6 * loss:
            break
        history.append((step * direction, new_gradient - gradient))
        point = point + step * direction
        loss = new_loss
        gradient = new_gradient
    return point


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(point_delta @ direction / (point_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    point_delta, grad_delta = history[-1]
    direction = direction * (point_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (point_delta @ grad_delta))
            * point_delta
        )
    return direction


class Adagrad:
    """In-place gradient descent with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float):
        self.weights = weights
        self.rate = rate
        self.squares = np.full_like(weights, damping)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the weights."""
        self.squares += gradient * gradient
        self.weights -= self.rate * gradient / np.sqrt(self.squares)


class Rprop:
    """In-place full-batch descent with per-weight step sizes that grow while the gradient keeps its sign."""

    def __init__(self, weights: np.ndarray, first_step: float, max_step: float):
        self.weights = weights
        self.max_step = max_step
        self.steps = np.full_like(weights, first_step)
        self.signs = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update, skipping weights whose gradient just changed sign after an overshoot."""
        sign_product = np.sign(gradient) * self.signs
        self.steps = np.minimum(
            self.steps * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            self.max_step,
        )
        self.signs = np.sign(gradient) * (sign_product >= 0)
        self.weights -= self.signs * self.steps
