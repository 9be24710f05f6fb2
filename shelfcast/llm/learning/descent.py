"""Logistic loss and a limited-memory BFGS (L-BFGS) optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 6
TOLERANCE = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -margins))


def prior_margin(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the prior log-odds of label 1, smoothed to be finite for single-class input and 0 for empty input."""
    return float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))


def logistic_loss(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total weighted logistic loss and its gradient with respect to the margins."""
    return weights @ (np.logaddexp(0.0, margins) - labels * margins), weights * (
        sigmoid(margins) - labels
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
    convex: bool = True,
) -> np.ndarray:
    """Run up to ``steps`` L-BFGS iterations starting from ``params``. ``objective`` returns the loss and its gradient.

    Negligible improvement triggers early stopping only if ``convex``; otherwise a step may be escaping a saddle point.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_newton_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while (
            new_loss > loss + 1e-4 * (gradient @ step)
            and np.abs(step).max() > TOLERANCE
        ):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        converged = loss - new_loss <= TOLERANCE * loss and len(history) != 1
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged and convex:
            break
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
