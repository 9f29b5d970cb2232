"""Limited-memory BFGS (L-BFGS) optimizer for the convex losses of the small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    max_iter: int = 150,
) -> np.ndarray:
    """Return the weights that minimize ``loss_fn``, which must return the loss and its gradient."""
    weights = np.zeros(num_weights)
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        step = -_compute_lbfgs_direction(gradient, history)
        new_loss, new_gradient = loss_fn(weights + step)
        while (
            new_loss > loss + 1e-4 * (gradient @ step)
            and np.linalg.norm(step) > _TOLERANCE
        ):
            step = step / 2
            new_loss, new_gradient = loss_fn(weights + step)
        if loss - new_loss <= _TOLERANCE * abs(loss):
            break
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
