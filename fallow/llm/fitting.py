"""Numerical routines for fitting small models on size-limited labelled samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps weights to (loss, gradient), where the gradient has the same shape as the weights.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def minimize(
    objective: Objective,
    initial_weights: np.ndarray,
    steps: int = 80,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex loss using L-BFGS with a backtracking line search."""
    weights = initial_weights
    history = deque(maxlen=8)
    loss, gradient = objective(weights)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        slope = np.vdot(gradient, direction)
        if -slope <= tolerance * max(1.0, abs(loss)):
            break
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(weights + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * slope:
                break
        else:
            break
        weight_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if np.vdot(weight_delta, grad_delta) > 0:
            history.append((weight_delta, grad_delta))
        weights = weights + weight_delta
        loss = new_loss
        gradient = new_gradient
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(weight_delta, result) / np.vdot(weight_delta, grad_delta))
        result -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    result *= np.vdot(weight_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
    for (weight_delta, grad_delta), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (
            alpha - np.vdot(grad_delta, result) / np.vdot(weight_delta, grad_delta)
        ) * weight_delta
    return result
