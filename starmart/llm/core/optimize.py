"""Numerical optimization for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
MIN_STEP_SIZE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a (loss, gradient) objective with L-BFGS from zero until the relative improvement is within `tolerance`."""
    weights = np.zeros(n_params)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(weights)
    while True:
        direction = -_apply_inverse_hessian(gradient, history)
        step = 1.0
        while not (trial := objective(weights + step * direction))[
            0
        ] <= loss + 1e-4 * step * (gradient @ direction):
            step /= 3
            if step < MIN_STEP_SIZE:
                return weights
        weight_delta = step * direction
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        if weight_delta @ grad_delta > 0:
            history.append((weight_delta, grad_delta))
        weights, (loss, gradient) = weights + weight_delta, trial
        if improvement <= tolerance * max(loss, 1):
            return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append((weight_delta @ result) / (weight_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    result *= (weight_delta @ grad_delta) / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        result += (
            alphas.pop() - (grad_delta @ result) / (weight_delta @ grad_delta)
        ) * weight_delta
    return result


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
