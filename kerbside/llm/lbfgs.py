"""Limited-memory BFGS for objectives where each evaluation may require a full table scan."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 20
# Armijo condition: accept a step that achieves at least this fraction of the predicted decrease.
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    evaluations: int,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimise ``objective`` starting from ``point``, calling it at most ``evaluations`` times.

    The objective returns its value and gradient. Stops early once a step's predicted decrease is
    within ``tolerance``.
    """
    (value, grad), history = objective(point), deque(maxlen=_HISTORY_SIZE)
    step = -grad / max(np.linalg.norm(grad), tolerance)
    for _ in range(evaluations - 1):
        if (predicted_decrease := -(grad @ step)) <= tolerance:
            break
        new_value, new_grad = objective(point + step)
        if value - new_value < _SUFFICIENT_DECREASE * predicted_decrease:
            step = step / 3
            continue
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        point = point + step
        value = new_value
        grad = new_grad
        step = -_apply_inverse_hessian(grad, history) if history else 2 * step
    return point


def _apply_inverse_hessian(grad: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ grad) / (step @ grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (alpha - (grad_delta @ grad) / (step @ grad_delta))
    return grad
