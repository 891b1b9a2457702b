"""Projected L-BFGS optimizer for small models fitted on a bounded sample."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-6


def _compute_search_direction(
    gradient: np.ndarray, history: deque, free_mask: np.ndarray
) -> np.ndarray:
    """Compute the search direction for the free parameters with the L-BFGS two-loop recursion."""
    pairs = [(s * free_mask, y * free_mask) for s, y in history]
    pairs = [(s, y) for s, y in pairs if s @ y > 1e-12]
    direction, alphas = -gradient * free_mask, []
    if not pairs:
        return direction / max(np.abs(direction).max(), 1e-12)
    for s, y in reversed(pairs):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    s, y = pairs[-1]
    direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(pairs, reversed(alphas), strict=True):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    lowest: np.ndarray | float = -np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> np.ndarray:
    """Run projected L-BFGS until the relative loss decrease over ten steps is within ``tolerance``.

    ``objective`` returns the loss and its gradient. ``lowest`` is the lower bound on the
    parameters. Warns if ``max_steps`` is reached before convergence.
    """
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    losses = deque([loss], maxlen=_HISTORY_SIZE + 1)
    for _ in range(max_steps):
        direction = _compute_search_direction(
            gradient, history, (params > lowest) | (gradient < 0)
        )
        step_size = 1.0
        while step_size >= _MIN_STEP_SIZE:
            trial_params = np.maximum(params + step_size * direction, lowest)
            trial_loss, trial_gradient = objective(trial_params)
            if trial_loss < loss + 1e-4 * min(gradient @ (trial_params - params), 0):
                break
            step_size /= 3
        else:
            if not history:
                return params
            history.clear()
            continue
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
        losses.append(loss)
        if len(losses) > _HISTORY_SIZE and losses[0] - loss <= tolerance * max(
            abs(loss), 1
        ):
            return params
    warnings.warn(f"The fit had not converged after {max_steps} steps", stacklevel=2)
    return params
