"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def optimise_with_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning ``rate`` linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * (1 - (step - 1) / steps) * bias_correction
        for weight, grad, m, v in zip(
            weights, grad_fn(), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
