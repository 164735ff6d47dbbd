"""The Adam optimizer (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Gradient descent with per-weight learning rates. ``floor`` (epsilon) damps tiny gradients."""

    def __init__(self, weights: np.ndarray, learning_rate: float, floor: float = 1e-8):
        self._rate = learning_rate
        self._floor = floor
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one descent step to ``weights`` in place, using ``gradient``."""
        self._steps += 1
        self._mean += (1 - _FIRST_MOMENT_DECAY) * (gradient - self._mean)
        self._square += (1 - _SECOND_MOMENT_DECAY) * (
            gradient * gradient - self._square
        )
        scale = (
            np.sqrt(self._square * (1 / (1 - _SECOND_MOMENT_DECAY**self._steps)))
            + self._floor
        )
        weights -= (
            self._rate / (1 - _FIRST_MOMENT_DECAY**self._steps) * self._mean / scale
        )
