"""Adam optimizer (Kingma and Ba, 2015) for the models trained in this package."""

import numpy as np


class Adam:
    """Adam optimizer that updates a flat weight array in place.

    ``memory`` is the second-moment decay rate (beta2), and ``floor`` is epsilon.
    """

    def __init__(self, weights: np.ndarray, memory: float = 0.99, floor: float = 1e-8):
        self._weights = weights
        self._memory = memory
        self._floor = floor
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += (1 - self._memory) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - self._memory**self._steps)) + self._floor
        )
        self._weights -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / denominator
        )
