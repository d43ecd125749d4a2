"""The Adam optimiser (Kingma and Ba, 2015), used to fit small models on sampled data."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class Adam:
    """Updates named parameter arrays in place, with ``rate`` as the learning rate."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimisation step using ``gradients``."""
        self._steps += 1
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            param = self._parameters[name]
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
