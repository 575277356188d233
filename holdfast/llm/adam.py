"""The Adam optimiser (Kingma and Ba, 2015) for named NumPy arrays."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class Adam:
    """Updates ``weights`` in place. ``rates`` maps each array's name to its learning rate."""

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        rates: Mapping[str, float],
        epsilon: float = 1e-8,
    ):
        self.weights = weights
        self.rates = rates
        self.epsilon = epsilon
        self.steps = 0
        self.moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], lr_scale: float = 1.0) -> None:
        """Perform one optimisation step, with the learning rates multiplied by ``lr_scale``."""
        self.steps += 1
        bias_corrected_scale = (
            lr_scale * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            self.weights[name][...] -= (
                self.rates[name]
                * bias_corrected_scale
                * exp_avg
                / (np.sqrt(exp_avg_sq) + self.epsilon)
            )
