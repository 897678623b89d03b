"""FTRL-proximal logistic regression.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer and its hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where n is the sum of squared
    gradients. A weight is exactly zero until its accumulated gradient exceeds ``l1`` in magnitude.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0

    def fit(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray, int]], n_features: int
    ) -> np.ndarray:
        """Train for one epoch and return the weights.

        Each example is a tuple of distinct feature indices, their values and a label.
        """
        z, n = np.zeros(n_features), np.zeros(n_features)
        for features, values, label in examples:
            active_z = z.take(features)
            active_n = n.take(features)
            sqrt_n = np.sqrt(active_n)
            weights = self._weights(active_z, sqrt_n)
            gradient = (sigmoid(weights @ values) - label) * values
            active_n += gradient**2
            sigma = (np.sqrt(active_n) - sqrt_n) / self.alpha
            z[features] = active_z + gradient - sigma * weights
            n[features] = active_n
        return self._weights(z, np.sqrt(n))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)
