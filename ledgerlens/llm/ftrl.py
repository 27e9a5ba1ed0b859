"""Follow-the-regularised-leader weights for sparse online learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class FtrlWeights:
    """Per-coordinate proximal updates with L1 and L2 penalties."""

    def __init__(self, size: int, alpha: float, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def at(self, where) -> np.ndarray:
        """Current weights of some coordinates."""
        z = self.z[where]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(self.n[where])) / self.alpha + self.l2)

    def update(self, where, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take one gradient at distinct coordinates whose weights were ``weights``."""
        n = self.n[where]
        grown = n + gradient * gradient
        self.z[where] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[where] = grown


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def training_order(n: int, least: int = 20_000) -> Iterator[int]:
    """Row numbers in a new random order for each pass: two passes, more if that is under ``least`` rows."""
    for epoch in range(min(max(2, -(-least // max(n, 1))), 40)):
        yield from np.random.default_rng(epoch).permutation(n)
