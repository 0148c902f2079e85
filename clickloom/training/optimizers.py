"""Optimizers. Each updates the given weights and moments in place from the gradient of a batch's mean loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from clickloom.settings import storable


@storable
@dataclass(frozen=True)
class GradientDescent:
    """SGD with inverse time decay of the learning rate: ``rate / (1 + decay * (step - 1))``."""

    rate: float = 1.0
    decay: float = 0.0
    moment_count: ClassVar[int] = 0

    def rate_at(self, step: int) -> float:
        return self.rate / (1 + self.decay * (step - 1))

    def update(
        self,
        weights: np.ndarray,
        moments: np.ndarray,
        gradient: np.ndarray,
        step: int,
        rows: int,
    ) -> None:
        weights -= self.rate_at(step) * gradient


@storable
@dataclass(frozen=True)
class Adam(GradientDescent):
    """Adam (Kingma and Ba 2015). Embedding rows are updated lazily, only in steps that use them."""

    rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    moment_count: ClassVar[int] = 2

    def update(
        self,
        weights: np.ndarray,
        moments: np.ndarray,
        gradient: np.ndarray,
        step: int,
        rows: int,
    ) -> None:
        first_moment = moments[:, : weights.shape[1]]
        second_moment = moments[:, weights.shape[1] :]
        first_moment += (1 - self.beta1) * (gradient - first_moment)
        second_moment += (1 - self.beta2) * (gradient * gradient - second_moment)
        denominator = (
            np.sqrt(second_moment * (1 / (1 - self.beta2**step))) + self.epsilon
        )
        weights -= (
            self.rate_at(step) / (1 - self.beta1**step) * first_moment / denominator
        )


@storable
@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al. 2013), for sparse linear weights.

    As in the paper, it uses per-sample gradients, so its hyperparameters do not depend on the batch size.
    """

    rate: float = 0.2
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.001
    moment_count: ClassVar[int] = 2

    def update(
        self,
        weights: np.ndarray,
        moments: np.ndarray,
        gradient: np.ndarray,
        step: int,
        rows: int,
    ) -> None:
        linear = moments[:, : weights.shape[1]]
        sum_squares = moments[:, weights.shape[1] :]
        gradient = gradient * rows
        # The inverse learning rate is zero before the first step, so a nonzero initial weight becomes the proximal centre.
        prev_inverse_rate = (
            (sum_squares > 0) * (self.beta + np.sqrt(sum_squares)) / self.rate
        )
        sum_squares += np.maximum(gradient * gradient, np.finfo(sum_squares.dtype).tiny)
        inverse_rate = (self.beta + np.sqrt(sum_squares)) / self.rate
        linear += gradient - (inverse_rate - prev_inverse_rate) * weights
        weights[:] = (np.clip(linear, -self.l1, self.l1) - linear) / (
            inverse_rate + self.l2
        )


Optimizer = GradientDescent | Adam | Ftrl
