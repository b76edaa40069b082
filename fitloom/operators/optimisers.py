"""Parameter update rules and early stopping for gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class OptimiserState(NamedTuple):
    """Parameters, step count and, for optimisers that use them, moving averages of the gradient and its square."""

    parameters: np.ndarray
    steps: int = 0
    first_moment: np.ndarray | float = 0.0
    second_moment: np.ndarray | float = 0.0

    def require_finite(self) -> None:
        if not np.isfinite(self.parameters).all():
            raise ArithmeticError(
                f"step {self.steps - 1} diverged; lower the rate or scale the features"
            )


@dataclass(frozen=True)
class StepDecayDescent:
    """Gradient descent with a step decay schedule.

    The learning rate is multiplied by ``decay`` once per ``every`` steps, down to a minimum of 1% of ``rate``.
    """

    rate: float | np.ndarray
    decay: float = 1.0
    every: int = 1

    def at(self, step: int | np.ndarray) -> float | np.ndarray:
        """Return the learning rate at a zero-based step."""
        return np.maximum(
            self.rate / 100, self.rate * self.decay ** (step // self.every)
        )

    def step(self, state: OptimiserState, gradient: np.ndarray) -> OptimiserState:
        return OptimiserState(
            state.parameters - self.at(state.steps) * gradient, state.steps + 1
        )


@dataclass(frozen=True)
class Adam:
    """The Adam optimiser (Kingma and Ba, ICLR 2015), with bias-corrected moments."""

    rate: float = 0.001
    first_decay: float = 0.9
    second_decay: float = 0.999
    epsilon: float = 1e-8

    def step(self, state: OptimiserState, gradient: np.ndarray) -> OptimiserState:
        steps = state.steps + 1
        m = self.first_decay * state.first_moment + (1 - self.first_decay) * gradient
        v = (
            self.second_decay * state.second_moment
            + (1 - self.second_decay) * gradient**2
        )
        m_hat = m / (1 - self.first_decay**steps)
        denominator = np.sqrt(v / (1 - self.second_decay**steps)) + self.epsilon
        return OptimiserState(
            state.parameters - self.rate * m_hat / denominator, steps, m, v
        )


Optimiser = StepDecayDescent | Adam


@dataclass(frozen=True)
class PlateauDetector:
    """Detects when more than ``patience`` consecutive steps fail to improve the best loss by ``tolerance``."""

    tolerance: float = 1e-4
    patience: int = 10

    def is_reached(self, losses: Sequence[float]) -> bool:
        no_improvement = (
            np.asarray(losses[1:]) > np.minimum.accumulate(losses)[:-1] - self.tolerance
        )
        return len(no_improvement) > self.patience and bool(
            no_improvement[-self.patience - 1 :].all()
        )
