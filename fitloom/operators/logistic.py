"""Logistic regression: scoring, the cross-entropy objective and a Newton solver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from fitloom.functions.numeric import PROBABILITY_EPSILON, affine, sigmoid
from fitloom.model import Model
from fitloom.operators.blocks import CachedBlocks, add_each


@dataclass(frozen=True, eq=False)
class LogisticModel(Model):
    """Predicts the probability of class 1 as ``sigmoid(dot((x, 1), beta))``. The last coefficient is the intercept."""

    beta: np.ndarray

    SHAPES = {"beta": ("coefficients",)}

    @classmethod
    def random(cls, num_features: int, seed: int) -> LogisticModel:
        """Initialise a model with standard normal coefficients."""
        return cls(np.random.default_rng(seed).standard_normal(num_features + 1))

    def probability(self, features: Sequence[str]) -> Column:
        return sigmoid(affine(features, self.beta[:-1], self.beta[-1]))


@dataclass(frozen=True)
class LogisticFit:
    model: LogisticModel
    objective: float
    rows: int


def cross_entropy_objective(beta: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Return the summed cross-entropy and its gradient for 0/1 labels. A 2-D ``beta`` holds one model per row."""
    # Reuse one buffer for the log odds, the probabilities and the losses, so it stays in the CPU cache.
    buffer = -beta[..., :-1] @ x.T - beta[..., -1:].astype(np.float64)
    with np.errstate(over="ignore"):
        np.exp(buffer, out=buffer)
    buffer += 1
    error = np.divide(1, buffer, out=buffer) - y
    gradient = np.concatenate([error @ x, error.sum(axis=-1, keepdims=True)], axis=-1)
    buffer.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON, out=buffer)
    buffer -= 1 - y
    return -np.log(np.abs(buffer, out=buffer), out=buffer).sum(axis=-1), gradient


def fit_logistic_newton(
    df: DataFrame,
    features: Sequence[str],
    label: Column | str,
    penalties: Sequence[float] = (0.0,),
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> list[LogisticFit]:
    """Fit one model per penalty, minimising mean cross-entropy plus ``penalty * sum(beta**2)``, intercept included.

    Newton's method takes about ten passes to bring every gradient component within ``tolerance`` of zero.
    """
    with CachedBlocks(df, [*features, label]) as blocks:
        return [
            _solve_newton(
                blocks, np.zeros(len(features) + 1), l2, tolerance, max_passes
            )
            for l2 in penalties
        ]


def _solve_newton(
    blocks: CachedBlocks, beta: np.ndarray, l2: float, tolerance: float, max_passes: int
) -> LogisticFit:
    best_objective, step = np.inf, np.zeros_like(beta)
    for _ in range(max_passes):
        candidate = beta - step
        loss, gradient, hessian = (
            total / blocks.count
            for total in blocks.summarize(
                _gradient_hessian_aggregator(candidate), add_each
            )
        )
        objective = loss + l2 * candidate @ candidate
        gradient = gradient + 2 * l2 * candidate
        if np.abs(gradient).max() <= tolerance:
            return LogisticFit(LogisticModel(candidate), float(objective), blocks.count)
        if objective > best_objective + 1e-13:
            step = step / 2
        else:
            beta, best_objective = candidate, objective
            step = np.linalg.lstsq(
                hessian + 2 * l2 * np.eye(len(beta)), gradient, rcond=1e-14
            )[0]
    raise ArithmeticError(f"the logistic fit did not converge in {max_passes} passes")


def _gradient_hessian_aggregator(beta: np.ndarray):
    def aggregate_block(block: np.ndarray):
        x = np.column_stack([block[:, :-1], np.ones(len(block))])
        y = block[:, -1]
        log_odds = x @ beta
        softplus = np.logaddexp(0.0, log_odds)
        probability = np.exp(log_odds - softplus)
        complement = np.exp(-softplus)
        return (
            (softplus - y * log_odds).sum(),
            (probability - y) @ x,
            (x.T * (probability * complement)) @ x,
        )

    return aggregate_block
