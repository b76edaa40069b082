"""Linear regression: scoring, gradients and the closed-form ridge solution."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from fitloom.functions.numeric import affine
from fitloom.model import Model
from fitloom.operators.descent import Objective, total_gradient
from fitloom.operators.moments import Moments

# Maps (predictions, targets) to one value per row.
RowFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """Linear model that predicts ``dot(x, weight) + bias``."""

    weight: np.ndarray
    bias: np.ndarray

    SHAPES = {"weight": ("features",), "bias": (1,)}

    @classmethod
    def random(cls, num_features: int, seed: int) -> LinearModel:
        """Initialise a model with standard normal weights and zero bias."""
        return cls(np.random.default_rng(seed).standard_normal(num_features), [0.0])

    def prediction(self, features: Sequence[str]) -> Column:
        return affine(features, self.weight, self.bias[0])


@dataclass(frozen=True, eq=False)
class MultiLinearModel(Model):
    """Multi-output linear model that predicts ``x @ weight + bias``."""

    weight: np.ndarray
    bias: np.ndarray

    SHAPES = {"weight": ("features", "outputs"), "bias": ("outputs",)}

    def predictions(self, features: Sequence[str]) -> list[Column]:
        return [
            affine(features, weights, bias)
            for weights, bias in zip(self.weight.T, self.bias)
        ]


class FitMetrics(NamedTuple):
    """Goodness-of-fit metrics. A metric is None if the input is empty or its denominator is zero."""

    mse: float | None = None
    mean_prediction: float | None = None
    relative_error: float | None = None
    r2: float | None = None


def solve_ridge(moments: Moments, l2: float) -> LinearModel | None:
    """Minimise ``mean(error**2) + l2 * sum(weight**2)``, given the moments of the features followed by the target.

    Returns the minimum-norm solution if the optimum is not unique, or None if the input is empty.
    """
    if not moments.n:
        return None
    covariance = moments.covariance()
    regularised_cov = covariance[:-1, :-1] + l2 * np.eye(len(covariance) - 1)
    weight = np.linalg.lstsq(regularised_cov, covariance[:-1, -1], rcond=1e-12)[0]
    return LinearModel(weight, [moments.mean[-1] - moments.mean[:-1] @ weight])


def compute_fit_metrics(model: LinearModel | None, moments: Moments) -> FitMetrics:
    """Evaluate a model from ``moments`` alone, so a hyperparameter search needs no extra pass over the data."""
    if model is None or not moments.n:
        return FitMetrics()
    covariance = moments.covariance()
    mean_target = float(moments.mean[-1])
    mean_prediction = float(moments.mean[:-1] @ model.weight + model.bias[0])
    contrast = np.append(model.weight, -1.0)
    mse = (
        max(0.0, float(contrast @ covariance @ contrast))
        + (mean_prediction - mean_target) ** 2
    )
    return FitMetrics(
        mse,
        mean_prediction,
        abs(mean_prediction - mean_target) / mean_target if mean_target else None,
        1 - mse / float(covariance[-1, -1]) if covariance[-1, -1] else None,
    )


def linear_objective(loss_fn: RowFunction, gradient_fn: RowFunction) -> Objective:
    """Build a linear model's objective from a per-row loss and its derivative with respect to the prediction."""

    def objective(parameters: np.ndarray, x: np.ndarray, y: np.ndarray):
        predictions = x @ parameters[:-1] + parameters[-1]
        losses = np.asarray(loss_fn(predictions, y))
        gradients = np.asarray(gradient_fn(predictions, y))
        if not losses.shape == gradients.shape == y.shape:
            raise ValueError(
                "the loss and its gradient must each give one number per row"
            )
        return losses.sum(), np.append(gradients @ x, gradients.sum())

    return objective


def ridge_gradient(
    df: DataFrame, features: Sequence[str], target: str, model: LinearModel, l2: float
) -> tuple[int, float | None, np.ndarray]:
    """Return the row count, the mean squared error (MSE), and the gradient of the L2-regularised MSE."""
    squared_error = linear_objective(
        lambda p, y: (p - y) ** 2, lambda p, y: 2 * (p - y)
    )
    n, loss, gradient = total_gradient(
        df, features, target, squared_error, model.flatten()
    )
    return (
        n,
        loss / n if n else None,
        gradient / max(1, n) + 2 * l2 * np.append(model.weight, 0.0),
    )
