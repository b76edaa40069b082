"""A multilayer perceptron classifier with ReLU layers and a softmax output, trained by distributed full-batch Adam."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame

from fitloom.model import Model, ModelError, split_parameters
from fitloom.operators.arrow import map_vectors
from fitloom.operators.descent import (
    Objective,
    Penalty,
    Reparameterization,
    run_gradient_descent,
)
from fitloom.operators.optimisers import Adam, PlateauDetector
from fitloom.operators.scaling import Scaler

# Scaling is folded into the first layer unless a feature's |offset / spread| exceeds this, which would lose precision.
MAX_FOLDED_OFFSET = 100


@dataclass(frozen=True, eq=False)
class ReluNetwork(Model):
    """A dense network. ``widths`` lists layer sizes from input to output; ``parameters`` holds the flattened matrices.

    Each layer's matrix has a row per input and a column per unit, plus a final row of biases.
    """

    widths: np.ndarray
    parameters: np.ndarray

    SHAPES = {"widths": ("layers",), "parameters": ("numbers",)}

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(self.widths) < 2 or (self.widths < 1).any() or (self.widths % 1).any():
            raise ModelError(
                f"{self.widths.tolist()} are not the widths of two or more layers"
            )
        if sum(map(math.prod, self.matrix_shapes)) != len(self.parameters):
            raise ModelError(
                f"{len(self.parameters)} parameters don't fit the widths {self.widths.tolist()}"
            )

    @classmethod
    def untrained(cls, widths: Sequence[int], seed: int | None = None) -> ReluNetwork:
        """Initialise Glorot-uniform parameters, hashed from ``'[<seed>:]<layer>:<input>:<unit>'`` for portability."""
        prefix = "" if seed is None else f"{seed}:"
        parameters = []
        for layer, (fan_in, fan_out) in enumerate(pairwise(widths), 1):
            hash_keys = (
                f"{prefix}{layer}:{row}:{unit}".encode()
                for row, unit in np.ndindex(fan_in + 1, fan_out)
            )
            draws = (
                np.array(
                    [int(hashlib.md5(key).hexdigest()[:8], 16) for key in hash_keys]
                )
                / 2**32
            )
            parameters += ((2 * draws - 1) * math.sqrt(6 / (fan_in + fan_out))).tolist()
        return cls(widths, parameters)

    @property
    def matrix_shapes(self) -> list[tuple[int, int]]:
        return [
            (int(fan_in) + 1, int(fan_out)) for fan_in, fan_out in pairwise(self.widths)
        ]

    @property
    def sizes(self) -> dict[str, int]:
        return {
            **super().sizes,
            "inputs": int(self.widths[0]),
            "outputs": int(self.widths[-1]),
        }

    def classify(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        layers = split_parameters(self.parameters, self.matrix_shapes)
        # Multiply each row separately so equal rows give bitwise-identical results at any position in a batch.
        log_probs = _forward(layers, vectors[:, :, None])[1][:, :, 0]
        return {
            "predicted": log_probs.argmax(axis=1),
            "probability": np.exp(log_probs.max(axis=1)),
        }

    def prediction(self, vector: Column | str) -> Column:
        """Return a struct of the most probable class (lowest on ties) and its probability; null for invalid vectors."""
        return map_vectors(
            vector,
            self.sizes["inputs"],
            self.classify,
            "predicted int, probability double",
        )

    def objective(self) -> Objective:
        """Return a function that computes the summed cross-entropy and its gradient by backpropagation."""
        shapes = self.matrix_shapes

        def backpropagate(parameters: np.ndarray, x: np.ndarray, classes: np.ndarray):
            layers = split_parameters(parameters, shapes)
            activations, log_probs = _forward(layers, x.T)
            one_hot = classes == np.arange(len(log_probs))[:, None]
            if np.count_nonzero(one_hot) != len(classes):
                raise ValueError(
                    f"labels must be whole numbers from 0 to {len(log_probs) - 1}"
                )
            error, gradients = np.exp(log_probs) - one_hot, []
            for depth in reversed(range(len(layers))):
                gradients[:0] = (activations[depth] @ error.T).ravel(), error.sum(
                    axis=1
                )
                if depth:
                    error = (layers[depth][:-1] @ error) * (activations[depth] > 0)
            return -log_probs[one_hot].sum(), np.concatenate(gradients)

        return backpropagate

    def folded_scaling(self, scaler: Scaler) -> Reparameterization:
        """Fold feature scaling into the first layer so that ``objective`` can run on unscaled rows."""
        shape = self.matrix_shapes[0]
        factor = scaler.factor[:, None]

        def get_first_layer(flat_values: np.ndarray) -> np.ndarray:
            return flat_values[: math.prod(shape)].reshape(shape)

        def fold_parameters(parameters: np.ndarray) -> np.ndarray:
            layer = get_first_layer(folded := parameters.copy())
            layer[:-1] *= factor
            layer[-1] -= scaler.offset @ layer[:-1]
            return folded

        def unfold_gradient(gradient: np.ndarray) -> np.ndarray:
            layer_gradient = get_first_layer(unfolded := gradient.copy())
            layer_gradient[:-1] = (
                layer_gradient[:-1] - np.outer(scaler.offset, layer_gradient[-1])
            ) * factor
            return unfolded

        return fold_parameters, unfold_gradient

    def weight_penalty(self, l2: float) -> Penalty:
        """Return the L2 penalty function: ``l2 / 2`` times the sum of squared weights, excluding biases."""
        is_weight = np.concatenate(
            [
                np.arange(rows * units) < (rows - 1) * units
                for rows, units in self.matrix_shapes
            ]
        )

        def compute_penalty(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights = parameters * is_weight
            return l2 / 2 * (weights @ weights), l2 * weights

        return compute_penalty


def _forward(
    layers: Sequence[np.ndarray], x: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's inputs and the log probabilities, as [units, rows] so NumPy vectorises over the long axis."""
    activations = [x]
    for layer in layers[:-1]:
        activations.append(
            np.maximum(layer[:-1].T @ activations[-1] + layer[-1:].T, 0.0)
        )
    logits = layers[-1][:-1].T @ activations[-1] + layers[-1][-1:].T
    logits -= logits.max(axis=-2, keepdims=True)
    return activations, logits - np.log(np.exp(logits).sum(axis=-2, keepdims=True))


@dataclass(frozen=True)
class NetworkTrainingConfig:
    """Hyperparameters, including ``hidden`` layer sizes and stopping criteria. ``l2`` is divided by the row count."""

    hidden: Sequence[int] = (10, 10)
    max_epochs: int = 1000
    rate: float = Adam.rate
    l2: float = 1e-4
    tolerance: float = PlateauDetector.tolerance
    patience: int = PlateauDetector.patience
    seed: int | None = None

    def fit(
        self,
        df: DataFrame,
        vector: Column | str,
        label: Column | str,
        inputs: int,
        classes: int,
        scaler: Scaler | None = None,
    ) -> NetworkFit:
        """Run one full-batch step per epoch until the loss plateaus or ``max_epochs`` is reached.

        With a ``scaler``, the network trains on scaled vectors. When the scaling can be folded into the
        first layer, they are cached unscaled, so pixel values still take one byte each.
        """
        network = ReluNetwork.untrained([inputs, *self.hidden, classes], self.seed)
        options = {
            "penalty": network.weight_penalty(self.l2),
            "plateau": PlateauDetector(self.tolerance, self.patience),
        }
        if scaler and np.abs(scaler.offset * scaler.factor).max() > MAX_FOLDED_OFFSET:
            vector = scaler.scaled_vector(vector)
        elif scaler:
            options["substitution"] = network.folded_scaling(scaler)
        adam = Adam(self.rate)
        result = run_gradient_descent(
            df,
            [vector],
            label,
            network.objective(),
            network.parameters,
            adam,
            self.max_epochs,
            **options,
        )
        return NetworkFit(ReluNetwork(network.widths, result.parameters), result.losses)


@dataclass(frozen=True)
class NetworkFit:
    """Training result. ``losses`` holds each epoch's regularised loss before the update."""

    network: ReluNetwork
    losses: np.ndarray

    def report(self) -> dict[str, Any]:
        return {
            "layers": self.network.widths.astype(int).tolist(),
            "n_layers": len(self.network.widths),
            "iterations": len(self.losses),
            "final_loss": float(self.losses[-1]),
            "output_activation": "softmax",
        }
