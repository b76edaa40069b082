"""Small dense neural networks, scored with generated JVM code and trained in distributed passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, exp, lit, log, when

from fitloom.functions.numeric import affine, first_true_index, relu, sigmoid
from fitloom.functions.tensors import assemble_vector, indexed_column_names
from fitloom.model import Model, split_parameters
from fitloom.operators.descent import Objective

# L-BFGS compares losses 20 iterations apart, so this stops training at an improvement of about 1e-4 per iteration.
MIN_IMPROVEMENT = 2e-3


def dense_layer(
    df: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    weights: np.ndarray,
    biases: np.ndarray,
    activation: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Add the columns ``activation(inputs @ weights + biases)``. ``weights`` has shape [inputs, outputs]."""
    units = zip(output_cols, weights.T, biases, strict=True)
    return df.withColumns(
        {
            name: activation(affine(input_cols, weight, bias))
            for name, weight, bias in units
        }
    )


@dataclass(frozen=True, eq=False)
class TwoLayerNetwork(Model):
    """Weights and biases of a network with one hidden layer."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    SHAPES = {
        "w1": ("inputs", "hidden"),
        "b1": ("hidden",),
        "w2": ("hidden", "outputs"),
        "b2": ("outputs",),
    }

    @classmethod
    def random(cls, num_inputs: int, hidden: int, num_outputs: int, seed: int) -> Self:
        """Initialise a network with standard normal weights and zero biases."""
        normal = np.random.default_rng(seed).standard_normal
        return cls(
            normal((num_inputs, hidden)),
            np.zeros(hidden),
            normal((hidden, num_outputs)),
            np.zeros(num_outputs),
        )


class SigmoidNetwork(TwoLayerNetwork):
    """Network with sigmoid hidden and output layers, trained on half the squared error against a one-hot target."""

    @property
    def output_columns(self) -> list[str]:
        return indexed_column_names("out_", len(self.b2))

    def forward(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add one ``out_<class>`` column per class. The outputs do not necessarily sum to 1."""
        hidden_cols = indexed_column_names("_hidden", len(self.b1))
        df = dense_layer(df, features, hidden_cols, self.w1, self.b1, sigmoid)
        return dense_layer(
            df, hidden_cols, self.output_columns, self.w2, self.b2, sigmoid
        ).drop(*hidden_cols)

    def first_confident(self) -> Column:
        """Return the first class whose output exceeds 0.5, or class 0 if none does. Call ``forward`` first."""
        outputs = [col(name) for name in self.output_columns]
        predicted_class = first_true_index([output > 0.5 for output in outputs])
        return when(outputs[0].isNotNull(), coalesce(predicted_class, lit(0)))

    def objective(self) -> Objective:
        """Build an objective that computes the summed loss and its gradient by backpropagation.

        Parameters use the same layout as ``flatten``.
        """
        layout = self.layout

        def backpropagate(parameters: np.ndarray, x: np.ndarray, classes: np.ndarray):
            w1, b1, w2, b2 = split_parameters(parameters, layout)
            # Activations have shape [units, rows], so every operation is vectorised along the long axis.
            with np.errstate(over="ignore"):
                hidden = 1 / (1 + np.exp(-w1.T @ x.T - b1[:, None]))
                output = 1 / (1 + np.exp(-w2.T @ hidden - b2[:, None]))
            error = output - (classes == np.arange(len(b2))[:, None])
            output_delta = error * output * (1 - output)
            hidden_delta = (w2 @ output_delta) * hidden * (1 - hidden)
            grads = [
                (hidden_delta @ x).T,
                hidden_delta.sum(axis=1),
                hidden @ output_delta.T,
                output_delta.sum(axis=1),
            ]
            return np.vdot(error, error) / 2, np.concatenate(
                [grad.ravel() for grad in grads]
            )

        return backpropagate


class PolicyNetwork(TwoLayerNetwork):
    """Network with a ReLU hidden layer and a softmax over actions."""

    @property
    def probability_columns(self) -> list[str]:
        return indexed_column_names("prob_", len(self.b2))

    def forward(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add one ``prob_<action>`` column per action, and the log probabilities as the array ``log_probs``."""
        hidden_cols = indexed_column_names("_hidden", len(self.b1))
        logit_cols = indexed_column_names("_score", len(self.b2))
        df = dense_layer(df, features, hidden_cols, self.w1, self.b1, relu)
        df = dense_layer(df, hidden_cols, logit_cols, self.w2, self.b2)
        # Subtract the maximum logit so that large observations cannot overflow the softmax.
        df = df.withColumns(
            {name: col(name) - array_max(array(*logit_cols)) for name in logit_cols}
        )
        log_sum_exp = log(sum(map(exp, logit_cols)))
        df = df.withColumns({name: col(name) - log_sum_exp for name in logit_cols})
        probabilities = dict(zip(self.probability_columns, map(exp, logit_cols)))
        return df.withColumns({**probabilities, "log_probs": array(*logit_cols)}).drop(
            *hidden_cols, *logit_cols
        )


@dataclass(frozen=True)
class SoftmaxClassifier:
    """A multilayer perceptron with sigmoid hidden layers and a softmax output, trained by MLlib's L-BFGS."""

    network: MultilayerPerceptronClassificationModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        *,
        classes: int,
        hidden: Sequence[int],
        max_iterations: int,
        seed: int,
        tolerance: float = MIN_IMPROVEMENT,
    ) -> SoftmaxClassifier:
        if df.isEmpty():
            raise ValueError("there are no training rows")
        layers = [len(features), *hidden, classes]
        estimator = MultilayerPerceptronClassifier(
            layers=layers,
            maxIter=max_iterations,
            tol=tolerance,
            seed=seed,
            labelCol=label,
        )
        return cls(
            estimator.fit(
                df.select(
                    array_to_vector(assemble_vector(features)).alias("features"), label
                )
            ),
            features,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the most probable class."""
        scored_df = self.network.transform(
            df.withColumn("features", array_to_vector(assemble_vector(self.features)))
        )
        return scored_df.select(
            *df.columns, col("prediction").cast("int").alias("predicted")
        )

    def report(self) -> dict[str, Any]:
        summary = self.network.summary()
        layers = self.network.getLayers()
        return {
            "layers": layers,
            "n_layers": len(layers),
            "iterations": summary.totalIterations,
            "final_loss": summary.objectiveHistory[-1],
            "output_activation": "softmax",
        }
