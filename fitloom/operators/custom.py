"""Scoring with a user-defined model. To fit one, pass an objective to ``descent.run_gradient_descent``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl

from fitloom.functions.tensors import assemble_vector
from fitloom.operators.arrow import map_vectors

# Maps a [rows, features] matrix to one prediction per row; NaN or None means no prediction.
BatchPredictor = Callable[[np.ndarray], ArrayLike]


def custom_prediction(features: Sequence[str], predict: BatchPredictor) -> Column:
    """Apply ``predict`` to batches of rows. Return null for rows with a null or non-finite feature."""

    def predict_and_validate(batch: np.ndarray) -> np.ndarray:
        predictions = np.asarray(predict(batch), dtype=np.float64)
        if predictions.shape not in [(len(batch),), (len(batch), 1)]:
            raise ValueError(
                f"the function returned shape {predictions.shape} for a batch of {len(batch)} rows"
            )
        return predictions.ravel()

    return nanvl(
        map_vectors(
            assemble_vector(features), len(features), predict_and_validate, "double"
        ),
        lit(None),
    )
