"""Evaluation metrics. Rows with a missing prediction or target are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, var_pop, when

from fitloom.functions.numeric import as_column, cross_entropy, binarize


def regression_metrics(
    df: DataFrame, prediction: str, target: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of regression metrics per group. Also supports streaming DataFrames.

    ``relative_error`` compares the mean prediction with the mean target, so errors can cancel out, unlike in
    ``relative_mae``. A metric is null if the input is empty or its denominator is zero.
    """
    error = col(prediction) - col(target)
    mse = avg(error * error)
    mean_target = avg(target)
    variance = when(F.max(target) > F.min(target), var_pop(target))
    return (
        df.dropna(subset=[prediction, target])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            mse.alias("mse"),
            mean_target.alias("mean_target"),
            avg(prediction).alias("mean_prediction"),
            try_divide(F.abs(avg(error)), mean_target).alias("relative_error"),
            try_divide(avg(F.abs(error)), mean_target).alias("relative_mae"),
            (1 - try_divide(mse, variance)).alias("r2"),
        )
    )


def accuracy(prediction: Column | str, label: Column | str) -> Column:
    """Return an aggregate expression for the fraction of rows whose prediction equals their label."""
    return avg((as_column(prediction) == as_column(label)).cast("double"))


def binary_metrics(
    df: DataFrame, probability: str, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return counts, accuracy and log loss per group. Predicting class 1 requires a probability strictly above 0.5."""
    prediction = binarize(probability, 0.5)
    return (
        df.dropna(subset=[probability, label])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            count_if(col(label) == 1).alias("n_positive"),
            count_if(prediction == col(label)).alias("n_correct"),
            accuracy(prediction, label).alias("accuracy"),
            avg(cross_entropy(probability, label)).alias("log_loss"),
        )
    )
