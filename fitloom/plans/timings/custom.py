"""Scoring and training on timings with user-supplied functions. The defaults are working examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from fitloom.operators.custom import BatchPredictor, custom_prediction
from fitloom.operators.descent import run_gradient_descent
from fitloom.operators.linear import LinearModel, RowFunction, linear_objective
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.partitioning import spread
from fitloom.operators.relay import run_minibatch_descent
from fitloom.plans.timings.data import (
    SEED,
    SETTING_COLUMNS,
    load_scaler,
    prepare_training_timings,
    prepare_timings,
)
from fitloom.plans.timings.regression import (
    MODEL,
    PARAMETER_NAMES,
    TASK,
    load_regression,
)
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import write_losses, write_metrics
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe, read_table

# Target quantile for the example loss: the fraction of kernels that should finish within the predicted upper bound.
COVERAGE = 0.9


def work_per_thread_estimate(batch: np.ndarray) -> np.ndarray:
    """Estimate the log run time with a heuristic based on tile and work-group sizes."""
    mwg, nwg, mdimc, ndimc = np.where(batch > 0, batch, np.nan).T
    return 3.5 + 0.5 * np.log1p(mwg * nwg / (mdimc * ndimc))


def huber_loss(predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the Huber loss: quadratic for errors up to 1 and linear beyond, to limit the influence of outliers."""
    abs_error = np.abs(predictions - targets)
    return np.where(abs_error <= 1, abs_error**2 / 2, abs_error - 0.5)


def huber_gradient(predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.clip(predictions - targets, -1.0, 1.0)


def quantile_loss(predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the pinball loss at the ``COVERAGE`` quantile, penalising underprediction more than overprediction."""
    return quantile_gradient(predictions, targets) * (predictions - targets)


def quantile_gradient(predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (predictions >= targets) - COVERAGE


def score_custom(
    spark: SparkSession,
    data_dir: Location,
    *,
    features: Sequence[str] = ("mwg", "nwg", "mdimc", "ndimc"),
    predict: BatchPredictor = work_per_thread_estimate,
) -> DataFrame:
    """Apply a batch prediction function to the raw feature columns of every timing."""
    timings_df = read_table(spark, data_dir, "kernel_timings")
    return timings_df.select(
        "timing_id", custom_prediction(features, predict).alias("prediction")
    )


def fit_custom(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    loss: RowFunction = huber_loss,
    gradient: RowFunction = huber_gradient,
    steps: int = 100,
    rate: float = 0.1,
    decay: float = 0.99,
    decay_every: int = 10,
) -> DataFrame:
    """Fit a zero-initialised linear model of log run time with a custom per-row loss.

    ``gradient`` is the derivative of ``loss`` with respect to the prediction.
    """
    timings_df = spread(prepare_timings(spark, data_dir).rows)
    objective = linear_objective(loss, gradient)
    optimiser = StepDecayDescent(rate, decay, decay_every)
    fit = run_gradient_descent(
        timings_df,
        SETTING_COLUMNS,
        "log_run_time",
        objective,
        np.zeros(len(PARAMETER_NAMES)),
        optimiser,
        steps,
        linear=True,
    )
    write_losses(get_results_folder(spark, results_dir, "fit_custom"), fit.losses)
    rows = [
        (name, value, fit.losses[-1])
        for name, value in zip(PARAMETER_NAMES, fit.parameters)
    ]
    return create_local_dataframe(
        spark, rows, "name string, value double, last_loss double"
    )


def custom_loss_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    loss: RowFunction = quantile_loss,
    gradient: RowFunction = quantile_gradient,
    models: Location | None = None,
    start: str = MODEL,
    seed: int = SEED,
    epochs: int = 100,
    batch_size: int = 4096,
    rate: float = 0.01,
    decay: float = 0.99,
    decay_every: int = 10,
) -> DataFrame:
    """Train a linear model of log run time on mini-batches with a custom loss, then save, reload and evaluate it.

    The default loss fits an upper bound at the 90th percentile. ``start`` names the saved model to warm-start from;
    if it is empty, weights are randomly initialised from ``seed``. Returns each test timing's ``log_bound``, with
    the mean test loss and ``coverage``: the fraction of test timings at or below their bound.
    """
    initial_model = (
        load_regression(spark, data_dir, models, start)
        if start
        else LinearModel.random(len(SETTING_COLUMNS), seed)
    )
    results = get_results_folder(spark, results_dir, "custom_loss_train_evaluate")
    optimiser = StepDecayDescent(rate, decay, decay_every)
    hyperparams = {"epochs": epochs, "batch_size": batch_size, "seed": seed}
    config = {
        "task": TASK,
        "data_dir": data_dir,
        "start": start,
        "loss": getattr(loss, "__name__", repr(loss)),
    }
    config |= hyperparams | asdict(optimiser)
    results.write_json("config.json", config)

    timings = prepare_training_timings(results, data_dir, seed)
    train_df = spread(
        timings.training.select("timing_id", *SETTING_COLUMNS, "log_run_time")
    )
    descent_args = linear_objective(loss, gradient), initial_model.flatten(), optimiser
    fit = run_minibatch_descent(
        train_df,
        "timing_id",
        SETTING_COLUMNS,
        "log_run_time",
        *descent_args,
        **hyperparams,
    )
    StoredTable(results / "losses").replace(fit.losses)
    fitted_models = {
        MODEL: initial_model.with_parameters(fit.parameters),
        "settings_scaler": timings.scaler,
    }
    model_dir = ModelStore.in_results(results).save(fitted_models, config).folder

    test_df = prepare_timings(
        spark, data_dir, seed, load_scaler(spark, data_dir, model_dir)
    ).test
    scored_df = test_df.withColumn(
        "log_bound",
        load_regression(spark, data_dir, model_dir).prediction(SETTING_COLUMNS),
    )
    row_loss = custom_prediction(
        ["log_bound", "log_run_time"], lambda pairs: loss(*pairs.T)
    )
    is_covered = (col("log_bound") >= col("log_run_time")).cast("double")
    metrics_df = scored_df.select(row_loss.alias("loss"), is_covered.alias("covered"))
    metrics_df = metrics_df.agg(
        avg("loss").alias("test_loss"), avg("covered").alias("coverage")
    )
    metrics = write_metrics(results, metrics_df).first().asDict()
    metric_columns = {
        name: lit(value).cast("double") for name, value in metrics.items()
    }
    return scored_df.select("timing_id", "log_bound").withColumns(metric_columns)
