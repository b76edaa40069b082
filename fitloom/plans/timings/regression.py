"""Training, scoring and evaluating the linear regression of log run time on the scaled settings."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fitloom.operators import metrics
from fitloom.operators.linear import LinearModel, ridge_gradient
from fitloom.operators.minibatch import fit_minibatch
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.partitioning import spread
from fitloom.plans.timings.data import (
    SEED,
    SETTING_COLUMNS,
    ScaledTimings,
    is_valid_timing,
    read_timings,
    load_scaler,
    prepare_training_timings,
    prepare_timings,
)
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import write_metrics
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe

TASK = "regression"
MODEL = "runtime_linear"
PARAMETER_NAMES = (*SETTING_COLUMNS, "bias")


def load_regression(
    spark: SparkSession, data_dir: Location, models: Location | None, name: str = MODEL
) -> LinearModel:
    store = ModelStore.for_input(spark, data_dir, models)
    return store.load_with_config(
        name, LinearModel, TASK, features=len(SETTING_COLUMNS)
    )[0]


def runtime_regression_train(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    start: str = "runtime_linear_start",
    seed: int = SEED,
    epochs: int = 100,
    batch_size: int = 4096,
    rate: float = 0.01,
    decay: float = 0.99,
    decay_every: int = 10,
    l2: float = 10.0,
) -> DataFrame:
    """Train the regression with mini-batch gradient descent on all folds except the test fold, and save it.

    ``start`` names the saved model to warm-start from; if empty, weights are randomly initialised from the seed.
    Writes the configuration, per-step loss and model. Returns one row per parameter.
    """
    initial_model = (
        load_regression(spark, data_dir, models, start)
        if start
        else LinearModel.random(len(SETTING_COLUMNS), seed)
    )
    results = get_results_folder(spark, results_dir, "runtime_regression_train")
    optimiser = StepDecayDescent(rate, decay, decay_every)
    hyperparams = {"epochs": epochs, "batch_size": batch_size, "l2": l2, "seed": seed}
    config = {
        "task": TASK,
        "data_dir": data_dir,
        "start": start,
        **hyperparams,
        **asdict(optimiser),
    }
    timings = prepare_training_timings(results, data_dir, seed)
    train_df = spread(
        timings.training.select("timing_id", *SETTING_COLUMNS, "log_run_time")
    )
    fit = fit_minibatch(
        train_df,
        "timing_id",
        SETTING_COLUMNS,
        "log_run_time",
        initial_model,
        optimiser,
        **hyperparams,
    )
    results.write_json("config.json", config)
    StoredTable(results / "losses").replace(fit.losses)
    ModelStore.in_results(results).save(
        {MODEL: fit.model, "settings_scaler": timings.scaler}, config
    )
    rows = [
        (name, value, fit.rows, fit.steps)
        for name, value in zip(PARAMETER_NAMES, fit.model.flatten())
    ]
    return create_local_dataframe(
        spark, rows, "name string, value double, train_rows bigint, steps_done bigint"
    )


def regression_loss_curve(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    epochs: int = 100,
) -> DataFrame:
    """Train and save the regression, and return the per-step loss for checking convergence."""
    results = get_results_folder(spark, results_dir, "regression_loss_curve")
    runtime_regression_train(spark, data_dir, results, epochs=epochs)
    return StoredTable(results / "losses").read()


def runtime_regression_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    model: str = MODEL,
) -> DataFrame:
    """Evaluate a saved regression on the test fold of the split it was trained with."""
    store = ModelStore.for_input(spark, data_dir, models)
    linear_model, config = store.load_with_config(
        model, LinearModel, TASK, features=len(SETTING_COLUMNS)
    )
    config = {
        "task": TASK,
        "seed": SEED,
        **config,
        "data_dir": data_dir,
        "models": store.folder,
        "model": model,
    }
    results = get_results_folder(
        spark, results_dir, "runtime_regression_evaluate"
    ).dated()
    results.write_json("config.json", config)
    test_df = prepare_timings(
        spark, data_dir, config["seed"], load_scaler(spark, data_dir, models)
    ).test
    scored_df = test_df.withColumn(
        "prediction", linear_model.prediction(SETTING_COLUMNS)
    )
    return write_metrics(
        results, metrics.regression_metrics(scored_df, "prediction", "log_run_time")
    )


def linear_predict(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Predict each row's log run time with the saved regression, adding the residual where the run time is valid."""
    prediction = load_regression(spark, data_dir, models).prediction(SETTING_COLUMNS)
    timings = ScaledTimings.scale(
        read_timings(spark, data_dir), load_scaler(spark, data_dir, models)
    )
    scored_df = timings.rows.withColumn("prediction", prediction)
    return scored_df.select(
        "timing_id",
        "prediction",
        (col("log_run_time") - col("prediction")).alias("residual"),
    )


def read_scored_timings(
    spark: SparkSession, data_dir: Location, models: Location | None
) -> DataFrame:
    """Return the valid timings with the saved regression's ``prediction`` and the unscaled settings in ``raw``."""
    prediction = load_regression(spark, data_dir, models).prediction(SETTING_COLUMNS)
    valid_df = (
        read_timings(spark, data_dir)
        .filter(is_valid_timing())
        .withColumn("raw", struct(*SETTING_COLUMNS))
    )
    return ScaledTimings.scale(
        valid_df, load_scaler(spark, data_dir, models)
    ).rows.withColumn("prediction", prediction)


def regression_metrics_by_fold(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Evaluate the saved regression on each fold to show how sensitive its metrics are to the split."""
    return metrics.regression_metrics(
        read_scored_timings(spark, data_dir, models),
        "prediction",
        "log_run_time",
        ["fold"],
    )


def regression_metrics_by_setting(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Evaluate the saved regression at each level of each setting to show where it fits poorly."""
    scored_df = read_scored_timings(spark, data_dir, models).select(
        "prediction", "log_run_time", "raw.*"
    )
    unpivoted_df = scored_df.unpivot(
        ["prediction", "log_run_time"], list(SETTING_COLUMNS), "setting", "level"
    )
    return metrics.regression_metrics(
        unpivoted_df, "prediction", "log_run_time", ["setting", "level"]
    ).drop("relative_mae")


def linear_gradient(
    spark: SparkSession,
    data_dir: Location,
    *,
    models: Location | None = None,
    l2: float = 10.0,
) -> DataFrame:
    """Compute the ridge loss gradient per parameter to show how far the saved regression is from the optimum."""
    model = load_regression(spark, data_dir, models)
    timings = prepare_timings(
        spark, data_dir, scaler=load_scaler(spark, data_dir, models)
    )
    n, mse, gradient = ridge_gradient(
        timings.rows, SETTING_COLUMNS, "log_run_time", model, l2
    )
    rows = [
        (name, derivative, n, mse)
        for name, derivative in zip(PARAMETER_NAMES, gradient)
    ]
    return create_local_dataframe(
        spark, rows, "name string, gradient double, n bigint, mse double"
    )
