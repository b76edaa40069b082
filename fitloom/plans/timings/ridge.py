"""Closed-form ridge regression of log run time. Per-fold moments are computed once and reused for every candidate."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from fitloom.operators.linear import (
    FitMetrics,
    LinearModel,
    compute_fit_metrics,
    solve_ridge,
)
from fitloom.operators.moments import Moments, compute_moments, compute_moments_by_group
from fitloom.operators.scaling import Scaler, fit_minmax
from fitloom.plans.timings.data import (
    SEED,
    SETTING_COLUMNS,
    TEST_FOLD,
    VALIDATION_FOLD,
    has_all_settings,
    is_valid_timing,
    read_timings,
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
from fitloom.sources.tables import create_local_dataframe

COLUMNS = (*SETTING_COLUMNS, "log_run_time")

# Errors within this tolerance are treated as tied.
ERROR_TIE_TOLERANCE = 1e-12


def compute_moments_by_split(df: DataFrame) -> tuple[Moments, Moments, Moments]:
    """Return the moments of the training, validation and test splits."""
    fold_moments = compute_moments_by_group(df, COLUMNS, "fold", TEST_FOLD + 1)
    return (
        reduce(operator.add, fold_moments[:VALIDATION_FOLD]),
        fold_moments[VALIDATION_FOLD],
        fold_moments[TEST_FOLD],
    )


def ridge_fit(
    spark: SparkSession, data_dir: Location, *, penalties: Sequence[int] = (0, 10)
) -> DataFrame:
    """Return the closed-form coefficients and training MSE for each penalty, fitted on all valid timings."""
    moments = compute_moments(prepare_timings(spark, data_dir).rows, COLUMNS)
    rows = []
    for l2 in penalties if moments else ():
        model = solve_ridge(moments, l2)
        mse = compute_fit_metrics(model, moments).mse
        rows += [
            (l2, name, value, mse)
            for name, value in zip(PARAMETER_NAMES, model.flatten())
        ]
    return create_local_dataframe(
        spark, rows, "l2 int, name string, value double, mse double"
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    penalties: Sequence[float] = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0),
    seed: int = SEED,
) -> DataFrame:
    """Select the penalty with the lowest relative validation error, then refit, test and save the model."""
    timings = prepare_timings(spark, data_dir, seed)
    train, validation, test = compute_moments_by_split(timings.rows)
    val_metrics = [
        compute_fit_metrics(solve_ridge(train, l2), validation) for l2 in penalties
    ]
    scored_indices = [
        i for i, metrics in enumerate(val_metrics) if metrics.relative_error is not None
    ]
    best_index = min(
        scored_indices, key=lambda i: val_metrics[i].relative_error, default=None
    )
    final_model = None
    if best_index is not None:
        final_model = solve_ridge(train + validation, penalties[best_index])
        config = {
            "task": TASK,
            "data_dir": data_dir,
            "seed": seed,
            "l2": penalties[best_index],
        }
        store = ModelStore.in_results(
            get_results_folder(spark, results_dir, "ridge_penalty_search")
        )
        store.save({MODEL: final_model, "settings_scaler": timings.scaler}, config)
    rows = []
    for i, (l2, metrics) in enumerate(zip(penalties, val_metrics)):
        test_metrics = (
            compute_fit_metrics(final_model, test) if i == best_index else FitMetrics()
        )
        rows.append(
            (
                i + 1,
                l2,
                metrics.mse,
                metrics.relative_error,
                i == best_index,
                test_metrics.mse,
                test_metrics.relative_error,
            )
        )
    schema = (
        "candidate int, l2 double, val_mse double, val_relative_error double, chosen boolean, "
        "test_mse double, test_relative_error double"
    )
    return create_local_dataframe(spark, rows, schema)


def scaling_comparison(
    spark: SparkSession, data_dir: Location, *, l2: float = 10.0, seed: int = SEED
) -> DataFrame:
    """Compare test metrics of the same ridge regression on raw, standardised and min-max scaled settings."""
    valid_df = read_timings(spark, data_dir, seed).filter(is_valid_timing())
    train, validation, test = compute_moments_by_split(valid_df)
    total_moments = train + validation + test
    scalers = {
        "none": Scaler(np.zeros(len(SETTING_COLUMNS)), np.ones(len(SETTING_COLUMNS))),
        "standard": Scaler(
            total_moments.mean[:-1],
            np.sqrt(total_moments.covariance(sample=True).diagonal()[:-1]),
        ),
        "minmax": fit_minmax(valid_df, SETTING_COLUMNS),
    }
    rows = []
    for name, scaler in scalers.items():
        scaling = np.append(scaler.offset, 0.0), np.append(scaler.factor, 1.0)
        metrics = compute_fit_metrics(
            solve_ridge((train + validation).rescaled(*scaling), l2),
            test.rescaled(*scaling),
        )
        rows.append((name, test.n, metrics.mse, metrics.relative_error, metrics.r2))
    return create_local_dataframe(
        spark,
        rows,
        "scaling string, n_test bigint, mse double, relative_error double, r2 double",
    )


def feature_elimination(
    spark: SparkSession, data_dir: Location, *, l2: float = 10.0, seed: int = SEED
) -> DataFrame:
    """Run backward feature elimination by lowest validation MSE, reporting validation and test MSE at each step."""
    train, validation, test = compute_moments_by_split(
        prepare_timings(spark, data_dir, seed).rows
    )

    def evaluate_subset(features: Sequence[str]) -> list[float | None]:
        indices = [SETTING_COLUMNS.index(name) for name in features]
        weight = np.zeros(len(SETTING_COLUMNS))
        if indices:
            weight[indices] = solve_ridge(train.of_columns([*indices, -1]), l2).weight
        model = LinearModel(weight, [train.mean[-1] - train.mean[:-1] @ weight])
        return [
            compute_fit_metrics(model, held_out).mse for held_out in (validation, test)
        ]

    remaining = list(SETTING_COLUMNS) if train.n and validation.n else []
    rows = [(len(remaining), None, *evaluate_subset(remaining))] if remaining else []
    while remaining:
        trials = {
            name: evaluate_subset([other for other in remaining if other != name])
            for name in remaining
        }
        best_val_mse = min(val_mse for val_mse, _ in trials.values())
        dropped = next(
            name
            for name in remaining
            if trials[name][0] <= best_val_mse + ERROR_TIE_TOLERANCE
        )
        remaining.remove(dropped)
        rows.append((len(remaining), dropped, *trials[dropped]))
    return create_local_dataframe(
        spark, rows, "n_features int, dropped string, val_mse double, test_mse double"
    )


def final_model_publish(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    l2: float = 10.0,
) -> DataFrame:
    """Fit on all valid timings, save the model, and reload it to predict the missing run times."""
    timings = prepare_timings(spark, data_dir)
    moments = compute_moments(timings.rows, COLUMNS)
    if moments is None:
        return create_local_dataframe(
            spark,
            [],
            "timing_id bigint, log_prediction double, predicted_run_time double",
        )
    store = ModelStore.in_results(
        get_results_folder(spark, results_dir, "final_model_publish")
    )
    config = {
        "task": TASK,
        "data_dir": data_dir,
        "l2": l2,
        "train_rows": moments.n,
        "columns": SETTING_COLUMNS,
    }
    store.save(
        {MODEL: solve_ridge(moments, l2), "settings_scaler": timings.scaler}, config
    )
    return estimate_run_times(spark, data_dir, store.folder)


def estimate_run_times(
    spark: SparkSession, data_dir: Location, models: Location
) -> DataFrame:
    """Score rows that have all settings but no valid run time, using a published model and its scaler."""
    scaler = ModelStore(spark, models).load(
        "settings_scaler", Scaler, features=len(SETTING_COLUMNS)
    )
    prediction = load_regression(spark, data_dir, models).prediction(SETTING_COLUMNS)
    unlabelled_df = read_timings(spark, data_dir).filter(
        has_all_settings() & col("log_run_time").isNull()
    )
    scored_df = scaler.transform(unlabelled_df, SETTING_COLUMNS).select(
        "timing_id", prediction.alias("log_prediction")
    )
    return scored_df.withColumn("predicted_run_time", exp("log_prediction"))
