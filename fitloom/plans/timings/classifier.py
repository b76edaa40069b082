"""Labelling kernels slow or fast, and the logistic classifier that predicts that label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, struct, when

from fitloom.functions.numeric import cross_entropy, binarize
from fitloom.operators.descent import run_gradient_descent, total_gradient
from fitloom.operators.linear import compute_fit_metrics, solve_ridge
from fitloom.operators.logistic import (
    LogisticModel,
    cross_entropy_objective,
    fit_logistic_newton,
)
from fitloom.operators.metrics import accuracy, binary_metrics
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.partitioning import spread
from fitloom.plans.timings import regression
from fitloom.plans.timings.data import (
    SEED,
    SETTING_COLUMNS,
    SLOW_THRESHOLD,
    TEST_FOLD,
    VALIDATION_FOLD,
    ScaledTimings,
    read_timings,
    load_scaler,
    prepare_training_timings,
    prepare_timings,
)
from fitloom.plans.timings.ridge import compute_moments_by_split
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import write_losses, write_metrics
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe

TASK = "classification"
MODEL_NAME = "slow_logistic"
INITIAL_MODEL_NAME = "slow_logistic_start"
PARAMETER_NAMES = (*SETTING_COLUMNS, "intercept")

# Training stops early once the mean loss falls below this threshold.
NEGLIGIBLE_LOSS = 1e-6


def load_classifier(
    spark: SparkSession,
    data_dir: Location,
    models: Location | None,
    name: str = MODEL_NAME,
) -> LogisticModel:
    store = ModelStore.for_input(spark, data_dir, models)
    return store.load_with_config(
        name, LogisticModel, TASK, coefficients=len(PARAMETER_NAMES)
    )[0]


def labelled(timings_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add a ``label`` column: 1 if the log run time is strictly above the threshold, else 0."""
    return timings_df.withColumn("label", binarize("log_run_time", threshold))


def threshold_label(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Label every timing, using the saved regression model's mean prediction on the test fold as the threshold."""
    test_df = regression.read_scored_timings(spark, data_dir, models).filter(
        col("fold") == TEST_FOLD
    )
    threshold = test_df.agg(avg("prediction")).first()[0]
    labelled_df = labelled(read_timings(spark, data_dir), threshold)
    return labelled_df.select(
        "timing_id", lit(threshold).cast("double").alias("threshold"), "label"
    )


def slow_kernel_classifier_train(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    start: str = INITIAL_MODEL_NAME,
    threshold: float = SLOW_THRESHOLD,
    seed: int = SEED,
    steps: int = 1000,
    rate: float = 10.0,
    decay: float = 0.99,
    decay_every: int = 5,
) -> DataFrame:
    """Train the classifier with full-batch gradient descent on all folds except the test fold, and save it.

    ``start`` names the saved model to warm-start from; if it is empty, coefficients are randomly initialised from
    ``seed``. Writes the configuration, the loss per step and the model. Returns one row per parameter.
    """
    initial_model = (
        load_classifier(spark, data_dir, models, start)
        if start
        else LogisticModel.random(len(SETTING_COLUMNS), seed)
    )
    results = get_results_folder(spark, results_dir, "slow_kernel_classifier_train")
    optimiser = StepDecayDescent(rate, decay, decay_every)
    timings = prepare_training_timings(results, data_dir, seed)
    train_df = spread(labelled(timings.training, threshold))
    options = {"stop_below": NEGLIGIBLE_LOSS, "linear": True}
    fit = run_gradient_descent(
        train_df,
        SETTING_COLUMNS,
        "label",
        cross_entropy_objective,
        initial_model.beta,
        optimiser,
        steps,
        **options,
    )
    config = {
        "task": TASK,
        "data_dir": data_dir,
        "start": start,
        "threshold": threshold,
        "seed": seed,
    }
    config |= {"steps": steps, **asdict(optimiser)}
    results.write_json("config.json", config)
    write_losses(results, fit.losses)
    fitted_models = {
        MODEL_NAME: LogisticModel(fit.parameters),
        "settings_scaler": timings.scaler,
    }
    ModelStore.in_results(results).save(fitted_models, config)
    rows = [
        (name, value, len(fit.losses), fit.losses[-1])
        for name, value in zip(PARAMETER_NAMES, fit.parameters)
    ]
    return create_local_dataframe(
        spark, rows, "name string, value double, steps_done int, last_loss double"
    )


def classifier_loss_curve(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    steps: int = 1000,
) -> DataFrame:
    """Train and save the classifier, and return the loss per step for checking convergence."""
    results = get_results_folder(spark, results_dir, "classifier_loss_curve")
    slow_kernel_classifier_train(spark, data_dir, results, steps=steps)
    return StoredTable(results / "losses").read()


def slow_kernel_classifier_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    model: str = MODEL_NAME,
) -> DataFrame:
    """Evaluate a saved classifier on the test fold, using the split and threshold it was trained with."""
    store = ModelStore.for_input(spark, data_dir, models)
    classifier, saved_config = store.load_with_config(
        model, LogisticModel, TASK, coefficients=len(PARAMETER_NAMES)
    )
    config = {"task": TASK, "seed": SEED, "threshold": SLOW_THRESHOLD, **saved_config}
    config |= {"data_dir": data_dir, "models": store.folder, "model": model}
    results = get_results_folder(
        spark, results_dir, "slow_kernel_classifier_evaluate"
    ).dated()
    results.write_json("config.json", config)
    timings = prepare_timings(
        spark, data_dir, config["seed"], load_scaler(spark, data_dir, models)
    )
    test_df = labelled(timings.test, config["threshold"])
    metrics_df = binary_metrics(
        test_df.withColumn("probability", classifier.probability(SETTING_COLUMNS)),
        "probability",
        "label",
    )
    return write_metrics(results, metrics_df.withColumnRenamed("n_positive", "n_slow"))


def logistic_predict(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Predict each kernel configuration's class and probability of being slow with the saved classifier."""
    probability = load_classifier(spark, data_dir, models).probability(SETTING_COLUMNS)
    timings = ScaledTimings.scale(
        read_timings(spark, data_dir), load_scaler(spark, data_dir, models)
    )
    scored_df = timings.rows.select("timing_id", probability.alias("probability"))
    return scored_df.withColumn("predicted", binarize("probability", 0.5))


def _compute_metrics_by_group(
    spark: SparkSession, data_dir: Location, models: Location | None, group_column: str
) -> DataFrame:
    probability = load_classifier(spark, data_dir, models).probability(SETTING_COLUMNS)
    timings = prepare_timings(
        spark, data_dir, scaler=load_scaler(spark, data_dir, models)
    )
    scored_df = labelled(timings.rows, SLOW_THRESHOLD).withColumn(
        "probability", probability
    )
    return binary_metrics(scored_df, "probability", "label", [group_column])


def classifier_loss_by_fold(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the saved classifier's cross-entropy per fold, to show its sensitivity to the split."""
    return _compute_metrics_by_group(spark, data_dir, models, "fold").select(
        "fold", "n", "log_loss"
    )


def classifier_accuracy_by_class(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the saved classifier's accuracy per class, since overall accuracy can hide differences between them."""
    return _compute_metrics_by_group(spark, data_dir, models, "label").select(
        "label", "n", "n_correct", "accuracy"
    )


def logistic_gradient(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the gradient of the mean loss per parameter, to check the saved classifier's convergence."""
    beta = load_classifier(spark, data_dir, models).beta
    scaler = load_scaler(spark, data_dir, models)
    labelled_df = labelled(
        prepare_timings(spark, data_dir, scaler=scaler).rows, SLOW_THRESHOLD
    )
    n, total_loss, gradient = total_gradient(
        labelled_df, SETTING_COLUMNS, "label", cross_entropy_objective, beta
    )
    rows = [
        (name, grad / n, n, total_loss / n)
        for name, grad in zip(PARAMETER_NAMES, gradient)
        if n
    ]
    return create_local_dataframe(
        spark, rows, "name string, gradient double, n bigint, log_loss double"
    )


def logistic_fit_optimum(
    spark: SparkSession,
    data_dir: Location,
    *,
    threshold: float = SLOW_THRESHOLD,
    l2: float = 0.001,
) -> DataFrame:
    """Fit the classifier to convergence on all valid timings, with and without L2 regularisation."""
    labelled_df = spread(labelled(prepare_timings(spark, data_dir).rows, threshold))
    rows = [
        (variant, name, value, fit.rows, fit.objective)
        for variant, fit in zip(
            ("plain", "penalised"),
            fit_logistic_newton(labelled_df, SETTING_COLUMNS, "label", (0.0, l2)),
        )
        for name, value in zip(PARAMETER_NAMES, fit.model.beta)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "variant string, name string, value double, n bigint, objective double",
    )


def learning_rate_sweep(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    rates: Sequence[float] = (0.000002, 0.0001, 0.01, 1.0, 5.0, 10.0),
    threshold: float = SLOW_THRESHOLD,
    seed: int = SEED,
    steps: int = 1000,
    decay: float = 0.99,
    decay_every: int = 5,
) -> DataFrame:
    """Train one classifier per learning rate, sharing each data pass, and compare loss and validation accuracy."""
    initial_parameters = np.tile(
        load_classifier(spark, data_dir, models, INITIAL_MODEL_NAME).beta,
        (len(rates), 1),
    )
    results = get_results_folder(spark, results_dir, "learning_rate_sweep")
    shared_config = {
        "threshold": threshold,
        "seed": seed,
        "steps": steps,
        "decay": decay,
        "every": decay_every,
    }
    candidates = list(enumerate(rates, start=1))
    results.write_json(
        "config.json",
        [
            {"candidate": candidate_id, "rate": rate, **shared_config}
            for candidate_id, rate in candidates
        ],
    )

    labelled_df = labelled(prepare_timings(spark, data_dir, seed).rows, threshold)
    is_training = col("fold") < VALIDATION_FOLD
    candidate_metrics = [(None, None)] * len(rates)
    if not labelled_df.filter(is_training).isEmpty():
        optimiser = StepDecayDescent(np.array(rates)[:, None], decay, decay_every)
        train_df = spread(labelled_df.filter(is_training))
        fit = run_gradient_descent(
            train_df,
            SETTING_COLUMNS,
            "label",
            cross_entropy_objective,
            initial_parameters,
            optimiser,
            steps,
            linear=True,
        )
        loss_rows = [
            (index + 1, step, loss)
            for (step, index), loss in np.ndenumerate(fit.losses)
        ]
        StoredTable(results / "losses").replace(
            create_local_dataframe(
                spark, loss_rows, "candidate int, step bigint, loss double"
            )
        )
        probability_columns = {
            f"p{index}": LogisticModel(beta).probability(SETTING_COLUMNS)
            for index, beta in enumerate(fit.parameters)
        }
        validation_label = when(col("fold") == VALIDATION_FOLD, col("label"))
        metric_exprs = [
            struct(
                avg(when(is_training, cross_entropy(name, "label"))),
                accuracy(binarize(name, 0.5), validation_label),
            )
            for name in probability_columns
        ]
        candidate_metrics = (
            labelled_df.withColumns(probability_columns).agg(*metric_exprs).first()
        )
    rows = [
        (*candidate, *metrics)
        for candidate, metrics in zip(candidates, candidate_metrics)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "candidate int, rate double, train_loss double, val_accuracy double",
    )


def regression_then_classifier(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    l2: float = 10.0,
    seed: int = SEED,
) -> DataFrame:
    """Fit, save and evaluate a ridge model and a classifier whose label threshold is the mean ridge test prediction."""
    schema = (
        "n_test bigint, threshold double, mse double, n_slow bigint, accuracy double"
    )
    timings = prepare_timings(spark, data_dir, seed)
    train_moments, validation_moments, test_moments = compute_moments_by_split(
        timings.rows
    )
    ridge_model = solve_ridge(train_moments + validation_moments, l2)
    mse, threshold, _, _ = compute_fit_metrics(ridge_model, test_moments)
    if threshold is None:
        return create_local_dataframe(
            spark, [(test_moments.n, None, None, None, None)], schema
        )
    (logistic_fit,) = fit_logistic_newton(
        spread(labelled(timings.training, threshold)), SETTING_COLUMNS, "label"
    )

    store = ModelStore.in_results(
        get_results_folder(spark, results_dir, "regression_then_classifier")
    )
    config = {"data_dir": data_dir, "seed": seed}
    fitted_models = {regression.MODEL: ridge_model, "settings_scaler": timings.scaler}
    store.save(fitted_models, {**config, "task": regression.TASK, "l2": l2})
    store.save(
        {MODEL_NAME: logistic_fit.model},
        {**config, "task": TASK, "threshold": threshold},
    )

    scored_df = labelled(timings.test, threshold).withColumn(
        "probability", logistic_fit.model.probability(SETTING_COLUMNS)
    )
    metrics = binary_metrics(scored_df, "probability", "label").first()
    return create_local_dataframe(
        spark,
        [(test_moments.n, threshold, mse, metrics.n_positive, metrics.accuracy)],
        schema,
    )
