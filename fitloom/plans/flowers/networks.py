"""Training and inference jobs for the flower classification networks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from fitloom.functions.numeric import argmax
from fitloom.functions.tensors import assemble_vector, mean_squared_difference, one_hot
from fitloom.operators.descent import run_gradient_descent, total_gradient
from fitloom.operators.metrics import accuracy
from fitloom.operators.networks import SigmoidNetwork, SoftmaxClassifier
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.partitioning import spread
from fitloom.operators.relu_network import NetworkTrainingConfig
from fitloom.operators.scaling import Scaler, fit_standard
from fitloom.plans.flowers.preparation import (
    NUM_CLASSES,
    MEASUREMENT_COLUMNS,
    SEED,
    is_valid_sample,
    prepare_samples,
)
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import report_excluded_rows, write_losses, write_metrics
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe, read_table

MODEL_NAME = "flower_net"


def load_network(
    spark: SparkSession,
    data_dir: Location,
    models: Location | None,
    name: str = MODEL_NAME,
) -> SigmoidNetwork:
    store = ModelStore.for_input(spark, data_dir, models)
    return store.load(
        name, SigmoidNetwork, inputs=len(MEASUREMENT_COLUMNS), outputs=NUM_CLASSES
    )


def load_scaler(
    spark: SparkSession, data_dir: Location, models: Location | None
) -> Scaler | None:
    """Load the training scaler, if saved. External networks have none, so callers fit one on the scoring data."""
    store = ModelStore.for_input(spark, data_dir, models)
    return store.load_if_saved(
        "flower_scaler", Scaler, features=len(MEASUREMENT_COLUMNS)
    )


def flower_network_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    start: str = "flower_net_start",
    hidden: int = 10,
    seed: int = SEED,
    epochs: int = 1000,
    rate: float = 12.0,
) -> DataFrame:
    """Train the sigmoid network with full-batch gradient descent, save it, and score the test set.

    The learning rate applies to the mean gradient, so it is independent of table size; 12 is equivalent to 0.1
    on a gradient summed over 120 rows. ``start`` names the saved model to warm-start from; if it is empty,
    a network with ``hidden`` hidden units is randomly initialised from ``seed``.
    """
    if start:
        network = load_network(spark, data_dir, models, start)
    else:
        network = SigmoidNetwork.random(
            len(MEASUREMENT_COLUMNS), hidden, NUM_CLASSES, seed
        )
    results = get_results_folder(spark, results_dir, "flower_network_train_evaluate")
    report_excluded_rows(
        results, read_table(spark, data_dir, "flower_samples"), is_valid_sample()
    )
    samples_df, scaler = prepare_samples(spark, data_dir, seed)
    train_df = spread(samples_df.filter(~col("is_test")))
    fit = run_gradient_descent(
        train_df,
        MEASUREMENT_COLUMNS,
        "target",
        network.objective(),
        network.flatten(),
        StepDecayDescent(rate),
        epochs,
    )
    network = network.with_parameters(fit.parameters)

    config = {
        "data_dir": data_dir,
        "start": start,
        "seed": seed,
        "epochs": epochs,
        "rate": rate,
    }
    results.write_json("config.json", config)
    write_losses(results, fit.losses / NUM_CLASSES)
    ModelStore.in_results(results).save(
        {MODEL_NAME: network, "flower_scaler": scaler}, config
    )
    scored_df = network.forward(samples_df.filter("is_test"), MEASUREMENT_COLUMNS)
    predicted = network.first_confident().alias("predicted")
    return _with_accuracy(
        results,
        scored_df.select("sample_id", "target", *network.output_columns, predicted),
    )


def network_loss_curve(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    epochs: int = 1000,
) -> DataFrame:
    """Train and save the sigmoid network, and return the loss per epoch for checking convergence."""
    results = get_results_folder(spark, results_dir, "network_loss_curve")
    flower_network_train_evaluate(spark, data_dir, results, epochs=epochs)
    return StoredTable(results / "losses").read()


def flower_classifier_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    hidden: Sequence[int] = (10, 10),
    solver: str = "adam",
    max_iterations: int = 1000,
    rate: float = 0.03,
    tolerance: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train a softmax network (two hidden layers by default), write a training report, and score the test set.

    The 'adam' solver trains and saves a ReLU network. 'lbfgs' trains MLlib's sigmoid network and ignores ``rate``.
    """
    if solver not in ("adam", "lbfgs"):
        raise ValueError(f"unknown solver '{solver}'")
    results = get_results_folder(spark, results_dir, "flower_classifier_train_evaluate")
    report_excluded_rows(
        results, read_table(spark, data_dir, "flower_samples"), is_valid_sample()
    )
    samples_df, scaler = prepare_samples(spark, data_dir, seed)
    train_df = spread(samples_df.filter(~col("is_test")))
    test_df = samples_df.filter("is_test")
    hyperparams = {
        "hidden": hidden,
        "seed": seed,
        **({} if tolerance is None else {"tolerance": tolerance}),
    }
    if solver == "lbfgs":
        hyperparams.update(classes=NUM_CLASSES, max_iterations=max_iterations)
        fit = SoftmaxClassifier.fit(
            train_df, MEASUREMENT_COLUMNS, "target", **hyperparams
        )
        scored_df = fit.predict(test_df)
    else:
        config = NetworkTrainingConfig(
            max_epochs=max_iterations, rate=rate, **hyperparams
        )
        feature_vector = assemble_vector(MEASUREMENT_COLUMNS)
        fit = config.fit(
            train_df, feature_vector, "target", len(MEASUREMENT_COLUMNS), NUM_CLASSES
        )
        ModelStore.in_results(results).save(
            {"flower_classifier": fit.network, "flower_scaler": scaler}, asdict(config)
        )
        scored_df = test_df.withColumn(
            "predicted", fit.network.prediction(feature_vector)["predicted"]
        )
    results.write_json("training.json", fit.report())
    return _with_accuracy(results, scored_df.select("sample_id", "target", "predicted"))


def classifier_confusion(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Train the softmax network and return its confusion matrix counts on the test set."""
    predictions_df = flower_classifier_train_evaluate(spark, data_dir, results_dir)
    return predictions_df.groupBy("target", "predicted").agg(count("*").alias("n"))


def network_outputs(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Return the saved network's raw per-class outputs for every sample, for use as scores downstream."""
    return mlp_predict(spark, data_dir, models=models).drop("predicted", "strongest")


def mlp_predict(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Classify every sample with the saved network, both by the first output above the threshold and by argmax."""
    network = load_network(spark, data_dir, models)
    samples_df = read_table(spark, data_dir, "flower_samples")
    scaler = load_scaler(spark, data_dir, models) or fit_standard(
        samples_df, MEASUREMENT_COLUMNS
    )
    scored_df = network.forward(
        scaler.transform(samples_df, MEASUREMENT_COLUMNS), MEASUREMENT_COLUMNS
    )
    prediction_columns = {
        "predicted": network.first_confident(),
        "strongest": argmax(network.output_columns),
    }
    return scored_df.select("sample_id", *network.output_columns).withColumns(
        prediction_columns
    )


def network_error_by_class(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the mean squared error between the saved network's outputs and the one-hot target, per class."""
    network = load_network(spark, data_dir, models)
    samples_df, _ = prepare_samples(
        spark, data_dir, scaler=load_scaler(spark, data_dir, models)
    )
    scored_df = network.forward(samples_df, MEASUREMENT_COLUMNS)
    row_mse = mean_squared_difference(
        assemble_vector(network.output_columns), one_hot("target", NUM_CLASSES)
    )
    return scored_df.groupBy("target").agg(
        count("*").alias("n"), avg(row_mse).alias("mse")
    )


def mlp_gradient(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the saved network's loss and the summed gradient of each parameter over all valid samples."""
    network = load_network(spark, data_dir, models)
    samples_df, _ = prepare_samples(
        spark, data_dir, scaler=load_scaler(spark, data_dir, models)
    )
    n, total_loss, gradient = total_gradient(
        samples_df,
        MEASUREMENT_COLUMNS,
        "target",
        network.objective(),
        network.flatten(),
    )
    rows = [
        (name, index, grad, n, total_loss / (NUM_CLASSES * n) if n else None)
        for name, grads in network.with_parameters(gradient).tensors.items()
        for index, grad in enumerate(grads.ravel())
    ]
    return create_local_dataframe(
        spark,
        rows,
        "tensor_name string, place int, gradient double, n bigint, loss double",
    )


def _with_accuracy(results: Folder, predictions_df: DataFrame) -> DataFrame:
    metrics_df = predictions_df.agg(
        count("*").alias("n"), accuracy("predicted", "target").alias("accuracy")
    )
    return predictions_df.withColumn(
        "accuracy",
        lit(write_metrics(results, metrics_df).first().accuracy).cast("double"),
    )
