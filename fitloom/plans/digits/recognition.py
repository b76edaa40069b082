"""Train and evaluate ReLU network classifiers on digit images or arbitrary tabular data."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, forall, lit, mode, size
from pyspark.sql.types import ArrayType

from fitloom.functions.numeric import is_finite
from fitloom.operators.metrics import accuracy
from fitloom.operators.partitioning import reliable_checkpoint, spread
from fitloom.operators.relu_network import NetworkTrainingConfig, ReluNetwork
from fitloom.operators.scaling import Scaler, fit_standard_vector
from fitloom.plans.digits.data import is_valid_image, read_images
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import (
    log,
    report_excluded_rows,
    write_losses,
    write_metrics,
)

NUM_CLASSES = 10
SPLITS = ("train", "test")
MODEL, SCALER = "classifier", "classifier_scaler"


def digit_classifier_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    hidden: Sequence[int] = NetworkTrainingConfig.hidden,
    max_epochs: int = NetworkTrainingConfig.max_epochs,
    rate: float = NetworkTrainingConfig.rate,
    l2: float = NetworkTrainingConfig.l2,
    tolerance: float = NetworkTrainingConfig.tolerance,
    patience: int = NetworkTrainingConfig.patience,
) -> DataFrame:
    """Train a ReLU network on the labelled training images until the loss plateaus, then classify the test images."""
    results = get_results_folder(spark, results_dir, "digit_classifier_train_evaluate")
    images = read_images(spark, data_dir)
    is_valid = col("split").isin(*SPLITS) & is_valid_image()
    report_excluded_rows(results, images, is_valid)
    config = NetworkTrainingConfig(hidden, max_epochs, rate, l2, tolerance, patience)
    predictions = train_and_test(
        images.filter(is_valid), "pixels", "label", NUM_CLASSES, config, results
    )
    return predictions.drop("split", "pixels")


def table_classifier_train_evaluate(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    features: Sequence[str] = ("features",),
    label: str = "label",
    hidden: Sequence[int] = NetworkTrainingConfig.hidden,
    max_epochs: int = NetworkTrainingConfig.max_epochs,
    rate: float = NetworkTrainingConfig.rate,
    l2: float = NetworkTrainingConfig.l2,
    tolerance: float = NetworkTrainingConfig.tolerance,
    patience: int = NetworkTrainingConfig.patience,
) -> DataFrame:
    """Train and evaluate a ReLU network on any Parquet table with a ``split`` column and zero-based labels.

    ``features`` names numeric or fixed-length array columns. Rows with missing or non-finite features are excluded.
    """
    results = get_results_folder(spark, results_dir, "table_classifier_train_evaluate")
    df = spark.read.parquet(os.fspath(data_dir))
    feature_arrays = [
        df[name] if isinstance(df.schema[name].dataType, ArrayType) else F.array(name)
        for name in features
    ]
    df = df.withColumn(
        "_vector", concat(*[array.cast("array<double>") for array in feature_arrays])
    )
    num_features, max_label = (
        df.filter("split = 'train'")
        .agg(mode(size("_vector"), True), F.max(label))
        .first()
    )
    is_valid = (
        col("split").isin(*SPLITS)
        & (size("_vector") == num_features)
        & forall("_vector", is_finite)
    )
    report_excluded_rows(results, df, is_valid)
    config = NetworkTrainingConfig(hidden, max_epochs, rate, l2, tolerance, patience)
    num_classes = int(max_label or 0) + 1
    return train_and_test(
        df.filter(is_valid), "_vector", label, num_classes, config, results
    ).drop("_vector")


def train_and_test(
    df: DataFrame,
    features_column: str,
    label_column: str,
    num_classes: int,
    config: NetworkTrainingConfig,
    results: Folder,
) -> DataFrame:
    """Standardise features across all rows, train on the labelled 'train' rows, and classify all 'test' rows.

    Saves the configuration, loss history, model, scaler, training report and accuracy metrics.
    Returns the test rows with ``predicted``, ``probability``, ``epochs_done`` and ``last_loss`` added.
    """
    df = spread(df)
    is_labelled = col(label_column).between(0, num_classes - 1)
    if (scaler := fit_standard_vector(df, features_column)) is None:
        raise ValueError("there are no training rows")
    train_df = df.filter((col("split") == "train") & is_labelled)
    fit = config.fit(
        train_df, features_column, label_column, len(scaler.offset), num_classes, scaler
    )

    results.write_json("config.json", asdict(config))
    results.write_json("training.json", fit.report())
    log.info("%s", fit.report())
    write_losses(results, fit.losses)
    store = ModelStore.in_results(results).save(
        {MODEL: fit.network, SCALER: scaler}, asdict(config)
    )

    prediction = store.load(MODEL, ReluNetwork).prediction(
        store.load(SCALER, Scaler).scaled_vector(features_column)
    )
    scored = df.filter(col("split") == "test").withColumn("_prediction", prediction)
    scored = reliable_checkpoint(scored.select(*df.columns, "_prediction.*"))
    metrics = count("*").alias("n"), accuracy("predicted", label_column).alias(
        "accuracy"
    )
    write_metrics(results, scored.filter(is_labelled).agg(*metrics))
    return scored.withColumns(
        {"epochs_done": lit(len(fit.losses)), "last_loss": lit(float(fit.losses[-1]))}
    )
