"""Scaling, encoding and splitting of the flower samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions import tensors
from fitloom.functions.draws import assign_fold
from fitloom.functions.numeric import all_of, is_finite, snap_to_zero
from fitloom.operators import profile
from fitloom.operators.scaling import Scaler, fit_standard
from fitloom.operators.splitting import random_split, two_way_sizes
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.tables import read_table

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
NUM_CLASSES = 3
SEED = 42
FIRST_TEST_FOLD = 8


def is_valid_sample() -> Column:
    """Return a predicate that checks all measurements are finite and the class label is in range."""
    return all_of(map(is_finite, MEASUREMENT_COLUMNS)) & col("target").between(
        0, NUM_CLASSES - 1
    )


def prepare_samples(
    spark: SparkSession,
    data_dir: Location,
    seed: int = SEED,
    scaler: Scaler | None = None,
) -> tuple[DataFrame, Scaler]:
    """Return the standardised valid samples with an ``is_test`` flag, and the scaler (fitted on them if omitted)."""
    valid_df = read_table(spark, data_dir, "flower_samples").filter(is_valid_sample())
    scaler = scaler or fit_standard(valid_df, MEASUREMENT_COLUMNS)
    is_test = assign_fold(seed, ["sample_id"]) >= FIRST_TEST_FOLD
    return (
        scaler.transform(valid_df, MEASUREMENT_COLUMNS).withColumn("is_test", is_test),
        scaler,
    )


def standard_scale(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Standardise the measurement columns of all samples, and save the scaler for use on other tables."""
    samples_df = read_table(spark, data_dir, "flower_samples")
    scaler = fit_standard(samples_df, MEASUREMENT_COLUMNS)
    results = get_results_folder(spark, results_dir, "standard_scale")
    ModelStore.in_results(results).save(
        {"flower_scaler": scaler}, {"columns": MEASUREMENT_COLUMNS}
    )
    scaled_df = scaler.transform(samples_df, MEASUREMENT_COLUMNS)
    return scaled_df.select(
        "sample_id", *[snap_to_zero(name).alias(name) for name in MEASUREMENT_COLUMNS]
    )


def count_classes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the distinct classes, which determines the size of a network's output layer."""
    return profile.count_classes(
        read_table(spark, data_dir, "flower_samples"), "target"
    )


def one_hot(spark: SparkSession, data_dir: Location) -> DataFrame:
    """One-hot encode each sample's class as an array with one element per distinct class."""
    num_classes = count_classes(spark, data_dir).first().n_classes
    encoded_columns = {
        "n_classes": lit(num_classes),
        "indicator": tensors.one_hot("target", num_classes),
    }
    return (
        read_table(spark, data_dir, "flower_samples")
        .select("sample_id", "target")
        .withColumns(encoded_columns)
    )


def train_test_split(
    spark: SparkSession, data_dir: Location, *, seed: int = SEED
) -> DataFrame:
    """Split all samples at random into exactly 80% for training and 20% for testing."""
    ids_df = read_table(spark, data_dir, "flower_samples").select("sample_id")
    return random_split(ids_df, "sample_id", two_way_sizes, seed)
