"""Profiling, feature preparation and splitting of the timing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.tensors import assemble_vector
from fitloom.operators import splitting
from fitloom.operators.profile import describe
from fitloom.plans.timings.data import (
    SEED,
    SETTING_COLUMNS,
    ScaledTimings,
    read_timings,
)
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table


def describe_columns(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every column except the id."""
    timings_df = read_table(spark, data_dir, "kernel_timings").drop("timing_id")
    return describe(timings_df, timings_df.columns)


def assemble_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Assemble the raw settings into a feature vector, keeping the id and run time and dropping the pandas index."""
    return read_timings(spark, data_dir).select(
        "timing_id", assemble_vector(SETTING_COLUMNS).alias("features"), "run_time"
    )


def log_transform(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Log-transform the run times to reduce right skew; invalid run times become null."""
    return read_timings(spark, data_dir).select("timing_id", "log_run_time")


def minmax_scale(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Min-max scale each setting to [0, 1] over the whole table, keeping one column per setting."""
    return ScaledTimings.scale(read_timings(spark, data_dir)).rows.select(
        "timing_id", *SETTING_COLUMNS
    )


def regression_features(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Build the feature table for all timings and save the fitted scaler for use on other tables."""
    timings = ScaledTimings.scale(read_timings(spark, data_dir))
    results = get_results_folder(spark, results_dir, "regression_features")
    ModelStore.in_results(results).save(
        {"settings_scaler": timings.scaler}, {"columns": SETTING_COLUMNS}
    )
    return timings.rows.select(
        "timing_id", assemble_vector(SETTING_COLUMNS).alias("features"), "log_run_time"
    )


def write_splits(
    spark: SparkSession, data_dir: Location, results_dir: Location | None, seed: int
) -> DataFrame:
    """Randomly split all timings 80/10/10, write them to ``splits`` partitioned by split, and read them back."""
    timings_df = read_table(spark, data_dir, "kernel_timings")
    splits_df = splitting.random_split(
        timings_df, "timing_id", splitting.three_way_sizes, seed
    )
    results = get_results_folder(spark, results_dir, "timing_splits")
    return (
        StoredTable(results / "splits", partition_by=["split"])
        .replace(splits_df, seed=seed)
        .read()
    )


def train_val_test_split(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Write an exact random 80/10/10 split of the timings and return each row's split assignment."""
    return write_splits(spark, data_dir, results_dir, seed).select("timing_id", "split")


def merge_splits(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Write the splits, then union the training and validation splits for a final fit, keeping duplicates."""
    splits_df = write_splits(spark, data_dir, results_dir, seed)
    return splitting.merge_splits(
        *[splits_df.where(col("split") == name) for name in ("train", "validation")]
    )


def ordered_split(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Split the timings 80/10/10 by ascending id, so that the latest rows are held out."""
    ids_df = read_table(spark, data_dir, "kernel_timings").select("timing_id")
    return splitting.ordered_split(ids_df, "timing_id", splitting.three_way_sizes)


def assign_batches(
    spark: SparkSession,
    data_dir: Location,
    *,
    epochs: int = 3,
    batch_size: int = 4096,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle the timings for each epoch and assign them to numbered mini-batches."""
    ids_df = read_table(spark, data_dir, "kernel_timings").select("timing_id")
    batches_df = splitting.assign_batches(
        ids_df, "timing_id", range(epochs), batch_size, seed
    )
    return batches_df.select("epoch", "timing_id", "place", "batch_id")
