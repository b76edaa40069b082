"""Data loading and preprocessing shared by all kernel timing jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.draws import assign_fold
from fitloom.functions.numeric import all_of, is_positive, safe_log
from fitloom.operators.scaling import Scaler, fit_minmax
from fitloom.sources.folders import Folder, Location
from fitloom.sources.models import ModelStore
from fitloom.sources.reports import report_excluded_rows
from fitloom.sources.tables import read_table, require_columns

# The tuning parameters of the matrix multiplication kernel, in the order that saved models expect.
SETTING_COLUMNS = tuple(
    "mwg nwg kwg mdimc ndimc mdima ndimb kwi vwm vwn strm strn sa sb".split()
)

# Folds below the validation fold are for training.
SEED = 123
VALIDATION_FOLD = 8
TEST_FOLD = 9

# A kernel is labelled slow if the log of its run time in milliseconds exceeds this threshold.
SLOW_THRESHOLD = 4.347130011700828


@dataclass(frozen=True)
class ScaledTimings:
    """Timings with setting columns min-max scaled to [0, 1], and the fitted scaler."""

    rows: DataFrame
    scaler: Scaler

    @classmethod
    def scale(cls, df: DataFrame, scaler: Scaler | None = None) -> ScaledTimings:
        scaler = scaler or fit_minmax(df, SETTING_COLUMNS)
        return cls(scaler.transform(df, SETTING_COLUMNS), scaler)

    @property
    def training(self) -> DataFrame:
        """The rows in the training and validation folds."""
        return self.rows.filter(col("fold") != TEST_FOLD)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("fold") == TEST_FOLD)


def has_all_settings() -> Column:
    return all_of(col(name).isNotNull() for name in SETTING_COLUMNS)


def is_valid_timing() -> Column:
    """Return a predicate that checks all settings are non-null and the run time is finite and positive."""
    return has_all_settings() & is_positive("run_time")


def read_timings(
    spark: SparkSession, data_dir: Location, seed: int = SEED
) -> DataFrame:
    """Read all timings with unscaled settings, and add the ``log_run_time`` and ``fold`` columns."""
    derived_columns = {
        "log_run_time": safe_log("run_time"),
        "fold": assign_fold(seed, ["timing_id"]),
    }
    return read_table(spark, data_dir, "kernel_timings").withColumns(derived_columns)


def prepare_timings(
    spark: SparkSession,
    data_dir: Location,
    seed: int = SEED,
    scaler: Scaler | None = None,
) -> ScaledTimings:
    """Read and scale the valid timings, fitting a min-max scaler on them if ``scaler`` is omitted."""
    return ScaledTimings.scale(
        read_timings(spark, data_dir, seed).filter(is_valid_timing()), scaler
    )


def load_scaler(
    spark: SparkSession, data_dir: Location, models: Location | None
) -> Scaler | None:
    """Load the training scaler, if saved. External models have none, so callers fit one on the scoring data."""
    store = ModelStore.for_input(spark, data_dir, models)
    return store.load_if_saved("settings_scaler", Scaler, features=len(SETTING_COLUMNS))


def prepare_training_timings(
    results: Folder, data_dir: Location, seed: int
) -> ScaledTimings:
    """Check that the required columns exist, report excluded rows, then call ``prepare_timings``."""
    require_columns(
        results.spark,
        data_dir,
        "kernel_timings",
        [*SETTING_COLUMNS, "timing_id", "run_time"],
    )
    report_excluded_rows(
        results,
        read_table(results.spark, data_dir, "kernel_timings"),
        is_valid_timing(),
    )
    return prepare_timings(results.spark, data_dir, seed)
