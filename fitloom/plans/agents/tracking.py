"""Reports on metrics logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.numeric import snap_to_zero
from fitloom.operators import tracking
from fitloom.operators.ordered import compute_integer_ranges
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.operators.tracking import SERIES_KEYS, deduplicate_readings
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table


def moving_average(
    spark: SparkSession, data_dir: Location, *, window: int = 30
) -> DataFrame:
    """Compute the moving average of each series, starting at the second full window of readings."""
    raw_metrics = read_table(spark, data_dir, "run_metrics")
    readings = deduplicate_readings(raw_metrics).drop("logged_at")
    ranges = compute_integer_ranges(raw_metrics, SERIES_KEYS, ["step"])
    smoothed = tracking.moving_average(
        readings, SERIES_KEYS, "step", "reading", window, ranges=ranges
    )
    smoothed = smoothed.filter(col("position") > window)
    return smoothed.select(
        *SERIES_KEYS,
        "step",
        "reading",
        snap_to_zero("moving_average").alias("moving_average"),
    )


def rolling_metrics(
    spark: SparkSession, data_dir: Location, *, window: int = 100
) -> DataFrame:
    """Compute the trailing rolling mean at each reading of each metric, including partial windows."""
    return tracking.rolling_means(
        read_table(spark, data_dir, "run_metrics"), window
    ).drop("logged_at")


def tracked_metrics_report(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    window: int = 100,
) -> DataFrame:
    """Report each step's learning rate and smoothed loss, reward and step time, and upsert them into ``report``."""
    readings = read_table(spark, data_dir, "run_metrics")
    report = reliable_checkpoint(
        tracking.build_step_report(
            readings, ["loss", "reward", "step_time"], ["lr"], window
        )
    )
    results = get_results_folder(spark, results_dir, "tracked_metrics_report")
    StoredTable(results / "report", keys=["run_id", "step"]).add(report)
    return report
