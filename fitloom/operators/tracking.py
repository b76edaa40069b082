"""Smoothing for metric series logged by training runs: ``run_id, metric, step, reading, logged_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, row_number, struct, when

from fitloom.functions.numeric import is_finite, snap_to_zero
from fitloom.operators.ordered import (
    Ranges,
    forward_fill,
    compute_integer_ranges,
    with_rolling_aggregates,
)
from fitloom.operators.partitioning import reliable_checkpoint

SERIES_KEYS = ["run_id", "metric"]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest finite reading per series and step (largest on ties), since resumed runs resend steps."""
    latest = F.max(struct("logged_at", "reading")).alias("latest")
    deduplicated_df = (
        readings.filter(is_finite("reading")).groupBy(*SERIES_KEYS, "step").agg(latest)
    )
    return deduplicated_df.select(
        *SERIES_KEYS, "step", "latest.reading", "latest.logged_at"
    )


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    window_size: int,
    include_first: bool = False,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add each row's one-based ``position`` and the ``moving_average`` over its trailing window.

    The average is null for partial windows, and for the first full window unless ``include_first`` is set.
    """
    averaged_df = with_rolling_aggregates(
        df,
        keys,
        [order_col],
        window_size,
        {"moving_average": avg(value_col)},
        ranges=ranges,
    )
    is_reported = col("position") > window_size - int(include_first)
    return averaged_df.withColumn(
        "moving_average", when(is_reported, col("moving_average"))
    )


def rolling_means(readings: DataFrame, window_size: int) -> DataFrame:
    """Deduplicate readings and add a ``rolling_mean`` over the last ``window_size`` rows, allowing partial windows."""
    aggregates = {"rolling_mean": avg("reading")}
    ranges = compute_integer_ranges(readings, SERIES_KEYS, ["step"])
    averaged_df = with_rolling_aggregates(
        deduplicate_readings(readings),
        SERIES_KEYS,
        ["step"],
        window_size,
        aggregates,
        ranges=ranges,
    )
    return averaged_df.withColumn("rolling_mean", snap_to_zero("rolling_mean")).drop(
        "position"
    )


def build_step_report(
    readings: DataFrame,
    smoothed_metrics: Sequence[str],
    raw_metrics: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Pivot to one row per run and step, forward-filling each metric's rolling mean or raw reading."""
    metrics = [*smoothed_metrics, *raw_metrics]
    means = rolling_means(readings.filter(col("metric").isin(metrics)), window_size)
    columns = [
        F.max(
            when(
                col("metric") == name,
                col("reading" if name in raw_metrics else "rolling_mean"),
            )
        ).alias(name)
        for name in metrics
    ]
    return forward_fill(
        reliable_checkpoint(means.groupBy("run_id", "step").agg(*columns)),
        ["run_id"],
        ["step"],
        metrics,
    )


def get_last_step_readings(readings: DataFrame, window_size: int) -> DataFrame:
    """Return the readings at the last ``window_size`` steps of each series.

    Expects the output of ``deduplicate_readings``. Spark applies the top-N limit within each task first.
    """
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(desc("step"))
    )
    return (
        readings.withColumn("_recency", recency_rank)
        .filter(col("_recency") <= window_size)
        .drop("_recency")
    )
