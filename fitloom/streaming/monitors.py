"""Streaming monitors for episodes, training metrics, incoming scans and a deployed regression model's error."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    log,
    max_by,
    struct,
    when,
)

from fitloom.functions.numeric import snap_to_zero
from fitloom.operators.episodes import episode_return
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.scaling import Scaler
from fitloom.operators.tracking import (
    SERIES_KEYS,
    get_last_step_readings,
    deduplicate_readings,
)
from fitloom.plans.agents import pole
from fitloom.plans.agents.logs import EPISODE_KEYS, STEP_KEYS
from fitloom.plans.digits.data import load_clusterer
from fitloom.plans.digits.datasets import decode_scans
from fitloom.plans.timings.data import SETTING_COLUMNS, is_valid_timing
from fitloom.plans.timings.regression import load_regression
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe, stream_table
from fitloom.streaming.deliveries import (
    drop_duplicates_within_batches,
    deduplicate_steps,
)
from fitloom.streaming.runner import write_stream_to_table

# A pole episode is truncated after this step.
LAST_POLE_STEP = 499

# The design range of each kernel setting. Scaling uses fixed bounds because a stream's min and max are not yet known.
SETTING_RANGES = {
    **dict.fromkeys(["mwg", "nwg"], (16, 128)),
    "kwg": (16, 32),
    **dict.fromkeys(["mdimc", "ndimc", "mdima", "ndimb"], (8, 32)),
    "kwi": (2, 8),
    **dict.fromkeys(["vwm", "vwn"], (1, 8)),
    **dict.fromkeys(["strm", "strn", "sa", "sb"], (0, 1)),
}

STATUS_SCHEMA = (
    "run_id bigint, metric string, last_step bigint, last_reading double, window_mean double, window_size int, "
    "readings array<struct<step: bigint, reading: double, logged_at: timestamp>>"
)


def stream_episode_returns(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    discount: float = pole.DISCOUNT,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each pole episode's length, returns and completeness flag in the ``episodes`` table."""
    stream = stream_table(spark, data_dir, "pole_steps", files_per_batch).filter(
        col("t") >= 0
    )
    steps = deduplicate_steps(
        stream.select(*STEP_KEYS, "reward", "terminal"),
        ["run_id"],
        {"episode_id": 7, "t": 9},
    )
    end_step = F.max(when(col("terminal") | (col("t") == LAST_POLE_STEP), col("t")))
    episodes = steps.groupBy(*EPISODE_KEYS).agg(
        count("*").alias("n_steps"),
        episode_return().alias("total_reward"),
        episode_return(discount).alias("discounted_return"),
        ((count("*") - 1 == F.max("t")) & end_step.eqNullSafe(F.max("t"))).alias(
            "is_complete"
        ),
    )
    table = StoredTable(
        get_results_folder(spark, results_dir, "stream_episode_returns") / "episodes",
        keys=EPISODE_KEYS,
    )
    return write_stream_to_table(episodes, table, "update", interval).read(
        episodes.schema
    )


def stream_tracked_metrics(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    window: int = 100,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each series' latest reading and its mean over the last ``window`` steps in the ``statuses`` table.

    Each status row stores its window of readings. An evicted step can never re-enter the window,
    so no other state is needed.
    """
    statuses = StoredTable(
        get_results_folder(spark, results_dir, "stream_tracked_metrics") / "statuses",
        keys=SERIES_KEYS,
    )

    def compute_statuses(batch_df: DataFrame) -> DataFrame:
        stored_statuses = statuses.read(
            STATUS_SCHEMA, batch_df.select(*SERIES_KEYS).distinct()
        )
        readings = deduplicate_readings(
            batch_df.unionByName(
                stored_statuses.select(*SERIES_KEYS, inline("readings"))
            )
        )
        return (
            get_last_step_readings(readings, window)
            .groupBy(*SERIES_KEYS)
            .agg(
                F.max("step").alias("last_step"),
                max_by("reading", "step").alias("last_reading"),
                snap_to_zero(avg("reading")).alias("window_mean"),
                count("*").cast("int").alias("window_size"),
                collect_list(struct("step", "reading", "logged_at")).alias("readings"),
            )
        )

    stream = stream_table(spark, data_dir, "run_metrics", files_per_batch)
    return (
        write_stream_to_table(stream, statuses, "append", interval, compute_statuses)
        .read(STATUS_SCHEMA)
        .drop("readings")
    )


def stream_digit_clusters(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode, cluster and deduplicate incoming scans, and append them to the ``scans`` table.

    The table is partitioned by status, which quarantines invalid scans.
    """
    prediction = (
        load_clusterer(spark, data_dir, models).prediction().alias("prediction")
    )
    scans = drop_duplicates_within_batches(
        stream_table(spark, data_dir, "digit_scans", files_per_batch), ["scan_id"]
    )
    scored = decode_scans(scans).select("scan_id", "status", prediction)
    # Drop the remaining duplicates after scoring, so the shuffle moves small predictions instead of image bytes.
    deduplicated = scored.select(
        "scan_id", "status", "prediction.cluster", "prediction.confidence"
    ).dropDuplicates(["scan_id"])
    table = StoredTable(
        get_results_folder(spark, results_dir, "stream_digit_clusters") / "scans",
        partition_by=["status"],
    )
    return (
        write_stream_to_table(deduplicated, table, "append", interval)
        .read(deduplicated.schema)
        .filter("status = 'ok'")
        .drop("status")
    )


def stream_runtime_metrics(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the saved regression model's cumulative error metrics, appending one row per batch to ``measures``."""
    prediction = load_regression(spark, data_dir, models).prediction(SETTING_COLUMNS)
    mins, maxs = np.array([SETTING_RANGES[name] for name in SETTING_COLUMNS]).T
    valid_timings = stream_table(
        spark, data_dir, "kernel_timings", files_per_batch
    ).filter(is_valid_timing())
    scaled = Scaler(mins, maxs - mins).transform(valid_timings, SETTING_COLUMNS)
    scored = scaled.select(
        prediction.alias("prediction"), log("run_time").alias("target")
    )
    running_metrics = regression_metrics(scored, "prediction", "target").select(
        "n", "mse", "relative_error", "r2"
    )
    history = StoredTable(
        get_results_folder(spark, results_dir, "stream_runtime_metrics") / "measures"
    )
    initial_metrics = create_local_dataframe(
        spark, [(0, None, None, None)], running_metrics.schema
    )
    metrics = (
        write_stream_to_table(running_metrics, history, "complete", interval)
        .read(running_metrics.schema)
        .union(initial_metrics)
    )
    return metrics.agg(max_by(struct("*"), "n").alias("latest")).select("latest.*")
