"""Agent evaluation metrics and learning curves computed from logged episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from fitloom.functions.numeric import is_finite, snap_to_zero
from fitloom.operators import episodes
from fitloom.operators.episodes import (
    episode_outcomes,
    episode_return,
    summarize_outcomes,
)
from fitloom.operators.ordered import compute_integer_ranges
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.operators.tracking import moving_average
from fitloom.plans.agents.logs import (
    EPISODE_KEYS,
    STEP_KEYS,
    with_bins_and_shaped_reward,
    with_run_settings,
)
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

# A car must reach the goal within this many steps to win.
MAX_STEPS = 200


def _evaluation_outcomes(
    log: DataFrame, max_steps: int | None, *extra_dedup_keys: str
) -> DataFrame:
    steps = log.filter(col("phase") == "eval")
    if max_steps is not None:
        steps = steps.filter(col("t").between(0, max_steps - 1))
    return episode_outcomes(
        steps.select(*STEP_KEYS, *extra_dedup_keys, "reward", "terminal").distinct(),
        EPISODE_KEYS,
    )


def car_agent_evaluate(
    spark: SparkSession, data_dir: Location, *, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Compute each run's evaluation metrics from the raw car log: reward mean, standard deviation and win rate."""
    outcomes = _evaluation_outcomes(
        with_bins_and_shaped_reward(read_table(spark, data_dir, "car_steps")), max_steps
    )
    agent_types = read_table(spark, data_dir, "agent_runs").select("run_id", "agent")
    return agent_types.join(summarize_outcomes(outcomes, ["run_id"]), "run_id", "right")


def pole_agent_evaluate(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the mean and standard deviation of total reward over each cart-pole run's evaluation episodes."""
    outcomes = _evaluation_outcomes(read_table(spark, data_dir, "pole_steps"), None)
    return summarize_outcomes(outcomes, ["run_id"]).drop("win_rate")


def episode_summary(
    spark: SparkSession, data_dir: Location, *, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Compute each run's evaluation metrics from the transition log: reward mean, standard deviation and win rate."""
    outcomes = _evaluation_outcomes(
        read_table(spark, data_dir, "transitions"), max_steps, "seq"
    )
    return summarize_outcomes(outcomes, ["run_id"])


def agent_settings_comparison(
    spark: SparkSession, data_dir: Location, *, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Aggregate evaluation metrics by agent type and exploration probability, and identify each group's best run."""
    settings = ["agent", "exploration_prob"]
    outcomes = _evaluation_outcomes(
        read_table(spark, data_dir, "transitions"), max_steps, "seq"
    )
    outcomes = reliable_checkpoint(
        with_run_settings(
            outcomes, read_table(spark, data_dir, "agent_runs"), *settings
        )
    )
    sort_key = struct(-col("win_rate"), -col("n_episodes"), "run_id")
    run_metrics = summarize_outcomes(outcomes, [*settings, "run_id"])
    best_runs = run_metrics.groupBy(*settings).agg(
        count("*").alias("n_runs"), min_by("run_id", sort_key).alias("best_run_id")
    )
    summary = summarize_outcomes(outcomes, settings).join(best_runs, settings)
    return summary.select(
        *settings,
        "n_runs",
        "n_episodes",
        "mean_reward",
        "std_reward",
        "win_rate",
        "best_run_id",
    )


def episode_returns(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the length and discounted return of each episode in each phase, using the run's discount factor."""
    log = read_table(spark, data_dir, "transitions").filter(col("t") >= 0)
    steps = log.select(*STEP_KEYS, "seq", "phase", "reward").distinct()
    return (
        with_run_settings(steps, read_table(spark, data_dir, "agent_runs"), "discount")
        .groupBy("run_id", "phase", "episode_id")
        .agg(
            count("*").alias("n_steps"),
            episode_return("discount").alias("episode_return"),
        )
    )


def reward_curves(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    window: int = 30,
) -> DataFrame:
    """Write episode numbers and moving-average returns per run and phase to ``curves``, sorted for reads by run."""
    returns = reliable_checkpoint(episode_returns(spark, data_dir))
    smoothed = moving_average(
        returns, ["run_id", "phase"], "episode_id", "episode_return", window
    )
    curves = smoothed.withColumnRenamed("position", "episode_no").select(
        "run_id",
        "phase",
        "episode_id",
        "episode_no",
        "n_steps",
        "episode_return",
        "moving_average",
    )
    results = get_results_folder(spark, results_dir, "reward_curves")
    return StoredTable(results / "curves", keys=["run_id"]).replace(curves).read()


def returns_to_go(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each step's discounted return-to-go, both raw and standardised within its episode."""
    log = read_table(spark, data_dir, "transitions").filter(is_finite("reward"))
    steps = log.select(*EPISODE_KEYS, "seq", "reward").distinct()
    steps = with_run_settings(
        steps, read_table(spark, data_dir, "agent_runs"), "discount"
    )
    return_columns = [
        snap_to_zero(name).alias(name) for name in ("return_to_go", "standardised")
    ]
    steps = episodes.returns_to_go(
        steps,
        EPISODE_KEYS,
        "seq",
        "discount",
        compute_integer_ranges(log, EPISODE_KEYS, ["seq"]),
    )
    return steps.select("run_id", "seq", "episode_id", *return_columns)
