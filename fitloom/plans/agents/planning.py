"""Model-based learning: estimating transition models from logs and solving them for policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    raise_error,
    trunc,
    unix_seconds,
)

from fitloom.functions.numeric import is_finite
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.operators.planning import value_iteration
from fitloom.operators.transitions import (
    action_values,
    count_transitions,
    edge_columns,
    greedy_policy,
    flag_best_action,
    estimate_transition_model,
)
from fitloom.plans.agents.logs import DISCOUNT, STATE_COLUMNS, read_training_transitions
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

PROCESS_KEYS = ["process_id"]
PROCESS_STATE_COLUMNS = ["state_id"]


def value_iteration_from_counts(
    counts: DataFrame, keys: Sequence[str], discount: float
) -> DataFrame:
    """Run ``value_iteration`` on the output of ``count_transitions``. The query fails if values don't converge."""
    q_values = value_iteration(
        estimate_transition_model(counts, keys, STATE_COLUMNS),
        keys,
        STATE_COLUMNS,
        discount,
    )
    return q_values.withColumn(
        "q",
        coalesce("q", raise_error("the state values don't settle; lower the discount")),
    )


def plan_policies(counts: DataFrame, keys: Sequence[str], discount: float) -> DataFrame:
    """Compute each state's greedy ``action`` and its ``value`` from the output of ``count_transitions``."""
    return greedy_policy(
        value_iteration_from_counts(counts, keys, discount), keys, STATE_COLUMNS
    ).select(*keys, *STATE_COLUMNS, "action", "value")


def count_transitions_by_run(spark: SparkSession, data_dir: Location) -> DataFrame:
    return count_transitions(
        read_training_transitions(spark, data_dir).distinct(), ["run_id"], STATE_COLUMNS
    )


def estimate_transitions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate each run's transition probabilities and mean rewards from its training steps."""
    edges = estimate_transition_model(
        count_transitions_by_run(spark, data_dir), ["run_id"], STATE_COLUMNS
    )
    return edges.withColumnRenamed("reward", "mean_reward")


def pooled_action_values(
    spark: SparkSession, data_dir: Location, *, discount: float = DISCOUNT
) -> DataFrame:
    """Compute each observed action's Q-value from all runs' pooled transitions, and flag the best action per state."""
    counts = reliable_checkpoint(
        count_transitions(
            read_training_transitions(spark, data_dir).distinct(), [], STATE_COLUMNS
        )
    )
    q_values = value_iteration_from_counts(counts, [], discount)
    visit_counts = counts.groupBy(*STATE_COLUMNS, "action").agg(F.sum("n").alias("n"))
    return flag_best_action(
        visit_counts.join(q_values, [*STATE_COLUMNS, "action"]).drop("value", "sweeps"),
        [],
        STATE_COLUMNS,
    )


def _read_valid_edges(spark: SparkSession, data_dir: Location) -> DataFrame:
    edges = read_table(spark, data_dir, "decision_edges")
    return edges.filter(is_finite("reward") & col("prob").between(0, 1)).distinct()


def solve_processes(
    spark: SparkSession,
    data_dir: Location,
    *,
    discount: float = DISCOUNT,
    tolerance: float = 0.001,
    max_sweeps: int = 20_000,
) -> DataFrame:
    """Solve the input Markov decision processes by value iteration, returning nulls for any that don't converge."""
    q_values = value_iteration(
        _read_valid_edges(spark, data_dir),
        PROCESS_KEYS,
        PROCESS_STATE_COLUMNS,
        discount,
        tolerance,
        max_sweeps,
    )
    return greedy_policy(q_values, PROCESS_KEYS, PROCESS_STATE_COLUMNS).select(
        *PROCESS_KEYS, *PROCESS_STATE_COLUMNS, "value", "action", "sweeps"
    )


def lookahead_values(
    spark: SparkSession,
    data_dir: Location,
    *,
    horizon: int = 2,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Compute finite-horizon Q-values for the input decision processes with ``horizon`` steps remaining."""
    edges = reliable_checkpoint(_read_valid_edges(spark, data_dir))
    q_values = edges.groupBy(*PROCESS_KEYS, *PROCESS_STATE_COLUMNS, "action").agg(
        F.sum(col("prob") * col("reward")).alias("q")
    )
    for _ in range(horizon - 1):
        state_values = reliable_checkpoint(
            q_values.groupBy(*PROCESS_KEYS, *PROCESS_STATE_COLUMNS).agg(
                F.max("q").alias("value")
            )
        )
        q_values = action_values(
            edges, state_values, PROCESS_KEYS, PROCESS_STATE_COLUMNS, discount
        )
    return q_values


def lookahead_policy(
    spark: SparkSession,
    data_dir: Location,
    *,
    horizon: int = 2,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Select each state's greedy action with ``horizon`` steps remaining, breaking ties by the largest action."""
    return greedy_policy(
        lookahead_values(spark, data_dir, horizon=horizon, discount=discount),
        PROCESS_KEYS,
        PROCESS_STATE_COLUMNS,
    )


def transition_model_merge(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Merge all runs' steps into the stored ``transition_model`` by calendar week (starting Monday, UTC).

    Each week is upserted into ``weekly_counts`` in a separate commit, and the model is the sum over all weeks. A week
    is reprocessed when its logged step count exceeds the stored count, so late-arriving steps are counted exactly once.
    """
    results = get_results_folder(spark, results_dir, "transition_model_merge")
    weekly_table = StoredTable(results / "weekly_counts", keys=["week"])
    utc_date = date_from_unix_date(
        floor(unix_seconds("logged_at") / 86_400).cast("int")
    )
    steps = read_training_transitions(spark, data_dir, "logged_at").withColumn(
        "week", trunc(utc_date, "week").cast("string")
    )
    weekly_counts = reliable_checkpoint(
        count_transitions(steps.drop("logged_at").distinct(), ["week"], STATE_COLUMNS)
    )
    for week, step_count in sorted(
        weekly_counts.groupBy("week").agg(F.sum("n")).collect()
    ):
        if step_count > (stored_counts := weekly_table.notes.get("steps", {})).get(
            week, 0
        ):
            weekly_table.add(
                weekly_counts.filter(col("week") == week),
                steps={**stored_counts, week: step_count},
            )
    edge_keys = edge_columns([], STATE_COLUMNS)
    totals = [F.sum(name).alias(name) for name in ("n", "reward_total")]
    model = (
        weekly_table.read(weekly_counts.schema)
        .groupBy(*edge_keys)
        .agg(*totals, count("*").cast("int").alias("n_loads"))
    )
    return (
        StoredTable(results / "transition_model", keys=edge_keys).replace(model).read()
    )
