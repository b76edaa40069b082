"""Epsilon-greedy action selection for saved car agents on logged states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from fitloom.functions import control
from fitloom.operators import acting
from fitloom.plans.agents.logs import NUM_ACTIONS, STATE_COLUMNS, with_run_settings
from fitloom.plans.agents.saved import read_saved_entries
from fitloom.sources.folders import Location
from fitloom.sources.tables import read_table

SEED = 42

# The last step before epsilon decay starts, by agent type.
DECAY_AFTER = {"tabular": 100_000, "value-iteration": 1_000_000}


def exploration_rate(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the exploration probability (epsilon) of each training step from its agent's decay schedule."""
    decay_after = coalesce(
        *[when(col("agent") == agent, step) for agent, step in DECAY_AFTER.items()]
    )
    runs = read_table(spark, data_dir, "agent_runs").filter(
        col("agent").isin(*DECAY_AFTER)
    )
    steps = (
        read_table(spark, data_dir, "transitions")
        .filter("phase = 'train'")
        .select("run_id", "seq")
        .distinct()
    )
    steps = with_run_settings(
        steps,
        runs.withColumn("decay_after", decay_after),
        "exploration_prob",
        "decay_after",
    )
    epsilon = control.exploration_rate("seq", "exploration_prob", col("decay_after"))
    return steps.select("run_id", "seq", epsilon.alias("epsilon"))


def act_from_policy(
    spark: SparkSession, data_dir: Location, *, seed: int = SEED
) -> DataFrame:
    """Choose an epsilon-greedy action for each logged state of a value-iteration agent from its latest saved policy."""
    states = _read_logged_states(spark, data_dir, "value-iteration")
    policy = read_saved_entries(spark, data_dir, "policy", None)
    actions = acting.act_from_policy(
        states, policy, ["run_id", *STATE_COLUMNS], ["run_id", "seq"], NUM_ACTIONS, seed
    )
    return actions.select("run_id", "seq", "policy_action", "explored", "chosen_action")


def act_from_q(
    spark: SparkSession, data_dir: Location, *, seed: int = SEED
) -> DataFrame:
    """Choose an epsilon-greedy action for each logged state of a tabular agent from its latest saved Q table."""
    states = _read_logged_states(spark, data_dir, "tabular")
    q_table = read_saved_entries(spark, data_dir, "q", None)
    actions = acting.act_from_q(
        states,
        q_table,
        ["run_id", *STATE_COLUMNS],
        ["run_id", "seq"],
        NUM_ACTIONS,
        seed,
    )
    return actions.select(
        "run_id", "seq", "best_q", "greedy_action", "explored", "chosen_action"
    )


def _read_logged_states(
    spark: SparkSession, data_dir: Location, agent: str
) -> DataFrame:
    """Read the logged states for one agent type and add ``epsilon``, which is zero outside training."""
    runs = read_table(spark, data_dir, "agent_runs").filter(col("agent") == agent)
    steps = (
        read_table(spark, data_dir, "transitions")
        .select("run_id", "seq", "phase", *STATE_COLUMNS)
        .distinct()
    )
    epsilon = when(col("phase") == "train", col("exploration_prob")).otherwise(0.0)
    return with_run_settings(steps, runs, "exploration_prob", "initial_q").withColumn(
        "epsilon", epsilon
    )
