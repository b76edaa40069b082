"""Estimate a Markov decision process from logged steps.

A state is one or more columns. The next state has the same columns with the prefix ``next_``.
``keys`` identify independent learners or processes; without keys, all steps are pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fitloom.operators.partitioning import join_lookup

# Action values within this tolerance of a state's maximum are treated as ties.
TIE_TOLERANCE = 1e-9


def next_state_columns(state_cols: Sequence[str]) -> list[str]:
    return [f"next_{name}" for name in state_cols]


def edge_columns(keys: Sequence[str], state_cols: Sequence[str]) -> list[str]:
    """Return the columns that identify a (state, action, next state) transition."""
    return [*keys, *state_cols, "action", *next_state_columns(state_cols)]


def count_transitions(
    steps: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate the count ``n`` and ``reward_total`` per transition. Both are additive across loads and micro-batches."""
    totals = [count("*").alias("n"), F.sum("reward").alias("reward_total")]
    return steps.groupBy(*edge_columns(keys, state_cols)).agg(*totals, *extra_aggs)


def estimate_transition_model(
    counts: DataFrame, keys: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``prob`` and mean ``reward`` per transition from ``count_transitions``, without smoothing."""
    state_action_count = F.sum("n").over(
        Window.partitionBy(*keys, *state_cols, "action")
    )
    return counts.select(
        *edge_columns(keys, state_cols),
        "n",
        (col("n") / state_action_count).alias("prob"),
        (col("reward_total") / col("n")).alias("reward"),
    )


def action_values(
    transitions: DataFrame,
    state_values: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    discount: float,
) -> DataFrame:
    """Compute ``q`` per state and action with one Bellman backup. Missing state values default to 0."""
    next_values = state_values.select(*keys, *state_cols, "value").toDF(
        *keys, *next_state_columns(state_cols), "value"
    )
    backup_target = col("reward") + discount * coalesce("value", lit(0.0))
    joined_df = join_lookup(
        transitions, next_values, [*keys, *next_state_columns(state_cols)], "left"
    )
    return joined_df.groupBy(*keys, *state_cols, "action").agg(
        F.sum(col("prob") * backup_target).alias("q")
    )


def flag_best_action(
    q_values: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    prefer_largest: bool = True,
) -> DataFrame:
    """Add ``is_best`` to flag each state's highest-``q`` action, breaking ties by the largest or smallest action."""
    state_window = Window.partitionBy(*keys, *state_cols)
    is_tied = coalesce(
        col("q") >= F.max("q").over(state_window) - TIE_TOLERANCE, lit(True)
    )
    best_action = (F.max if prefer_largest else F.min)(
        when(col("is_best"), col("action"))
    ).over(state_window)
    return q_values.withColumn("is_best", is_tied).withColumn(
        "is_best", col("action") == best_action
    )


def greedy_policy(
    q_values: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    prefer_largest: bool = True,
) -> DataFrame:
    """Return the row with the best action for each state. The action is null if the state has no ``q``."""
    best_actions = (
        flag_best_action(q_values, keys, state_cols, prefer_largest)
        .filter("is_best")
        .drop("is_best")
    )
    return best_actions.withColumn("action", when(col("q").isNotNull(), col("action")))
