"""Epsilon-greedy action selection for a DataFrame of states, using a policy or a Q-table.

``states`` must have an ``epsilon`` column. Random draws depend only on the seed and the ``id_columns`` values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, when

from fitloom.functions.draws import choice, uniform
from fitloom.functions.numeric import argmax
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup


def act_from_policy(
    states: DataFrame,
    policy: DataFrame,
    state_keys: Sequence[str],
    id_columns: Sequence[str],
    num_actions: int,
    seed: int,
) -> DataFrame:
    """Add ``policy_action``, ``explored`` and ``chosen_action``. States not in the policy get a random action."""
    policy_lookup = reliable_checkpoint(
        policy.select(*state_keys, col("action").alias("policy_action"))
    )
    return _apply_exploration(
        join_lookup(states, policy_lookup, state_keys, "left"),
        "policy_action",
        id_columns,
        num_actions,
        seed,
    )


def act_from_q(
    states: DataFrame,
    q_table: DataFrame,
    state_keys: Sequence[str],
    id_columns: Sequence[str],
    num_actions: int,
    seed: int,
) -> DataFrame:
    """Add ``best_q``, ``greedy_action`` (ties go to the smallest action), ``explored`` and ``chosen_action``.

    Missing Q-values default to the ``initial_q`` of the corresponding row in ``states``.
    """
    q_columns = [f"_q{action}" for action in range(num_actions)]
    q_by_state = reliable_checkpoint(pivot_q_values(q_table, state_keys, q_columns))
    joined_df = join_lookup(states, q_by_state, state_keys, "left").withColumns(
        {name: coalesce(name, "initial_q") for name in q_columns}
    )
    greedy_df = joined_df.withColumns(
        {"best_q": array_max(array(*q_columns)), "greedy_action": argmax(q_columns)}
    )
    return _apply_exploration(
        greedy_df.drop(*q_columns), "greedy_action", id_columns, num_actions, seed
    )


def pivot_q_values(
    q_table: DataFrame, state_keys: Sequence[str], q_columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per state, with the ``q`` of action i in ``q_columns[i]``, or null if it is missing."""
    agg_exprs = [
        F.max(when(col("action") == action, col("q"))).alias(name)
        for action, name in enumerate(q_columns)
    ]
    return q_table.groupBy(*state_keys).agg(*agg_exprs)


def _apply_exploration(
    states: DataFrame,
    action_column: str,
    id_columns: Sequence[str],
    num_actions: int,
    seed: int,
) -> DataFrame:
    explored = uniform(seed, "explore", id_columns) < col("epsilon")
    random_action = choice(range(num_actions), uniform(seed, "action", id_columns))
    chosen_action = coalesce(when(~explored, col(action_column)), random_action)
    return states.withColumns({"explored": explored, "chosen_action": chosen_action})
