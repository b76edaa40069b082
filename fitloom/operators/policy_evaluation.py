"""Exact policy evaluation on the empirical dynamics of logged steps, without sampling episodes.

One aggregation reduces the log to its distinct outcomes. Policies are then evaluated in parallel, each by
backward induction over the remaining steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, var_pop, when

from fitloom.operators.arrow import extend_schema, map_sorted_groups, to_matrix
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.transitions import edge_columns, next_state_columns
from fitloom.sources.tables import create_local_dataframe

# Outcomes are sent to every task. This limit is about 50 MB, more than 500 states and 3 actions can produce.
MAX_OUTCOMES = 1_000_000

EVALUATION_METRICS_SCHEMA = "mean_reward double, std_reward double, win_rate double"


def evaluate_policies(
    steps_df: DataFrame,
    is_start: Column,
    agents_df: DataFrame,
    policies_df: DataFrame,
    state_cols: Sequence[str],
    actions: int,
    horizon: int,
) -> DataFrame:
    """Return the mean and standard deviation of episode reward, and the termination probability, per ``run_id``.

    An episode begins in the state of a random starting step. Each of up to ``horizon`` transitions follows a random
    logged step with the same state and action, falling back to the same state; if there is none, the episode ends.
    ``policies_df`` holds the action probabilities (``chances``) per run and state, and ``agents_df`` holds each
    run's defaults for other states. All three metrics are null if no step starts an episode.
    """
    masked_next_state = {
        name: when(~col("terminal"), col(name))
        for name in next_state_columns(state_cols)
    }
    agg_exprs = [count("*"), count_if(is_start), avg("reward"), var_pop("reward")]
    outcomes_df = (
        steps_df.withColumns(masked_next_state)
        .groupBy(*edge_columns([], state_cols))
        .agg(*agg_exprs)
    )
    outcomes_df = reliable_checkpoint(
        outcomes_df.toDF(
            *edge_columns([], state_cols), "n", "starts", "reward", "variance"
        )
    )
    num_outcomes, num_starts = outcomes_df.agg(count("*"), F.sum("starts")).first()
    if num_outcomes > MAX_OUTCOMES:
        raise ValueError(
            f"the log has {num_outcomes} distinct outcomes; bin its states into a coarser grid"
        )
    schema = extend_schema(agents_df, ["run_id"], EVALUATION_METRICS_SCHEMA)
    if not num_starts:
        return agents_df.select(
            "run_id",
            *[lit(None).cast("double").alias(name) for name in schema.names[1:]],
        )
    dynamics = _TransitionDynamics(outcomes_df.toArrow(), state_cols, actions)
    state_id_rows = [
        (*state, state_id) for state, state_id in dynamics.number_of.items()
    ]
    state_ids_df = create_local_dataframe(
        steps_df.sparkSession,
        state_id_rows,
        extend_schema(steps_df, state_cols, "number int"),
    )
    indexed_policies_df = join_lookup(policies_df, state_ids_df, state_cols)

    def evaluate_batch(table: pa.Table, run_starts: np.ndarray) -> pa.Table:
        action_probs = to_matrix([table["chances"].combine_chunks()])
        metrics = []
        for start, end in pairwise([*run_starts, len(table)]):
            policy = np.tile(action_probs[start], (len(dynamics.number_of), 1))
            policy[table["number"][start + 1 : end].to_numpy()] = action_probs[
                start + 1 : end
            ]
            metrics.append(dynamics.grade(policy, horizon))
        return pa.table(
            [table["run_id"].take(run_starts), *map(list, zip(*metrics))], schema.names
        )

    # A run's default row from ``agents_df`` has a null state number, so it sorts first.
    combined_df = indexed_policies_df.select("run_id", "chances", "number").unionByName(
        agents_df.select("run_id", "chances"), True
    )
    return map_sorted_groups(
        combined_df, ["run_id"], ["number"], evaluate_batch, schema
    )


class _TransitionDynamics:
    """Transition outcomes as arrays. One extra absorbing state represents the end of any episode."""

    def __init__(self, outcomes: pa.Table, state_cols: Sequence[str], actions: int):
        states, next_states = (
            list(zip(*[outcomes[name].to_pylist() for name in names]))
            for names in (state_cols, next_state_columns(state_cols))
        )
        self.number_of = {
            state: state_id for state_id, state in enumerate(dict.fromkeys(states))
        }
        self.here = np.array([self.number_of[state] for state in states])
        self.after = np.array(
            [self.number_of.get(state, len(self.number_of)) for state in next_states]
        )
        self.is_won = np.array([None in state for state in next_states])
        self.action, self.n, start_counts, self.reward, self.variance = (
            outcomes[name].to_numpy()
            for name in ("action", "n", "starts", "reward", "variance")
        )
        self.start_chances = (
            np.bincount(self.here, start_counts, len(self.number_of) + 1)
            / start_counts.sum()
        )
        self.tries = np.zeros((len(self.number_of), actions))
        np.add.at(self.tries, (self.here, self.action), self.n)

    def grade(self, policy: np.ndarray, horizon: int) -> tuple[float, float, float]:
        fallback_probs = (policy * (self.tries == 0)).sum(axis=1) / self.tries.sum(
            axis=1
        )
        outcome_probs = self.n * (
            policy[self.here, self.action] / self.tries[self.here, self.action]
            + fallback_probs[self.here]
        )

        def compute_expectation(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                self.here, outcome_probs * values, len(self.start_chances)
            )

        means = variances = win_probs = np.zeros(len(self.start_chances))
        for _ in range(horizon):
            returns = self.reward + means[self.after]
            means = compute_expectation(returns)
            variances = compute_expectation(
                self.variance
                + variances[self.after]
                + (returns - means[self.here]) ** 2
            )
            win_probs = compute_expectation(self.is_won + win_probs[self.after])
        mean = self.start_chances @ means
        return (
            mean,
            np.sqrt(self.start_chances @ (variances + (means - mean) ** 2)),
            self.start_chances @ win_probs,
        )
