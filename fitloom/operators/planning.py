"""Synchronous solvers for Markov decision processes (MDPs): value iteration and batch Q-learning.

A discount near 1 takes thousands of sweeps, so each MDP's execution strategy is chosen by its edge
count. MDPs that fit in one task are solved in memory, many at a time. Larger ones stay distributed
and are solved with joins (see ``frontier``). Both strategies give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from fitloom.operators.arrow import (
    dense_codes,
    extend_schema,
    group_starts,
    map_sorted_groups,
)
from fitloom.operators.frontier import distributed_value_iteration
from fitloom.operators.partitioning import (
    SaltedJoin,
    cached,
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
)
from fitloom.operators.transitions import edge_columns, next_state_columns

# An MDP with more edges than this (about 100 MB of working memory) is solved with distributed joins.
MAX_TASK_EDGES = 1_000_000


def value_iteration(
    edges: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    discount: float,
    tolerance: float = 0.001,
    max_sweeps: int = 1_000_000,
) -> DataFrame:
    """Return ``q``, the state ``value`` and the number of ``sweeps`` applied, per state-action pair of each MDP.

    Values start at 0 and remain 0 for next states with no outgoing edges. An MDP converges on the first
    sweep that changes every value by less than ``tolerance``, and that sweep is discarded. If it doesn't
    converge within ``max_sweeps``, all three result columns are null.
    """
    if max_sweeps < 1:
        raise ValueError("value iteration needs at least one sweep")

    def solve_in_memory(graph: _TransitionGraph) -> dict[str, pa.Array]:
        values, sweeps = _iterate_to_convergence(graph, tolerance, max_sweeps)
        not_converged = sweeps[graph.state_of_pair] < 0
        results = {
            "q": graph.action_values(values),
            "value": values[graph.state_of_pair],
            "sweeps": sweeps[graph.state_of_pair],
        }
        return {
            name: pa.array(result, mask=not_converged)
            for name, result in results.items()
        }

    def solve_distributed(large_edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return distributed_value_iteration(
            large_edges_df, keys, state, discount, tolerance, max_sweeps
        )

    return _solve_processes(
        edges,
        keys,
        state,
        discount,
        solve_in_memory,
        solve_distributed,
        "q double, value double, sweeps int",
    )


def batch_q_learning(
    edges: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    discount: float,
    *,
    actions: int,
    step_size: float,
    sweeps: int,
) -> DataFrame:
    """Compute ``q`` per state-action pair, moving it by ``step_size`` towards its mean target on each sweep.

    Q-values start at 0 and remain 0 for ``actions`` never taken in a state. Terminal steps must have
    a null next state. Unlike sequential replay, the result doesn't depend on step order.
    """

    def solve_in_memory(graph: _TransitionGraph) -> dict[str, pa.Array]:
        untried_q = np.where(np.bincount(graph.state_of_pair) < actions, 0.0, -np.inf)
        q = np.zeros(len(graph.reward))
        for _ in range(sweeps):
            q += step_size * (
                graph.action_values(np.maximum(graph.best(q), untried_q)) - q
            )
        return {"q": pa.array(q)}

    def solve_distributed(large_edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        pair_cols = [*keys, *state, "action"]
        max_q = greatest(F.max("q"), when(count("*") < actions, 0.0)).alias("value")
        q_df = large_edges_df.select(*pair_cols).distinct().withColumn("q", lit(0.0))
        with _bellman_backup_by_join(large_edges_df, keys, state, discount) as backup:
            for _ in range(sweeps):
                targets_df = backup(q_df.groupBy(*keys, *state).agg(max_q)).select(
                    *pair_cols, col("q").alias("target")
                )
                updated_q = col("q") + step_size * (col("target") - col("q"))
                q_df = reliable_checkpoint(
                    _merge_by_key(q_df, targets_df, pair_cols).select(
                        *pair_cols, updated_q.alias("q")
                    )
                )
        return q_df

    return _solve_processes(
        edges, keys, state, discount, solve_in_memory, solve_distributed, "q double"
    )


def _solve_processes(
    edges: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    discount: float,
    solve_in_memory: Callable[[_TransitionGraph], dict[str, pa.Array]],
    solve_distributed: Callable[[DataFrame, Sequence[str]], DataFrame],
    result_schema: str,
) -> DataFrame:
    if not keys:
        edges, keys = edges.withColumn("_pooled", lit(0)), ["_pooled"]
    pair_cols = [*keys, *state, "action"]
    edges = reliable_checkpoint(
        edges.select(*edge_columns(keys, state), "prob", "reward")
    )

    def solve_batch(table: pa.Table, process_starts: np.ndarray) -> pa.Table:
        pair_starts = group_starts(table, pair_cols)
        result_table = table.select(pair_cols).take(pair_starts)
        with np.errstate(over="ignore", invalid="ignore"):
            for name, result in solve_in_memory(
                _TransitionGraph.of(table, state, process_starts, pair_starts, discount)
            ).items():
                result_table = result_table.append_column(name, result)
        return result_table

    def solve_small_processes(small_edges_df: DataFrame) -> DataFrame:
        order = [*state, "action", *next_state_columns(state)]
        return map_sorted_groups(
            small_edges_df,
            keys,
            order,
            solve_batch,
            extend_schema(edges, pair_cols, result_schema),
        )

    large_keys_df = (
        edges.groupBy(*keys).count().filter(col("count") > MAX_TASK_EDGES).select(*keys)
    )
    if large_keys_df.isEmpty():
        return solve_small_processes(edges).drop("_pooled")
    large_keys_df = reliable_checkpoint(large_keys_df)
    large_results_df = solve_distributed(
        join_lookup(edges, large_keys_df, keys, "left_semi"), keys
    )
    return (
        solve_small_processes(join_lookup(edges, large_keys_df, keys, "left_anti"))
        .unionByName(large_results_df)
        .drop("_pooled")
    )


@dataclass(frozen=True)
class _TransitionGraph:
    """A batch of MDPs as flat arrays. A pair is a state-action pair; edges into sink states are omitted."""

    process_of_state: np.ndarray
    state_of_pair: np.ndarray
    reward: np.ndarray
    pair_of_edge: np.ndarray
    next_of_edge: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        edges: pa.Table,
        state: Sequence[str],
        process_starts: np.ndarray,
        pair_starts: np.ndarray,
        discount: float,
    ) -> _TransitionGraph:
        process_ids, pair_ids = (
            np.searchsorted(starts, np.arange(len(edges)), "right") - 1
            for starts in (process_starts, pair_starts)
        )
        state_arrays = [
            pa.chunked_array(edges[a].chunks + edges[b].chunks)
            for a, b in zip(state, next_state_columns(state))
        ]
        # IDs are assigned by first appearance, so states with outgoing edges come first, in sorted order.
        state_ids, next_state_ids = np.split(
            dense_codes([pa.chunked_array([process_ids, process_ids]), *state_arrays]),
            2,
        )
        prob = edges["prob"].to_numpy()
        next_has_edges = next_state_ids <= state_ids[-1]
        return cls(
            process_ids[np.unique(state_ids, return_index=True)[1]],
            state_ids[pair_starts],
            np.bincount(pair_ids, prob * edges["reward"].to_numpy()),
            pair_ids[next_has_edges],
            next_state_ids[next_has_edges],
            discount * prob[next_has_edges],
        )

    def action_values(self, values: np.ndarray) -> np.ndarray:
        return self.reward + np.bincount(
            self.pair_of_edge, self.weight * values[self.next_of_edge], len(self.reward)
        )

    def best(self, q: np.ndarray) -> np.ndarray:
        values = np.full(len(self.process_of_state), -np.inf)
        np.maximum.at(values, self.state_of_pair, q)
        return values

    def restricted(self, state_mask: np.ndarray) -> _TransitionGraph:
        """Return the subgraph selected by ``state_mask``, which must select whole MDPs."""
        pair_mask = state_mask[self.state_of_pair]
        edge_mask = pair_mask[self.pair_of_edge]
        new_state_ids = np.cumsum(state_mask) - 1
        new_pair_ids = np.cumsum(pair_mask) - 1
        return type(self)(
            self.process_of_state[state_mask],
            new_state_ids[self.state_of_pair[pair_mask]],
            self.reward[pair_mask],
            new_pair_ids[self.pair_of_edge[edge_mask]],
            new_state_ids[self.next_of_edge[edge_mask]],
            self.weight[edge_mask],
        )


def _iterate_to_convergence(
    graph: _TransitionGraph, tolerance: float, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's value and sweep count (-1 if not converged). Later sweeps skip finished MDPs."""
    active_states = np.arange(len(graph.process_of_state))
    final_values = np.zeros(len(active_states))
    sweeps = np.full(len(active_states), -1)
    values = np.zeros(len(active_states))
    _, process_starts, process_sizes = np.unique(
        graph.process_of_state, return_index=True, return_counts=True
    )
    for sweep in range(max_sweeps):
        new_values = graph.best(graph.action_values(values))
        residual = np.maximum.reduceat(np.abs(new_values - values), process_starts)
        should_continue = (residual >= tolerance) & (residual < np.inf)
        if not should_continue.all():
            converged_mask = np.repeat(residual < tolerance, process_sizes)
            active_mask = np.repeat(should_continue, process_sizes)
            (
                final_values[active_states[converged_mask]],
                sweeps[active_states[converged_mask]],
            ) = (values[converged_mask], sweep)
            if not active_mask.any():
                break
            graph = graph.restricted(active_mask)
            active_states = active_states[active_mask]
            new_values = new_values[active_mask]
            process_sizes = process_sizes[should_continue]
            process_starts = np.cumsum(process_sizes) - process_sizes
        values = new_values
    return final_values, sweeps


@contextmanager
def _bellman_backup_by_join(
    edges: DataFrame, keys: Sequence[str], state: Sequence[str], discount: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a Bellman backup function that computes ``q`` per state-action pair from every state's ``value``.

    Edges are salted and partitioned by next state once, so a sweep shuffles only values and partial sums. Each
    state-action pair also gets a self-loop that carries its expected reward.
    """
    pair_cols = [*keys, *state, "action"]
    next_state_names = dict(zip(state, next_state_columns(state)))
    rewards_df = edges.groupBy(*pair_cols).agg(
        F.sum(col("prob") * col("reward")).alias("reward")
    )
    self_loops_df = rewards_df.withColumns(
        {next_name: col(name) for name, next_name in next_state_names.items()}
    )
    non_terminal_df = edges.dropna(subset=next_state_columns(state)).drop("reward")
    backup_edges_df = reliable_checkpoint(
        non_terminal_df.unionByName(self_loops_df, allowMissingColumns=True)
    )
    salted_join = SaltedJoin(backup_edges_df, [*keys, *next_state_columns(state)])
    partitioned_df = salted_join.scatter(backup_edges_df).repartition(
        get_shuffle_partitions(edges.sparkSession), *salted_join.join_keys
    )

    def backup(values_df: DataFrame) -> DataFrame:
        q = F.sum(coalesce("reward", discount * col("prob") * col("value"))).alias("q")
        replicated_df = salted_join.replicate(
            values_df.withColumnsRenamed(next_state_names)
        ).hint("shuffle_hash")
        return (
            partitioned_df.join(replicated_df, salted_join.join_keys)
            .groupBy(*pair_cols)
            .agg(q)
        )

    with cached(partitioned_df):
        yield backup


def _merge_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union two DataFrames and take the maximum of each non-key column per key.

    A join would square the plan's size estimate, which checkpoints propagate between sweeps. After about
    twenty sweeps, multiplying those estimates would dominate Spark's run time.
    """
    union_df = old_df.unionByName(new_df, allowMissingColumns=True)
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in union_df.columns if name not in keys]
    )
