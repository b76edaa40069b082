"""Frontier-based value iteration for Markov decision processes (MDPs) that are too large for a single task.

The frontier is the set of states whose value changed in the last sweep. Each sweep propagates those deltas to
predecessor states and updates their values, so joins and shuffles shrink as states converge. Edges are salted and
partitioned by next state, and aren't reshuffled until an MDP finishes and its edges are dropped.

A round of sweeps runs as one query, in which only updated states carry over between sweeps. It writes one table of
all states, which replaces the previous round's table and shows the sweep at which each MDP finished.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    map_from_entries,
    map_values,
    struct,
    transform_values,
    try_element_at,
    when,
)

from fitloom.functions.numeric import first_true_index, is_finite
from fitloom.functions.tensors import indexed_column_names
from fitloom.operators.partitioning import (
    SaltedJoin,
    cached,
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
)
from fitloom.operators.transitions import action_values, next_state_columns
from fitloom.sources.reports import log
from fitloom.sources.scratch import ManagedFolder, create_scratch_folder
from fitloom.sources.stored import StoredTable

SWEEPS_PER_ROUND = 8

# Action values are updated incrementally. Recompute them in full after this many rounds, so that
# rounding errors don't accumulate.
ROUNDS_PER_BACKUP = 32

# Sentinel salt that no edge uses, so rows with it pass through the join unmatched.
CARRIED = -1


class Frontier:
    """Holds the edges of a set of MDPs and runs incremental sweeps over their states.

    A state table has each state's ``value0``, the map ``q`` of action values derived from those values, and their
    maximum as ``value1``. An updated state also has action-value deltas in ``gains``, and one more value per sweep.
    """

    def __init__(
        self,
        edges: DataFrame,
        keys: Sequence[str],
        state_cols: Sequence[str],
        discount: float,
    ):
        self.edges = edges
        self.keys = keys
        self.state = state_cols
        self.discount = discount
        self.own = [*keys, *state_cols]
        self.width = get_shuffle_partitions(edges.sparkSession)
        non_terminal_edges = edges.dropna(subset=next_state_columns(state_cols)).drop(
            "reward"
        )
        self.salting = SaltedJoin(
            non_terminal_edges, [*keys, *next_state_columns(state_cols)]
        )
        self.links = self.salting.scatter(non_terminal_edges).repartition(
            self.width, *self.salting.join_keys
        )

    def backed_up(self, values: DataFrame) -> DataFrame:
        """Build the state table from each state's ``value`` with a full Bellman backup over all edges."""
        q_values = action_values(
            self.edges, values, self.keys, self.state, self.discount
        )
        states = q_values.groupBy(*self.own).agg(
            _collect_action_map("q").alias("q"), F.max("q").alias("value1")
        )
        return states.join(values.withColumnRenamed("value", "value0"), self.own)

    def swept(self, states: DataFrame, sweeps: int) -> DataFrame:
        """Run the sweeps and return all states, with one new value column per sweep and the final ``q``."""
        names = indexed_column_names("value", sweeps + 2)
        updated_df = states.withColumn(
            "gains", lit(None).cast(states.schema["q"].dataType)
        )
        for i in range(2, len(names)):
            updated_df = self._revalued(
                self.sent(updated_df, names[:i]), states, names[2:i], names[i]
            )
        merged_df = states.join(
            updated_df.select(*self.own, "gains", *names[2:]).hint("shuffle_hash"),
            self.own,
            "left",
        )
        return merged_df.withColumns(
            {"q": _current_q(), **_fill_unchanged_values(names[2:])}
        ).drop("gains")

    def sent(self, updated_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return a ``gain`` for each edge into a state whose last two values differ, plus the accumulated gains.

        Both kinds of row come from a single scan of ``updated_df``, so sweeps can be chained.
        """
        delta = F.col(names[-1]) - F.col(names[-2])
        tagged_df = updated_df.withColumn("is_carried", explode(lit([True, False])))
        tagged_df = self.salting.replicate(
            self._as_next(tagged_df).filter(F.col("is_carried") | (delta != 0))
        )
        messages = tagged_df.filter(
            ~F.col("is_carried") | (F.col("_salt") == 0) & F.col("gains").isNotNull()
        ).select(
            *self.salting.keys,
            when(F.col("is_carried"), CARRIED).otherwise(F.col("_salt")).alias("_salt"),
            delta.alias("change"),
            *[when(F.col("is_carried"), F.col(name)).alias(name) for name in names[2:]],
            explode_outer(when(F.col("is_carried"), F.col("gains"))).alias(
                "own_action", "own_gain"
            ),
        )
        joined_df = self.links.join(
            messages.hint("shuffle_hash"), self.salting.join_keys, "right"
        )
        return joined_df.select(
            *self.keys,
            *[
                coalesce(col, next_col).alias(col)
                for col, next_col in zip(self.state, next_state_columns(self.state))
            ],
            coalesce("action", "own_action").alias("action"),
            coalesce("own_gain", self.discount * F.col("prob") * F.col("change")).alias(
                "gain"
            ),
            (F.col("_salt") == CARRIED).alias("is_carried"),
            *names[2:],
        ).filter(F.col("action").isNotNull())

    def _as_next(self, states: DataFrame) -> DataFrame:
        return states.withColumnsRenamed(
            dict(zip(self.state, next_state_columns(self.state)))
        )

    def _revalued(
        self, deltas: DataFrame, states: DataFrame, earlier: Sequence[str], name: str
    ) -> DataFrame:
        aggs = [F.max(column).alias(column) for column in earlier]
        action_deltas = deltas.groupBy(*self.own, "action").agg(
            F.sum("gain").alias("gain"), *aggs
        )
        grouped = action_deltas.repartition(self.width, *self.own).groupBy(*self.own)
        updated_df = states.join(
            grouped.agg(_collect_action_map("gain").alias("gains"), *aggs).hint(
                "shuffle_hash"
            ),
            self.own,
        )
        return updated_df.withColumns(
            {
                **_fill_unchanged_values(earlier),
                name: array_max(map_values(_current_q())),
            }
        )


def _collect_action_map(column: str) -> Column:
    return map_from_entries(collect_list(struct("action", column)))


def _current_q() -> Column:
    return transform_values(
        "q", lambda action, q: q + coalesce(try_element_at("gains", action), lit(0.0))
    )


def _fill_unchanged_values(names: Sequence[str]) -> dict[str, Column]:
    return {name: coalesce(name, "value1") for name in names}


def distributed_value_iteration(
    edges: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    discount: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Compute the same result as ``planning.value_iteration``, distributing each MDP across all tasks."""
    spark = edges.sparkSession
    state_keys = [*keys, *state_cols]
    state_table, results = _IterationStateTable(), StoredTable(
        results_folder := create_scratch_folder(spark)
    )
    values = state_table.keep(
        edges.select(*state_keys).distinct().withColumn("value", lit(0.0))
    )
    sweeps_done = 0
    while not (
        active_mdps := reliable_checkpoint(values.select(*keys).distinct())
    ).isEmpty():
        frontier = Frontier(
            join_lookup(edges, active_mdps, keys, "left_semi"),
            keys,
            state_cols,
            discount,
        )
        states = state_table.keep(frontier.backed_up(values))
        with cached(frontier.links):
            for _ in range(ROUNDS_PER_BACKUP):
                sweeps = min(SWEEPS_PER_ROUND, max_sweeps - sweeps_done)
                *names, lookahead_col = indexed_column_names("value", sweeps + 2)
                with cached(
                    states.repartition(frontier.width, *state_keys)
                ) as partitioned_df:
                    history = state_table.keep(frontier.swept(partitioned_df, sweeps))
                finished_df, history = _split_finished_processes(
                    history,
                    keys,
                    names,
                    tolerance,
                    sweeps_done,
                    sweeps_done + sweeps == max_sweeps,
                )
                states, sweeps_done = (
                    history.select(*state_keys, "q", names[-1], lookahead_col),
                    sweeps_done + sweeps,
                )
                states = states.toDF(*state_keys, "q", "value0", "value1")
                if finished_df is not None:
                    results.add(finished_df.select(*state_keys, "value", "sweeps"))
                    break
        values = states.select(*state_keys, F.col("value0").alias("value"))

    q_values = action_values(edges, results.read(), keys, state_cols, discount).join(
        results.read(), state_keys
    )
    q_values = reliable_checkpoint(
        q_values.withColumn("q", when(F.col("sweeps").isNotNull(), F.col("q")))
    )
    for folder in (state_table.folder, results_folder):
        folder.remove()
    return q_values


class _IterationStateTable:
    """Stores the latest iteration's state. Unlike a checkpoint, a table resets size estimates inflated by joins."""

    folder: ManagedFolder | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        previous_folder, self.folder = self.folder, create_scratch_folder(
            df.sparkSession
        )
        stored_df = self.folder.store(df)
        if previous_folder:
            previous_folder.remove()
        return stored_df


def _split_finished_processes(
    history: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    tolerance: float,
    sweeps_done: int,
    is_last_round: bool,
) -> tuple[DataFrame | None, DataFrame]:
    """Split states into (finished, active) by whether their MDP finished in this round.

    Finished states get ``value`` and ``sweeps`` columns. The first element is None if no MDP finished.
    """
    residuals = [F.max(F.abs(F.col(new) - F.col(old))) for old, new in pairwise(names)]
    stop_index = first_true_index(
        [(residual < tolerance) | ~is_finite(residual) for residual in residuals]
    )
    status_df = history.groupBy(*keys).agg(
        when(get(array(*residuals), stop_index) < tolerance, stop_index).alias("kept"),
        (stop_index.isNotNull() | lit(is_last_round)).alias("ends"),
        count_if(F.col(names[-1]) != F.col(names[-2])).alias("moving"),
    )
    num_mdps, num_finished, num_changed = status_df.agg(
        count("*"), count_if("ends"), F.sum("moving")
    ).first()
    log.info(
        "sweep %d changed %d states; %d of %d large processes end",
        sweeps_done + len(residuals),
        num_changed,
        num_finished,
        num_mdps,
    )
    if not num_finished:
        return None, history
    flagged_df = join_lookup(history, reliable_checkpoint(status_df), keys)
    result_cols = {
        "value": get(array(*names), F.col("kept")),
        "sweeps": sweeps_done + F.col("kept"),
    }
    return flagged_df.filter("ends").withColumns(result_cols), flagged_df.filter(
        ~F.col("ends")
    )
