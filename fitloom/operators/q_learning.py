"""Tabular Q-learning by replaying each run's logged steps in order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fitloom.operators.arrow import dense_codes, extend_schema
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.sequential import fold
from fitloom.operators.transitions import next_state_columns
from fitloom.sources.tables import create_local_dataframe

STEP_SIZE = 0.1


def replay(
    steps: DataFrame,
    state_cols: Sequence[str],
    order_cols: Sequence[str],
    num_actions: int,
    q_table: DataFrame | None = None,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Return the final ``q`` and ``n_updates`` for each existing or updated (``run_id``, state, action).

    Each step has an ``action`` below ``num_actions``, a ``reward``, a next state, ``terminal``, and its
    run's ``discount`` and ``initial_q``. ``q_table`` holds existing entries to resume from. ``last_step`` is
    the last order column's value at the entry's latest update, or null if this call did not update it.
    """
    key_cols = ["run_id", *state_cols, "action"]
    schema = extend_schema(steps, key_cols, "q double, n_updates bigint")
    q_table = (
        create_local_dataframe(steps.sparkSession, [], schema)
        if q_table is None
        else q_table.select(*schema.names)
    )
    q_table = q_table.withColumn("last_step", lit(None).cast("bigint"))
    required_cols = [
        *key_cols,
        *order_cols,
        *next_state_columns(state_cols),
        "reward",
        "terminal",
        "discount",
        "initial_q",
    ]

    def update_state(segment: pa.Table, entries: pa.Table, is_last: bool) -> pa.Table:
        if segment.num_rows:
            entries = _apply_q_updates(
                segment, entries, state_cols, num_actions, step_size
            )
        return entries.append_column("carry", pa.repeat(not is_last, entries.num_rows))

    return fold(
        steps.select(*required_cols, col(order_cols[-1]).cast("bigint").alias("_step")),
        q_table,
        "run_id",
        order_cols,
        update_state,
    )


def replay_new_steps(
    steps: DataFrame,
    learners: DataFrame,
    q_table: DataFrame,
    state_cols: Sequence[str],
    num_actions: int,
) -> DataFrame:
    """Apply unprocessed steps to a stored Q-table and return the updated entries.

    ``learners`` has each run's ``discount`` and ``initial_q``; steps of other runs are ignored.
    Each entry includes its run's ``initial_q`` and ``last_seq``, the last step that updated it.
    The high-water mark is stored in the same rows as the values, so no step is applied twice.
    """
    high_water_marks = q_table.groupBy("run_id").agg(
        F.max("last_seq").alias("last_seq")
    )
    runs = reliable_checkpoint(
        learners.select("run_id", "discount", "initial_q").join(
            high_water_marks, "run_id", "left"
        )
    )
    new_steps = join_lookup(steps, runs, ["run_id"]).filter(
        coalesce(col("seq") > col("last_seq"), lit(True))
    )
    entries = replay(
        new_steps,
        state_cols,
        ["seq"],
        num_actions,
        q_table.join(runs, "run_id", "left_semi"),
    )
    updated_entries = entries.filter(col("last_step").isNotNull()).withColumnRenamed(
        "last_step", "last_seq"
    )
    return updated_entries.join(runs.select("run_id", "initial_q"), "run_id")


def _apply_q_updates(
    steps: pa.Table,
    entries: pa.Table,
    state_cols: Sequence[str],
    num_actions: int,
    step_size: float,
) -> pa.Table:
    states = {
        name: pa.chunked_array(
            entries[name].chunks + steps[name].chunks + steps[next_name].chunks
        )
        for name, next_name in zip(state_cols, next_state_columns(state_cols))
    }
    codes = dense_codes(states.values())
    entry_codes, state_codes, next_state_codes = np.split(
        codes, [len(entries), len(entries) + len(steps)]
    )
    entry_indices = (entry_codes, entries["action"].to_numpy())
    step_indices = (state_codes, steps["action"].to_numpy())

    initial_q = np.full(
        (codes.max() + 1, num_actions), steps["initial_q"][0].as_py(), dtype=np.float64
    )
    initial_q[entry_indices] = entries["q"].to_numpy()
    # Python lists are several times faster than NumPy for scalar access.
    q = initial_q.tolist()
    discounts = np.where(
        steps["terminal"].to_numpy(), 0.0, steps["discount"].to_numpy()
    )
    columns = (*step_indices, steps["reward"].to_numpy(), discounts, next_state_codes)
    for state, action, reward, discount, next_state in zip(
        *[column.tolist() for column in columns]
    ):
        row = q[state]
        row[action] += step_size * (
            reward + discount * max(q[next_state]) - row[action]
        )

    update_counts = np.zeros(initial_q.shape, dtype=np.int64)
    has_entry = np.zeros(initial_q.shape, dtype=bool)
    update_counts[entry_indices] = entries["n_updates"].to_numpy()
    np.add.at(update_counts, step_indices, 1)
    has_entry[entry_indices] = has_entry[step_indices] = True
    last_update_indices = np.zeros(initial_q.shape, dtype=np.int64)
    last_update_indices[entry_indices] = np.arange(len(entries))
    np.maximum.at(
        last_update_indices, step_indices, len(entries) + np.arange(len(steps))
    )
    output_codes, action = np.nonzero(has_entry)
    first_indices = np.unique(codes, return_index=True)[1][output_codes]
    return pa.table(
        {
            "run_id": pa.repeat(steps["run_id"][0], len(output_codes)),
            **{name: values.take(first_indices) for name, values in states.items()},
            "action": action,
            "q": np.array(q)[has_entry],
            "n_updates": update_counts[has_entry],
            "last_step": pa.chunked_array(
                entries["last_step"].chunks + steps["_step"].chunks
            ).take(last_update_indices[has_entry]),
        }
    )
