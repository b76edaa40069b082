"""Test frontier-based value iteration against full sweeps in a single task."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.operators import frontier, partitioning, planning
from fitloom.operators.frontier import Frontier, distributed_value_iteration
from fitloom.sources.scratch import ManagedFolder
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import assert_rows_equal

EDGE_SCHEMA = (
    "process int, state int, action int, next_state int, prob double, reward double"
)


def make_chain_mdp(process: int, length: int) -> list[tuple]:
    """Build a chain MDP with reward 1 per step towards state 0, so state s converges after exactly s sweeps."""
    return [(process, state, 0, state - 1, 1.0, 1.0) for state in range(1, length + 1)]


def test_join_row_count_decreases_as_states_converge(spark, monkeypatch):
    edges = create_local_dataframe(spark, make_chain_mdp(1, 5), EDGE_SCHEMA)
    join_counts = []
    original_sent = Frontier.sent

    def sent_spy(*args):
        updates_df = partitioning.staged(original_sent(*args))
        join_counts.append(updates_df.filter("NOT is_carried").count())
        return updates_df

    monkeypatch.setattr(Frontier, "sent", sent_spy)
    solver = Frontier(edges, ["process"], ["state"], 1.0)
    history_df = solver.swept(
        solver.backed_up(edges.select("process", "state", lit(0.0).alias("value"))), 5
    )
    assert join_counts == [4, 3, 2, 1, 0]
    assert_rows_equal(
        history_df.select("state", "value2", "value6"),
        [(s, min(s, 2.0) + 0.0, s + 0.0) for s in range(1, 6)],
    )


def test_distributed_iteration_prunes_finished_processes_and_matches_single_task(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    random_mdp = [
        (
            2,
            state,
            action,
            [None, 0, int(rng.integers(45))][outcome],
            1 / 3,
            rng.normal(),
        )
        for state in range(40)
        for action in range(1 + state % 3)
        for outcome in range(3)
    ]
    unconverged_mdp = [(3, 1, 0, 1, 1.0, 1e9)]
    overflowing_mdp = [(4, 1, 0, 1, 1.0, 1.5e308)]
    edges = create_local_dataframe(
        spark,
        [*make_chain_mdp(1, 2), *random_mdp, *unconverged_mdp, *overflowing_mdp],
        EDGE_SCHEMA,
    )
    expected = planning.value_iteration(
        edges, ["process"], ["state"], 0.5, max_sweeps=11
    ).collect()
    assert {row.process: row.sweeps for row in expected} == {
        1: 2,
        2: 4,
        3: None,
        4: None,
    }

    active_processes = []

    class FrontierSpy(Frontier):
        def __init__(self, *args):
            super().__init__(*args)
            active_processes.append({row.process for row in self.links.collect()})

    monkeypatch.setattr(frontier, "Frontier", FrontierSpy)
    monkeypatch.setattr(frontier, "SWEEPS_PER_ROUND", 4)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    assert_rows_equal(
        distributed_value_iteration(edges, ["process"], ["state"], 0.5, 0.001, 11),
        expected,
    )
    assert active_processes == [{1, 2, 3, 4}, {2, 3}, {3}]


def test_many_sweeps_checkpoint_periodically_and_retain_only_latest_table(
    spark, monkeypatch
):
    monkeypatch.setattr(planning, "MAX_TASK_EDGES", 0)
    monkeypatch.setattr(frontier, "ROUNDS_PER_BACKUP", 3)
    table_paths = []
    retained_counts = []
    original_store = ManagedFolder.store

    def store_spy(folder, df):
        retained_counts.append(sum(path.exists() for path in table_paths))
        table_paths.append(Path(folder.path))
        return original_store(folder, df)

    monkeypatch.setattr(ManagedFolder, "store", store_spy)
    self_loop_df = create_local_dataframe(
        spark, [(0, 1, 0, 1, 1.0, 1.0)], EDGE_SCHEMA
    ).drop("process")
    value = (1 - 0.8**31) / 0.2
    assert_rows_equal(
        planning.value_iteration(self_loop_df, [], ["state"], 0.8),
        [(1, 0, 1 + 0.8 * value, value, 31)],
    )
    initial_writes = 1
    backup_writes = 2
    round_writes = 32 / frontier.SWEEPS_PER_ROUND
    assert len(table_paths) == initial_writes + backup_writes + round_writes
    assert max(retained_counts) == 1 and not any(path.exists() for path in table_paths)


def test_rejects_zero_max_sweeps(spark):
    with pytest.raises(ValueError, match="at least one sweep"):
        planning.value_iteration(
            create_local_dataframe(spark, [], EDGE_SCHEMA),
            ["process"],
            ["state"],
            0.5,
            max_sweeps=0,
        )
