"""Read the step logs in a data directory into plain Python objects."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.helpers import DataFolder, is_finite


def is_learnable(row) -> bool:
    is_complete = is_finite(row.reward, row.next_pos_bin, row.next_vel_bin)
    return row.phase == "train" and row.action in (0, 1, 2) and is_complete


def as_step(row) -> tuple:
    return (
        (row.pos_bin, row.vel_bin),
        row.action,
        row.reward,
        (row.next_pos_bin, row.next_vel_bin),
        row.terminal,
    )


def read_transitions(data: DataFolder) -> list:
    return data.rows("transitions", unique_by=["run_id", "seq"])


def read_runs(data: DataFolder) -> dict:
    return {row.run_id: row for row in data.rows("agent_runs")}


def steps_by_run(rows) -> dict[int, list[tuple]]:
    steps = defaultdict(list)
    for row in filter(is_learnable, rows):
        steps[row.run_id].append(as_step(row))
    return steps


def car_steps_by_run(data: DataFolder) -> dict[int, list[tuple]]:
    position_edges = np.linspace(-1.2, 0.6, 20)
    velocity_edges = np.linspace(-0.07, 0.07, 20)
    steps = defaultdict(list)

    def discretize(position, velocity):
        return int(np.digitize(position, position_edges)), int(
            np.digitize(velocity, velocity_edges)
        )

    for row in data.rows("car_steps", unique_by=["run_id", "episode_id", "t"]):
        if (
            row.phase == "train"
            and row.action in (0, 1, 2)
            and is_finite(row.pos, row.vel, row.next_pos, row.next_vel)
        ):
            reward = row.next_pos - 0.6 + abs(row.next_vel) - 0.07
            step = (
                discretize(row.pos, row.vel),
                row.action,
                reward,
                discretize(row.next_pos, row.next_vel),
                row.terminal,
            )
            steps[row.run_id].append(step)
    return steps


def read_latest_checkpoints(data: DataFolder) -> dict[int, dict[str, float | None]]:
    checkpoints = defaultdict(dict)
    for row in data.rows("saved_entries"):
        checkpoints[row.run_id, row.trial][row.entry_key] = row.entry_value
    return defaultdict(
        dict,
        {run_id: checkpoints[run_id, trial] for run_id, trial in sorted(checkpoints)},
    )
