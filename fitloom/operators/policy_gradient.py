"""Policy-gradient (REINFORCE) losses and training over logged episodes.

Steps have ``run_id``, ``episode_id``, ``t``, an ``obs`` array, the logged ``action``, the
``standardised`` return of ``episodes.returns_to_go`` and their run's ``batch_size`` in episodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, max_by, struct

from fitloom.functions.tensors import vector_to_columns, indexed_column_names
from fitloom.model import split_parameters
from fitloom.operators.arrow import to_matrix
from fitloom.operators.networks import PolicyNetwork
from fitloom.operators.optimisers import Adam, OptimiserState
from fitloom.operators.ordered import (
    compute_integer_ranges,
    with_row_number,
    with_running_total,
)
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.sequential import fold, iter_waves

# A training record's kind is 'update' (a batch loss), 'checkpoint' (the state needed to resume) or 'final'.
RECORD_SCHEMA = (
    "run_id bigint, kind string, update_no bigint, n_episodes int, loss double, last_episode_id bigint, "
    "n_steps bigint, parameters array<double>, first_moment array<double>, second_moment array<double>, "
    "gradient array<double>"
)


def score_observations(steps_df: DataFrame, policy: PolicyNetwork) -> DataFrame:
    """Add the output columns of ``PolicyNetwork.forward`` for the ``obs`` array."""
    input_cols = indexed_column_names("_obs", policy.sizes["inputs"])
    return policy.forward(
        steps_df.select("*", *vector_to_columns("obs", input_cols)), input_cols
    ).drop(*input_cols)


def episode_losses(steps_df: DataFrame, policy: PolicyNetwork) -> DataFrame:
    """Return each episode's ``n_steps``, ``total_reward`` and contribution to the batch ``loss`` under a fixed policy."""
    weighted_log_prob = (
        col("standardised") * get("log_probs", col("action")) / col("batch_size")
    )
    return (
        score_observations(steps_df, policy)
        .groupBy("run_id", "episode_id")
        .agg(
            count("*").alias("n_steps"),
            F.sum("reward").alias("total_reward"),
            F.sum(-weighted_log_prob).alias("loss"),
        )
    )


def train_policies(
    steps_df: DataFrame,
    initial_policy: PolicyNetwork,
    checkpoints_df: DataFrame,
    optimiser: Adam,
    checkpoint_interval: int,
) -> Iterator[DataFrame]:
    """Train one policy per run, with one update per batch of episodes. ``steps_df`` is read more than once.

    Lazily yields the records of all runs up to their next checkpoint; training continues only as the caller iterates.
    A run resumes from its latest checkpoint that ends a full batch and covers all steps up to that point.
    """
    layout = initial_policy.layout
    initial_params = initial_policy.flatten()

    def process_segment(
        segment: pa.Table, previous_state: pa.Table, is_last_segment: bool
    ) -> pa.Table:
        if previous_state.num_rows:
            state = _TrainingState.restore(previous_state.to_pylist()[0])
        else:
            state = _TrainingState(
                segment["run_id"][0].as_py(),
                initial_params,
                *np.zeros((3, len(initial_params))),
            )
        if segment.num_rows:
            _train_segment(state, segment, layout, optimiser, checkpoint_interval)
        if is_last_segment and state.n_episodes:
            state.update(optimiser, checkpoint_interval)
        records = state.records
        if not is_last_segment:
            records.append(state.snapshot("open"))
        elif not segment.num_rows or segment["is_last_episode"][-1].as_py():
            records.append(state.snapshot("final"))
        table = pa.Table.from_pylist(records, previous_state.schema)
        return table.append_column(
            "carry", pa.array([record["kind"] == "open" for record in records])
        )

    episodes_df = _number_episodes(steps_df)
    is_batch_end = col("episode_no") % col("batch_size") == 0
    batch_ends_df = episodes_df.filter(is_batch_end).select(
        "run_id", col("episode_id").alias("last_episode_id"), "n_steps"
    )
    valid_checkpoints_by_run = checkpoints_df.join(
        batch_ends_df, batch_ends_df.columns, "left_semi"
    ).groupBy("run_id")
    latest_checkpoint = max_by(struct(*checkpoints_df.columns), "update_no").alias(
        "latest"
    )
    state_df = reliable_checkpoint(
        valid_checkpoints_by_run.agg(latest_checkpoint).select("latest.*")
    )

    runs_df = episodes_df.groupBy("run_id").agg(F.max("episode_no").alias("episodes"))
    runs_df = reliable_checkpoint(
        runs_df.join(state_df.select("run_id", "update_no"), "run_id", "left").fillna(
            {"update_no": 0}
        )
    )
    updates_ahead = expr("(episode_no - 1) div batch_size - update_no AS updates_ahead")
    is_last_episode = expr("episode_no = episodes AS is_last_episode")
    schedule_df = join_lookup(episodes_df, runs_df, ["run_id"]).select(
        "run_id", "episode_id", updates_ahead, is_last_episode
    )
    train_df = steps_df.select(
        "run_id", "episode_id", "t", "obs", "action", "standardised", "batch_size"
    )
    train_df = join_lookup(
        train_df, schedule_df.filter("updates_ahead >= 0"), ["run_id", "episode_id"]
    )
    # Runs with no remaining training steps still need their final record.
    waves = iter_waves(
        train_df, "run_id", expr(f"updates_ahead div {checkpoint_interval}")
    )
    for wave_df, _ in chain([next(waves, (train_df, 0))], waves):
        records_df = reliable_checkpoint(
            fold(wave_df, state_df, "run_id", ["episode_id", "t"], process_segment)
        )
        yield records_df
        state_df = records_df.filter("kind = 'checkpoint'")


def _number_episodes(steps_df: DataFrame) -> DataFrame:
    """Return each episode's ``episode_no`` and cumulative ``n_steps`` within its run."""
    episodes_df = reliable_checkpoint(
        steps_df.groupBy("run_id", "episode_id", "batch_size").agg(
            count("*").alias("n_steps")
        )
    )
    keys_and_order = ["run_id"], ["episode_id"]
    ranges = compute_integer_ranges(episodes_df, *keys_and_order)
    return reliable_checkpoint(
        with_row_number(
            with_running_total(episodes_df, *keys_and_order, "n_steps", ranges),
            *keys_and_order,
            "episode_no",
            ranges,
        )
    )


@dataclass
class _TrainingState:
    """A run's optimiser state, with the accumulated loss and gradient of the current batch."""

    run_id: int
    parameters: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    gradient: np.ndarray
    update_no: int = 0
    n_episodes: int = 0
    loss: float = 0.0
    last_episode_id: int | None = None
    n_steps: int = 0
    records: list[dict[str, Any]] = field(default_factory=list)

    @classmethod
    def restore(cls, record: dict[str, Any]) -> _TrainingState:
        values = {name: value for name, value in record.items() if name != "kind"}
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )

    def snapshot(self, kind: str) -> dict[str, Any]:
        return {
            name: value for name, value in vars(self).items() if name != "records"
        } | {"kind": kind}

    def update(self, optimiser: Adam, checkpoint_interval: int) -> None:
        """Apply one bias-corrected Adam step for the current batch and reset the accumulators."""
        optimiser_state = OptimiserState(
            self.parameters, self.update_no, self.first_moment, self.second_moment
        )
        self.parameters, self.update_no, self.first_moment, self.second_moment = (
            optimiser.step(optimiser_state, self.gradient)
        )
        batch_summary = {
            name: getattr(self, name)
            for name in ("run_id", "update_no", "n_episodes", "loss")
        }
        self.records.append(batch_summary | {"kind": "update"})
        self.gradient = np.zeros_like(self.gradient)
        self.n_episodes = 0
        self.loss = 0.0
        if self.update_no % checkpoint_interval == 0:
            self.records.append(self.snapshot("checkpoint"))


def _train_segment(
    state: _TrainingState,
    segment: pa.Table,
    layout: list[tuple[int, ...]],
    optimiser: Adam,
    checkpoint_interval: int,
) -> None:
    """Train on one segment of steps, updating ``state`` in place. A segment may start or end mid-episode."""
    batch_size = segment["batch_size"][0].as_py()
    episode_ids = segment["episode_id"].to_numpy()
    observations = to_matrix([segment["obs"].combine_chunks()])
    actions = segment["action"].to_numpy()
    weights = segment["standardised"].to_numpy() / batch_size
    is_episode_start = np.append(
        episode_ids[0] != state.last_episode_id, episode_ids[1:] != episode_ids[:-1]
    )
    batch_ids = (state.n_episodes + np.cumsum(is_episode_start) - 1) // batch_size
    for indices in np.split(
        np.arange(len(segment)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        if batch_ids[indices[0]] > 0:
            state.update(optimiser, checkpoint_interval)
        params = split_parameters(state.parameters, layout)
        loss, gradient = _weighted_log_loss(
            params, observations[indices], actions[indices], weights[indices]
        )
        state.loss = state.loss + loss
        state.gradient = state.gradient + gradient
        state.n_episodes += int(is_episode_start[indices].sum())
        state.n_steps += len(indices)
        state.last_episode_id = int(episode_ids[indices[-1]])


def _weighted_log_loss(
    params: list[np.ndarray],
    observations: np.ndarray,
    actions: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss ``-sum(weights * log probability of the action)`` and its gradient."""
    w1, b1, w2, b2 = params
    hidden = np.maximum(observations @ w1 + b1, 0.0)
    logits = hidden @ w2 + b2
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot_actions = actions[:, None] == np.arange(len(b2))
    grad_logits = weights[:, None] * (np.exp(log_probs) - one_hot_actions)
    grad_hidden = (grad_logits @ w2.T) * (hidden > 0)
    grads = [
        observations.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
    return float(-weights @ log_probs[one_hot_actions]), np.concatenate(
        [grad.ravel() for grad in grads]
    )
