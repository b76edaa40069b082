"""Test the pole policy jobs against a NumPy reference that uses numerical gradients."""

import math
from collections import defaultdict
from itertools import batched

import numpy as np
import pyarrow.compute as pc
import pytest

from fitloom.operators import ordered, sequential
from fitloom.plans import agents
from fitloom.plans.agents.pole import TrainingStore
from fitloom.sources.folders import Folder
from tests import logs
from tests.brute_force import policy_log_probs, returns_to_go
from tests.helpers import assert_rows_equal, is_finite


def pole_steps(data):
    return data.rows("pole_steps", unique_by=["run_id", "episode_id", "t"])


def is_observed(step) -> bool:
    return step.obs is not None and len(step.obs) == 4 and is_finite(*step.obs)


@pytest.fixture(scope="module")
def episodes(data):
    """Group valid training steps by episode for each run with a positive batch size."""
    runs = logs.read_runs(data)
    episodes_by_run = defaultdict(lambda: defaultdict(list))
    for step in filter(is_observed, pole_steps(data)):
        is_trainable = step.run_id in runs and runs[step.run_id].batch_size > 0
        if (
            is_trainable
            and step.phase == "train"
            and step.action in (0, 1)
            and is_finite(step.reward)
        ):
            episodes_by_run[step.run_id, runs[step.run_id].batch_size][
                step.episode_id
            ].append(step)
    return episodes_by_run


def make_loss_function(batch, batch_size):
    observations = np.array([step.obs for steps in batch for step in steps])
    actions = [step.action for steps in batch for step in steps]
    weights = (
        np.concatenate(
            [returns_to_go([step.reward for step in steps], 0.9)[1] for steps in batch]
        )
        / batch_size
    )
    return (
        lambda tensors: -weights
        @ policy_log_probs(observations, **tensors)[range(len(actions)), actions]
    )


@pytest.fixture(scope="module")
def trained(data, episodes):
    """Return the expected loss rows and each run's final tensors from a reference Adam implementation."""
    loss_rows, final_tensors = [], {}
    for (run_id, batch_size), run_episodes in episodes.items():
        tensors = vars(data.model("pole_policy"))
        moment1 = dict.fromkeys(tensors, 0.0)
        moment2 = dict.fromkeys(tensors, 0.0)
        for update_no, batch in enumerate(
            batched(run_episodes.values(), batch_size), start=1
        ):
            loss_fn, updated_tensors = make_loss_function(batch, batch_size), {}
            loss_rows.append((run_id, update_no, len(batch), loss_fn(tensors)))
            for name, tensor in tensors.items():
                perturbations = 1e-20j * np.eye(tensor.size).reshape(-1, *tensor.shape)
                imag_losses = [
                    loss_fn({**tensors, name: tensor + perturbation}).imag
                    for perturbation in perturbations
                ]
                gradient = np.reshape(imag_losses, tensor.shape) * 1e20
                moment1[name], moment2[name] = (
                    0.9 * moment1[name] + 0.1 * gradient,
                    0.999 * moment2[name] + 0.001 * gradient**2,
                )
                denominator = np.sqrt(moment2[name] / (1 - 0.999**update_no)) + 1e-8
                updated_tensors[name] = (
                    tensor - 0.02 * moment1[name] / (1 - 0.9**update_no) / denominator
                )
            final_tensors[run_id] = tensors = updated_tensors
    return loss_rows, final_tensors


def test_action_probabilities(spark, data):
    policy = vars(data.model("pole_policy"))
    expected = []
    for step in pole_steps(data):
        scores = [None] * 3
        if is_observed(step):
            (log_probs,) = policy_log_probs(np.array([step.obs]), **policy)
            scores = [
                *np.exp(log_probs),
                log_probs[step.action] if step.action in (0, 1) else None,
            ]
        expected.append((step.run_id, step.episode_id, step.t, *scores))
    assert_rows_equal(agents.policy_probs(spark, data), expected)


def test_sampled_actions_follow_policy_distribution(spark, data):
    steps = list(filter(is_observed, pole_steps(data)))
    log_probs = policy_log_probs(
        np.array([step.obs for step in steps]), **vars(data.model("pole_policy"))
    )
    rows = sorted(agents.sample_action(spark, data).collect())
    expected = [
        (
            step.run_id,
            step.episode_id,
            step.t,
            math.exp(step_log_probs[1]),
            row.sampled_action,
            step_log_probs[row.sampled_action],
        )
        for step, step_log_probs, row in zip(steps, log_probs, rows, strict=True)
    ]
    assert_rows_equal(rows, expected)
    rows.sort(key=lambda row: row.prob_1)
    for decile in np.array_split(
        [(row.prob_1, row.sampled_action) for row in rows], 10
    ):
        probs, actions = decile.T
        assert abs(actions.sum() - probs.sum()) <= 1 + 5 * math.sqrt(
            (probs * (1 - probs)).sum()
        )


def test_episode_losses(spark, data, episodes):
    policy = vars(data.model("pole_policy"))
    expected = [
        (
            run_id,
            episode_id,
            len(steps),
            sum(step.reward for step in steps),
            make_loss_function([steps], batch_size)(policy),
        )
        for (run_id, batch_size), run_episodes in episodes.items()
        for episode_id, steps in run_episodes.items()
    ]
    assert_rows_equal(agents.policy_gradient_loss(spark, data), expected)


def test_training_matches_adam_with_numerical_gradients(spark, data, trained, tmp_path):
    losses, final_tensors = trained
    assert_rows_equal(
        agents.policy_gradient_train(spark, data, tmp_path, checkpoint_every=4),
        losses,
        rel=1e-7,
    )
    store = TrainingStore(Folder(spark, tmp_path))
    assert_rows_equal(
        store.checkpoints.read().select("run_id", "update_no"),
        [row[:2] for row in losses if row[1] % 4 == 0],
    )
    assert store.final_policy(min(final_tensors)).w1 == pytest.approx(
        final_tensors[min(final_tensors)]["w1"]
    )
    with pytest.raises(ValueError, match="other settings"):
        agents.policy_gradient_train(
            spark, data, tmp_path, checkpoint_every=4, rate=0.5
        )


def test_long_runs_train_in_segments(spark, data, episodes, trained, monkeypatch):
    max_run_steps = max(
        sum(map(len, run_episodes.values())) for run_episodes in episodes.values()
    )
    monkeypatch.setattr(ordered, "ROW_BITS", 3)
    monkeypatch.setattr(sequential, "SEGMENT_ROWS", max_run_steps // 2 - 3)
    assert_rows_equal(agents.policy_gradient_train(spark, data), trained[0], rel=1e-7)


def test_interrupted_training_resumes_from_first_checkpoint(
    spark, data, trained, tmp_path, monkeypatch
):
    original_add = TrainingStore.add
    saved_updates = []

    def add_then_interrupt_once(store, records):
        original_add(store, records)
        saved_updates.append(
            {
                row.update_no
                for row in records.filter("kind = 'update' AND run_id = 1").collect()
            }
        )
        if len(saved_updates) == 1:
            raise InterruptedError

    monkeypatch.setattr(TrainingStore, "add", add_then_interrupt_once)
    with pytest.raises(InterruptedError):
        agents.policy_gradient_train(spark, data, tmp_path, checkpoint_every=12)
    assert_rows_equal(
        agents.policy_gradient_train(spark, data, tmp_path, checkpoint_every=12),
        trained[0],
        rel=1e-7,
    )
    assert (max(saved_updates[0]), min(saved_updates[1])) == (12, 13)


def test_late_arriving_step_rolls_back_training(spark, data, trained, tmp_path):
    on_time_steps = data.table("pole_steps").filter(
        (pc.field("episode_id") != 48) & (pc.field("episode_id") < 80)
    )
    partial_data = data.changed(tmp_path / "early", pole_steps=on_time_steps)
    agents.policy_gradient_train(spark, partial_data, tmp_path, checkpoint_every=8)
    assert_rows_equal(
        agents.policy_gradient_train(spark, data, tmp_path, checkpoint_every=8),
        trained[0],
        rel=1e-7,
    )
