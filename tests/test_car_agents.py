"""Test the agent training and action selection jobs against sequential reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fitloom.operators import ordered, sequential
from fitloom.plans import agents
from fitloom.plans.agents.saved import AgentStore
from fitloom.plans.agents.sql import POOLED_TRANSITION_TOTALS
from fitloom.sources.folders import Folder
from tests import logs
from tests.brute_force import (
    best_actions,
    value_iteration_from_steps,
    q_learning,
    value_iteration,
)
from tests.helpers import assert_rows_equal, read_json, is_finite, read_stored_table


def q_rows(tables):
    return [
        (run, *entry, *learned)
        for run, table in tables.items()
        for entry, learned in table.items()
    ]


def test_model_based_training(spark, data, tmp_path):
    expected = []
    for run, steps in logs.car_steps_by_run(data).items():
        q, values, _ = value_iteration_from_steps(steps)
        expected += [
            (run, *state, best_actions(q[state])[-1], value)
            for state, value in values.items()
        ]
    assert_rows_equal(agents.model_based_agent_train(spark, data, tmp_path), expected)
    assert_rows_equal(read_stored_table(spark, tmp_path / "policies"), expected)
    assert read_json(tmp_path / "input_rows.json")["read"] == len(
        data.table("car_steps")
    )


def test_q_agent_training_overwrites_only_input_runs(spark, data, tmp_path):
    tables = {
        run: q_learning(steps) for run, steps in logs.car_steps_by_run(data).items()
    }
    assert_rows_equal(agents.q_agent_train(spark, data, tmp_path), q_rows(tables))
    assert read_json(tmp_path / "q_tables/config.json")["initial_q"] == 0

    truncated_run = data.table("car_steps").filter(
        (pc.field("run_id") == min(tables)) & (pc.field("t") < 2)
    )
    updated_data = data.changed(tmp_path / "later", car_steps=truncated_run)
    agents.q_agent_train(spark, updated_data, tmp_path)
    tables |= {
        run: q_learning(steps)
        for run, steps in logs.car_steps_by_run(updated_data).items()
    }
    assert_rows_equal(read_stored_table(spark, tmp_path / "q_tables"), q_rows(tables))


def test_rejects_unknown_agent_kind_and_mismatched_grid_lengths(spark, made_up):
    with pytest.raises(ValueError, match="unknown agent kind"):
        agents.train_car_agents(spark, made_up, agent="sarsa")
    with pytest.raises(ValueError, match="differ in length"):
        agents.bin_and_shape_steps(spark, made_up, edges=[20])


@pytest.mark.parametrize("is_segmented", [False, True])
def test_replay_uses_per_run_hyperparameters(spark, data, monkeypatch, is_segmented):
    runs = logs.read_runs(data)
    by_run = logs.steps_by_run(logs.read_transitions(data))
    if is_segmented:
        monkeypatch.setattr(ordered, "ROW_BITS", 4)
        monkeypatch.setattr(
            sequential, "SEGMENT_ROWS", max(map(len, by_run.values())) // 3
        )
    tables = {
        run: q_learning(by_run[run], row.discount, row.initial_q)
        for run, row in runs.items()
    }
    assert_rows_equal(agents.q_learning_replay(spark, data), q_rows(tables))


def test_resume_applies_steps_exactly_once_including_late_arrivals(
    spark, data, tmp_path
):
    checkpoints = logs.read_latest_checkpoints(data)
    by_run = logs.steps_by_run(logs.read_transitions(data))
    expected = []
    for run, row in logs.read_runs(data).items():
        grid = product(range(21), range(21), range(3))
        saved_q = {
            entry: checkpoints[run].get("{}, {}, {}".format(*entry)) for entry in grid
        }
        initial_table = {entry: q for entry, q in saved_q.items() if is_finite(q)}
        table = (
            q_learning(by_run[run], row.discount, row.initial_q, initial_table)
            if row.agent == "tabular"
            else {}
        )
        expected += [
            (run, *entry, *learned, entry in initial_table)
            for entry, learned in table.items()
        ]
    early_episodes = data.changed(
        tmp_path / "early",
        transitions=data.table("transitions").filter(pc.field("episode_id") < 9),
    )
    first_batch = data.changed(
        tmp_path / "first", transitions=early_episodes.table("transitions")[::2]
    )
    agents.q_learning_resume(spark, first_batch, tmp_path)
    agents.q_learning_resume(spark, early_episodes, tmp_path)
    assert_rows_equal(agents.q_learning_resume(spark, data, tmp_path), expected)
    assert_rows_equal(agents.q_learning_resume(spark, data, tmp_path), expected)
    assert {"initial_q", "last_seq"} < set(
        read_stored_table(spark, tmp_path / "q_table").columns
    )


def test_pooled_action_values(spark, data):
    steps = [
        step
        for run_steps in logs.steps_by_run(logs.read_transitions(data)).values()
        for step in run_steps
    ]
    q, _, _ = value_iteration_from_steps(steps)
    expected = [
        (*state, action, n, q[state][action], action == best_actions(q[state])[-1])
        for (state, action), n in Counter(step[:2] for step in steps).items()
    ]
    assert_rows_equal(agents.pooled_action_values(spark, data), expected)


def test_batch_q_learning(spark, data):
    outcomes, q = defaultdict(list), {}
    for state, action, *outcome in map(
        logs.as_step, filter(logs.is_learnable, logs.read_transitions(data))
    ):
        outcomes[state, action].append(outcome)

    def td_target(reward, next_state, terminal):
        return (
            reward
            if terminal
            else reward
            + 0.999 * max(q.get((next_state, action), 0.0) for action in range(3))
        )

    for _ in range(100):
        means = {
            pair: sum(td_target(*outcome) for outcome in samples) / len(samples)
            for pair, samples in outcomes.items()
        }
        q = {pair: 0.9 * q.get(pair, 0.0) + 0.1 * mean for pair, mean in means.items()}
    expected = [
        (*state, action, len(outcomes[state, action]), value)
        for (state, action), value in q.items()
    ]
    assert_rows_equal(agents.q_learning_batch(spark, data), expected)


def test_compare_learners_reports_policy_agreement(spark, data):
    expected = []
    for run, steps in logs.steps_by_run(logs.read_transitions(data)).items():
        (model_based_q, _, _), q_table = value_iteration_from_steps(steps), q_learning(
            steps
        )
        num_matches = sum(
            best_actions(q)[-1]
            == best_actions(
                [q_table.get((*state, action), (0.0,))[0] for action in range(3)]
            )[0]
            for state, q in model_based_q.items()
        )
        expected.append(
            (run, len(model_based_q), num_matches, num_matches / len(model_based_q))
        )
    assert_rows_equal(agents.compare_learners(spark, data), expected)


def test_solve_processes_matches_value_iteration(spark, data):
    processes, expected = defaultdict(list), []
    for process, *edge, prob, reward in {
        tuple(vars(row).values()) for row in data.rows("decision_edges")
    }:
        if is_finite(prob, reward) and 0 <= prob <= 1:
            processes[process].append((*edge, prob, reward))
    for process, edges in processes.items():
        q, values, sweeps = value_iteration(edges)
        for state, value in values.items():
            expected.append(
                (
                    process,
                    state,
                    value,
                    None if sweeps is None else best_actions(q[state])[-1],
                    sweeps,
                )
            )
    assert_rows_equal(agents.solve_processes(spark, data), expected)


def assert_epsilon_greedy(rows, greedy_column: str, epsilons: list[float]):
    def is_within_five_sigma(count, probabilities):
        return abs(count - sum(probabilities)) <= 5 * math.sqrt(
            sum(p * (1 - p) for p in probabilities)
        )

    random_actions = [
        row.chosen_action for row in rows if row.explored or row[greedy_column] is None
    ]
    assert all(
        row.explored or row[greedy_column] in (None, row.chosen_action) for row in rows
    )
    assert not any(row.explored for row, epsilon in zip(rows, epsilons) if not epsilon)
    assert is_within_five_sigma(sum(row.explored for row in rows), epsilons)
    assert all(
        is_within_five_sigma(
            random_actions.count(action), [1 / 3] * len(random_actions)
        )
        for action in range(3)
    )


def read_logged_states(data, agent: str):
    runs = {run: row for run, row in logs.read_runs(data).items() if row.agent == agent}
    steps = [step for step in logs.read_transitions(data) if step.run_id in runs]
    return (
        runs,
        steps,
        [
            runs[step.run_id].exploration_prob * (step.phase == "train")
            for step in steps
        ],
    )


def test_act_from_policy(spark, data):
    (_, steps, epsilons), checkpoints = read_logged_states(
        data, "value-iteration"
    ), logs.read_latest_checkpoints(data)
    saved_actions = [
        checkpoints[step.run_id].get(f"({step.pos_bin}, {step.vel_bin})")
        for step in steps
    ]
    rows = sorted(agents.act_from_policy(spark, data).collect())
    actions = [int(value) if value in (0, 1, 2) else None for value in saved_actions]
    expected = [(step.run_id, step.seq, action) for step, action in zip(steps, actions)]
    assert [row[:3] for row in rows] == expected
    assert_epsilon_greedy(rows, "policy_action", epsilons)


def test_act_from_q_table(spark, data, tmp_path):
    (runs, steps, epsilons), checkpoints, expected = (
        read_logged_states(data, "tabular"),
        logs.read_latest_checkpoints(data),
        [],
    )
    for step in steps:
        saved_q = [
            checkpoints[step.run_id].get(f"{step.pos_bin}, {step.vel_bin}, {action}")
            for action in range(3)
        ]
        q = [
            value if is_finite(value) else runs[step.run_id].initial_q
            for value in saved_q
        ]
        expected.append((step.run_id, step.seq, max(q), q.index(max(q))))
    rows = sorted(agents.act_from_q(spark, data).collect())
    assert [row[:4] for row in rows] == expected
    assert_epsilon_greedy(rows, "greedy_action", epsilons)
    reordered = data.changed(tmp_path, transitions=data.table("transitions")[::-1])
    assert sorted(agents.act_from_q(spark, reordered).collect()) == rows


def test_import_overwrites_run_only_with_newer_checkpoint(spark, made_up, tmp_path):
    initial_rows = agents.saved_agents_import(spark, made_up, tmp_path).collect()
    schema = made_up.table("saved_entries").schema
    entry = {"entry_key": "(1, 2)", "entry_value": 0}
    checkpoints = [
        {"run_id": 1, "trial": 4, **entry},
        {"run_id": 2, "trial": 1, **entry},
    ]
    updated_data = made_up.changed(
        tmp_path / "later", saved_entries=pa.Table.from_pylist(checkpoints, schema)
    )
    agents.saved_agents_import(spark, updated_data, tmp_path)
    store = AgentStore(Folder(spark, tmp_path))
    unchanged = [row for row in initial_rows if row.run_id != 1]
    assert_rows_equal(
        store.policies(),
        [
            (1, 1, 2, 0),
            *[(row.run_id, *row[4:7]) for row in unchanged if row.kind == "policy"],
        ],
    )
    assert_rows_equal(
        store.q_tables(),
        [(row.run_id, *row[4:]) for row in unchanged if row.kind == "q"],
    )
    assert store.invalid_entries().count() == sum(
        row.kind == "invalid" for row in unchanged
    )


def test_merge_includes_late_steps_and_is_idempotent(spark, made_up, tmp_path):
    log = made_up.table("transitions")
    agents.transition_model_merge(
        spark,
        made_up.changed(tmp_path / "part", transitions=log[: len(log) // 2]),
        tmp_path,
    )
    expected = [
        list(row.values()) for row in made_up.sql(POOLED_TRANSITION_TOTALS).to_pylist()
    ]
    assert_rows_equal(agents.transition_model_merge(spark, made_up, tmp_path), expected)
    recent_data = made_up.changed(
        tmp_path / "last", transitions=log.filter(pc.day(pc.field("logged_at")) >= 9)
    )
    assert_rows_equal(
        agents.transition_model_merge(spark, recent_data, tmp_path), expected
    )


def test_approximate_column_statistics(spark, data):
    table = data.table("car_steps")
    for row in agents.describe_columns_approx(spark, data).collect():
        values = np.array(
            [value for value in table[row.column_name].to_pylist() if is_finite(value)]
        )
        exact = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for quantile, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
