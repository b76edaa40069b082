"""Test jobs on small synthetic datasets against hand-computed results."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from fitloom import streaming
from fitloom.plans import agents, digits, flowers, timings
from fitloom.plans.flowers.preparation import MEASUREMENT_COLUMNS
from fitloom.plans.timings.data import SETTING_COLUMNS
from tests.helpers import assert_rows_equal, assign_folds
from tests.made_up import to_arrow_table

NOON = datetime(2030, 3, 1, 12, tzinfo=UTC)
TEST_IDS = np.flatnonzero(assign_folds(123, range(100)) == 9)[:2].tolist()
TRAINING_ID = int(np.flatnonzero(assign_folds(123, range(100)) != 9)[0])


def table(columns: str, rows: list[tuple], **defaults):
    """Build an Arrow table. For log tables, repeat the first row to simulate duplicate delivery."""
    rows = [*rows, rows[0]] if {"logged_at", "saved_at"} & set(defaults) else rows
    return to_arrow_table(
        [{**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows]
    )


@pytest.fixture(scope="module")
def worked(made_up, tmp_path_factory):
    transitions = [
        (1, 1, 0, 0, "eval", 1, 0, -1.0, 2, False),
        (1, 2, 0, 1, "eval", 2, 1, -2.0, 3, True),
        (1, 3, 1, 0, "eval", 1, 1, -7.0, 9, False),
        (1, 5, 2, 0, "train", 1, 0, -3.0, 2, False),
        (1, 6, 2, 1, "train", 1, 0, -2.0, 2, False),
        (2, 1, 0, 0, "eval", 1, None, math.nan, 1, True),
    ]
    entries = [
        (1, 1, "1, 0, 1", 9.0),
        (1, 2, "junk", 1),
        (2, 1, "1, 0, 0", -1),
        (3, 1, "(2, 0)", 1),
        (4, 1, "", 0),
    ]
    models = {
        "runtime_linear": {"weight": 2 * np.eye(14)[0], "bias": np.ones(1)},
        "digit_pca": {"mean": np.zeros(784), "components": np.eye(784)[:2]},
        "flower_net": {
            "w1": np.zeros((4, 1)),
            "b1": np.zeros(1),
            "w2": np.zeros((1, 3)),
            "b2": np.log([1, 3, 1]),
        },
    }
    tensors = [
        (m, name, value.shape, value.ravel())
        for m, params in models.items()
        for name, value in params.items()
    ]
    return made_up.changed(
        tmp_path_factory.mktemp("worked"),
        agent_runs=table(
            "run_id agent",
            [(1, "tabular"), (2, "tabular"), (3, "value-iteration"), (4, "reinforce")],
            **{
                "discount": 0.5,
                "exploration_prob": 0.2,
                "initial_q": 0.0,
                "first_seq": 1,
            },
        ),
        transitions=table(
            "run_id seq episode_id t phase pos_bin action reward next_pos_bin terminal",
            transitions,
            **{"vel_bin": 0, "next_vel_bin": 0, "logged_at": NOON},
        ),
        saved_entries=table(
            "run_id trial entry_key entry_value", entries, saved_at=NOON
        ),
        car_steps=table(
            "episode_id t next_pos terminal",
            [
                (0, 0, 0.0, False),
                (0, 1, 0.5, True),
                (1, 0, -0.5, False),
                (1, 200, 0.5, True),
            ],
            **{"run_id": 1, "phase": "eval", "next_vel": 0.0, "logged_at": NOON},
        ),
        pole_steps=table(
            "episode_id t terminal",
            [(0, 0, False), (0, 1, False), (0, 2, True), (1, 1, True)],
            **{"run_id": 4, "phase": "eval", "reward": 1.0, "logged_at": NOON},
        ),
        run_metrics=table(
            "step reading",
            [(1, 1.0), (2, 5.0), (3, math.nan)],
            run_id=1,
            metric="loss",
            logged_at=NOON,
        ),
        decision_edges=table(
            "state_id action next_state_id prob reward",
            [
                (1, 0, 2, 0.5, 2.0),
                (1, 0, 0, 0.5, 0.0),
                (2, 0, 0, 1.0, 4.0),
                (2, 1, 0, 1.0, 10.0),
            ],
            process_id=1,
        ),
        kernel_timings=table(
            "timing_id mwg run_time",
            [
                (TEST_IDS[0], 16, 1.0),
                (TEST_IDS[1], 128, math.exp(3)),
                (TRAINING_ID, 16, math.exp(3)),
            ],
            **dict.fromkeys(SETTING_COLUMNS, 1),
        ),
        flower_samples=table(
            "sample_id target",
            [(1, 0), (2, 1), (3, 1)],
            **dict.fromkeys(MEASUREMENT_COLUMNS, 1.0),
        ),
        digit_images=table(
            "image_id label pixels",
            [
                (i, i // 2, [*first_pixels, *[0] * 782])
                for i, first_pixels in enumerate([(0, 4), (2, 0), (5, 5), (5, 5)])
            ],
            split="train",
        ),
        model_tensors=table("model_name tensor_name shape numbers", tensors),
    )


MOMENTS = [
    (0, 0, 0, 1.0, 2.0),
    (0, 0, 1, 1.0, -4.0),
    (0, 1, 0, 2.0, -4.0),
    (0, 1, 1, 2.0, 8.0),
]
MOMENTS += [(1, i, j, 5.0, 0.0) for i in range(2) for j in range(2)]
RETURNS = [
    (1, "eval", 0, 1, 2, -2.0),
    (1, "eval", 1, 2, 1, -7.0),
    (1, "train", 2, 1, 2, -4.0),
]
RETURNS += [(2, "eval", 0, 1, 1, 0.0)]

EXPECTED = {
    agents.car_agent_evaluate: [(1, "tabular", 2, -1.005, 0.165, 0.5)],
    agents.pole_agent_evaluate: [(4, 2, 2.0, 1.0)],
    agents.episode_summary: [(1, 2, -5.0, 2.0, 0.5), (2, 1, 0.0, 0.0, 1.0)],
    agents.agent_settings_comparison: [
        ("tabular", 0.2, 2, 3, -10 / 3, math.sqrt(74) / 3, 2 / 3, 2)
    ],
    agents.episode_returns: [(*row[:3], *row[4:]) for row in RETURNS],
    agents.reward_curves: [(*row, None) for row in RETURNS],
    agents.tracked_metrics_report: [
        (1, 1, 1.0, None, None, None),
        (1, 2, 3.0, None, None, None),
    ],
    agents.lookahead_values: [(1, 1, 0, 5.995), (1, 2, 0, 4.0), (1, 2, 1, 10.0)],
    # From the initial state, action 0 succeeds with reward -3, -4 or -5, action 1 fails with -7, and action 2 can give any of the four.
    agents.saved_agents_evaluate: [
        (1, "tabular", 2, -4.0, math.sqrt(2 / 3), 1.0),
        (2, "tabular", 1, -7.0, 0.0, 0.0),
        (
            3,
            "value-iteration",
            1,
            -5.25,
            math.sqrt(7 / 12 * 50 / 3 + 5 / 12 * 49 - 5.25**2),
            7 / 12,
        ),
    ],
    timings.threshold_label: [
        (TEST_IDS[0], 2.0, 0),
        (TEST_IDS[1], 2.0, 1),
        (TRAINING_ID, 2.0, 1),
    ],
    digits.cluster_moments: [(*row[:3], 2, 0.5, *row[3:]) for row in MOMENTS],
    flowers.network_error_by_class: [(0, 1, 17 / 48), (1, 2, 9 / 48)],
    streaming.stream_transition_model: [(1, 1, 0, 0, 2, 0, 2, -5.0, 6)],
    streaming.stream_waiting_runs: [(1, 4, 2)],
    streaming.stream_episode_returns: [
        (4, 0, 3, 3.0, 2.71, True),
        (4, 1, 1, 1.0, 0.9, False),
    ],
    streaming.stream_tracked_metrics: [(1, "loss", 2, 5.0, 3.0, 2)],
    streaming.stream_runtime_metrics: [(3, 5 / 3, 1 / 6, 1 / 6)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, worked, job):
    assert_rows_equal(job(spark, worked), EXPECTED[job])
