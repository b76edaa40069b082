"""Test the physical plan properties that affect performance on large tables."""

import re

import pytest

from fitloom.plans import agents, digits, flowers, timings


@pytest.fixture
def plan_of(spark, made_up, capsys):
    def explain(job) -> str:
        job(spark, made_up).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        timings.linear_predict,
        timings.logistic_predict,
        flowers.mlp_predict,
        flowers.train_test_split,
    ],
)
def test_narrow_scoring_and_splitting_avoid_python_udfs_and_shuffles(plan_of, job):
    assert not re.search("Python|Arrow|Exchange", plan_of(job))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    transitions_plan = plan_of(agents.estimate_transitions)
    images_plan = plan_of(digits.cluster_label_map)
    assert re.search(
        r"PushedFilters: .*EqualTo\(phase,train\).*LessThan\(reward,Infinity\)",
        transitions_plan,
    )
    assert "logged_at" not in transitions_plan and "episode_id" not in transitions_plan
    assert (
        re.search(r"PushedFilters: .*EqualTo\(split,train\)", images_plan)
        and "image_id" not in images_plan
    )


def test_dimensionality_reduction_and_clustering_share_one_arrow_eval_node(plan_of):
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_of(digits.gmm_predict))) == 1


@pytest.mark.parametrize(
    "job",
    [
        agents.act_from_q,
        agents.returns_to_go,
        agents.moving_average,
        digits.cluster_moments,
        timings.assign_batches,
    ],
)
def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )
