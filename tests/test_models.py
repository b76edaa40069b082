"""Test the fitting and scoring operators on hand-computed examples and edge cases."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from fitloom.functions.numeric import argmax
from fitloom.model import ModelError
from fitloom.operators.blocks import CachedBlocks
from fitloom.operators.descent import run_gradient_descent
from fitloom.operators.kmeans import fit_kmeans, build_point_blocks
from fitloom.operators.linear import LinearModel, linear_objective, solve_ridge
from fitloom.operators.logistic import cross_entropy_objective, fit_logistic_newton
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.minibatch import fit_minibatch
from fitloom.operators.mixture import GaussianMixtureModel, run_em
from fitloom.operators.moments import compute_moments
from fitloom.operators.networks import SigmoidNetwork
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.pca import fit_pca
from fitloom.operators.scaling import fit_minmax, fit_standard
from fitloom.operators.tracking import moving_average
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def two_points(spark):
    return create_local_dataframe(
        spark,
        [(1, 0.0, 1.0, 0), (2, 1.0, 3.0, 1)],
        "id int, x double, y double, label int",
    )


def test_scalers_return_zero_for_constant_column(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)], "a int, b double"
    ).repartition(3)
    assert_rows_equal(
        fit_minmax(df, "ab").transform(df, "ab"),
        [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (None, None)],
    )
    assert fit_standard(df, "ab").spread.tolist() == [
        pytest.approx((2 / 3) ** 0.5),
        0.0,
    ]
    assert fit_standard(df, "ab", sample=True).spread.tolist() == [1.0, 0.0]


def test_opposite_residuals_cancel_only_in_relative_error(spark):
    df = create_local_dataframe(
        spark, [(2.0, 1.0), (2.0, 2.0), (2.0, 3.0), (None, 9.0)], "p double, y double"
    )
    assert_rows_equal(
        regression_metrics(df, "p", "y"), [(3, 2 / 3, 2.0, 2.0, 0.0, 1 / 3, 0.0)]
    )
    assert regression_metrics(df, "y", "p").first().r2 is None


def test_learning_rate_decays_stepwise_to_minimum():
    assert StepDecayDescent(0.01, 0.99, 10).at(
        np.array([0, 9, 10, 4590])
    ) == pytest.approx([0.01, 0.01, 0.0099, 0.0001])


def test_two_ridge_steps_match_hand_computed_values(two_points):
    initial_model = LinearModel([0.0], [0.0])
    fit = fit_minibatch(
        two_points,
        "id",
        ["x"],
        "y",
        initial_model,
        StepDecayDescent(0.01),
        epochs=2,
        batch_size=9,
        l2=10,
        seed=1,
    )
    assert fit.model.flatten() == pytest.approx([0.0533, 0.0789])
    assert dict(fit.losses.collect())[0] == 5.0


def test_ridge_returns_minimum_norm_solution(two_points):
    assert solve_ridge(
        compute_moments(two_points, ["x", "y"]), 10
    ).flatten() == pytest.approx([2 / 41, 81 / 41])
    assert solve_ridge(
        compute_moments(two_points, ["x", "x", "y"]), 0
    ).flatten() == pytest.approx([1.0, 1.0, 1.0])


def test_one_logistic_step_matches_hand_computed_values(two_points):
    for average, expected_weight in [(True, 2.5), (False, 5.0)]:
        initial_params = np.zeros(2)
        schedule = StepDecayDescent(10)
        fit = run_gradient_descent(
            two_points,
            ["x"],
            "label",
            cross_entropy_objective,
            initial_params,
            schedule,
            1,
            average=average,
        )
        assert [*fit.parameters, *fit.losses] == pytest.approx(
            [expected_weight, 0.0, np.log(2)]
        )


def test_newton_handles_separable_classes(two_points):
    (optimum,) = fit_logistic_newton(two_points, ["x"], "label")
    assert optimum.objective < 1e-8


def test_each_gradient_step_is_one_pass_with_fixed_size_result(spark, monkeypatch):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "sin(id) AS a", "cos(3 * id) AS b", "int(sin(id) > cos(7 * id)) AS y"
    )
    results = []
    original_summarize = CachedBlocks.summarize
    monkeypatch.setattr(
        CachedBlocks,
        "summarize",
        lambda *args: results.append(original_summarize(*args)) or results[-1],
    )
    run_gradient_descent(
        df,
        ["a", "b"],
        "y",
        cross_entropy_objective,
        np.ones(3),
        StepDecayDescent(4.0),
        5,
    )
    assert [
        (n, np.size(loss), gradient.shape) for n, loss, gradient in results[1:]
    ] == [(2000, 1, (3,))] * 5


def test_aggregation_recovers_from_cache_eviction_and_task_failures(spark):
    def flaky_sum(block):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up task failure")
        return block.sum()

    with CachedBlocks(spark.range(0, 1000, 1, 3), ["id"]) as points:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert points.summarize(flaky_sum) == 499_500


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_divergence_raises_error(spark):
    squared_error = linear_objective(
        lambda p, y: (p - y) ** 2, lambda p, y: 2 * (p - y)
    )
    with pytest.raises(ArithmeticError, match="diverged"):
        run_gradient_descent(
            spark.range(40),
            ["id"],
            lit(1.0),
            squared_error,
            np.zeros(2),
            StepDecayDescent(1e60),
            100,
        )


@pytest.mark.parametrize(
    "vectors", [[[1.0], None], [[1.0], [1.0, 2.0]], [[1.0], [None]], [[1.0], [np.nan]]]
)
def test_fitting_rejects_incomplete_features(spark, vectors):
    with pytest.raises(Exception, match="ValueError: feature"):
        compute_moments(
            create_local_dataframe(spark, zip(vectors), "x array<double>").coalesce(1),
            ["x"],
        )


def test_first_class_above_threshold_differs_from_argmax(spark):
    outputs = [
        (0.2, 0.4, 0.3),
        (0.1, 0.6, 0.9),
        (0.1, 0.5, 0.9),
        (0.4, 0.4, 0.1),
        (None, None, None),
    ]
    df = create_local_dataframe(
        spark, outputs, "out_0 double, out_1 double, out_2 double"
    )
    network = SigmoidNetwork.random(1, 1, 3, seed=0)
    classes = df.select(network.first_confident(), argmax(df.columns)).collect()
    assert classes == [(0, 1), (1, 2), (2, 2), (0, 0), (None, None)]


def test_projection_round_trip(spark):
    df = create_local_dataframe(
        spark, [([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "x array<double>"
    )
    projection = fit_pca(df, "x", 1).projection
    round_trip_df = df.select(
        projection.code("x"), projection.inverse(projection.code("x"))
    )
    assert round_trip_df.collect() == [
        ([-1.0], [1.0, 5.0]),
        ([0.0], [2.0, 5.0]),
        ([1.0], [3.0, 5.0]),
    ]


def test_mixture_handles_ties_outliers_and_empty_components(spark):
    mixture = GaussianMixtureModel(
        [0.5, 0.5, 0.0], [[0.0], [2.0], [7.0]], np.ones((3, 1, 1))
    )
    df = create_local_dataframe(
        spark, [([0.0],), ([1.0],), ([2.0],), ([1e6],), ([np.inf],)], "x array<double>"
    )
    predictions = [
        row[0] and row[0][:2] for row in df.select(mixture.prediction("x")).collect()
    ]
    assert predictions == [
        (0, pytest.approx(0.880797)),
        (0, 0.5),
        (1, pytest.approx(0.880797)),
        (1, 1.0),
        None,
    ]
    with CachedBlocks(df.filter("x[0] < 3"), ["x"]) as points:
        (updated_mixture,) = run_em(points, [mixture], 1)
    assert updated_mixture.flatten() == pytest.approx(
        [0.5, 0.5, 0, 0.492271, 1.507729, 7, 0.408878, 0.408878, 1], abs=1e-6
    )


def test_mixture_requires_positive_definite_covariances():
    with pytest.raises(ModelError, match="positive definite"):
        GaussianMixtureModel([1.0], [[0.0, 0.0]], [[[1.0, 2.0], [2.0, 1.0]]])


def test_kmeans_finds_rare_points_among_duplicates_regardless_of_partitioning(spark):
    centroids = []
    for n_partitions in (1, 5):
        df = spark.range(0, 900, 1, n_partitions).selectExpr(
            "id", "array(least(id, 4) * 1D, 7D) AS x"
        )
        with build_point_blocks(df, "id", "x", seed=3) as points:
            centroids.append(fit_kmeans(points, 2, 5).means[:, 0].tolist())
    assert centroids[0] == centroids[1] and sorted(centroids[0]) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("include_first, second", [(False, None), (True, 1.5)])
def test_moving_average_optionally_includes_first_full_window(
    spark, include_first, second
):
    averaged_df = moving_average(spark.range(1, 5), [], "id", "id", 2, include_first)
    assert_rows_equal(
        averaged_df.select("id", "moving_average"),
        [(1, None), (2, second), (3, 2.5), (4, 3.5)],
    )
