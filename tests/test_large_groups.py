"""Test the code paths for hot keys and long series on small inputs by lowering the size thresholds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, last, lit, row_number, when

from fitloom.operators import arrow, blocks, ordered, partitioning, planning, splitting
from fitloom.operators.episodes import returns_to_go
from fitloom.operators.moments import compute_moments
from fitloom.operators.profile import describe
from fitloom.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_rows_equal

EDGE_SCHEMA = "state int, action int, next_state int, prob double, reward double"


@pytest.fixture
def narrow_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "ROW_BITS", 3)
    monkeypatch.setattr(ordered, "RANGE_BITS", 4)
    monkeypatch.setattr(arrow, "ROWS_PER_CALL", 10)


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def series(spark):
    """Create one long series with gaps and negative steps, and two short series."""
    rng = np.random.default_rng(1)
    steps_by_key = {
        "long": rng.choice(np.arange(-300, 1500), 900, replace=False),
        "short": [4, 900, 5],
        "single": [0],
    }
    rows = [
        (key, step, rng.normal())
        for key, steps in steps_by_key.items()
        for step in steps
    ]
    return create_local_dataframe(spark, rows, "key string, step bigint, reward double")


def test_row_number_with_two_order_columns(series, narrow_ranges):
    df = series.selectExpr(
        "key", "floor(step / 50) AS episode", "int(pmod(step, 50)) AS t"
    )
    assert len(ordered.compute_integer_ranges(df, ["key"], ["episode", "t"])) == 3
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("episode", "t"))
    )
    assert_rows_equal(
        ordered.with_row_number(df, ["key"], ["episode", "t"], "n"), expected.collect()
    )


def test_row_number_handles_full_int64_range(spark):
    ids = [-(2**63), -5, 0, 1, 2**40, 2**63 - 1]
    df = create_local_dataframe(spark, [(key,) for key in reversed(ids)], "id bigint")
    assert_rows_equal(
        ordered.with_row_number(df, [], ["id"], "n"), zip(ids, range(1, 7))
    )


@pytest.mark.parametrize("size", [1, 5, 30])
def test_rolling_windows_span_range_boundaries(series, narrow_ranges, size):
    window = Window.partitionBy("key").orderBy("step")
    expected = series.select(
        "*",
        row_number().over(window),
        avg("reward").over(window.rowsBetween(1 - size, 0)),
    )
    assert_rows_equal(
        ordered.with_rolling_aggregates(
            series, ["key"], ["step"], size, {"mean": avg("reward")}
        ),
        expected.collect(),
    )


def test_forward_fill_spans_empty_ranges(series, narrow_ranges):
    sparse_df = series.withColumn("reward", when(col("reward") > 2.2, col("reward")))
    expected = sparse_df.withColumn(
        "reward", last("reward", True).over(Window.partitionBy("key").orderBy("step"))
    )
    assert_rows_equal(
        ordered.forward_fill(sparse_df, ["key"], ["step"], ["reward"]),
        expected.collect(),
    )


@pytest.mark.parametrize("discount", [0.01, 0.999])
def test_returns_to_go_matches_reference_for_long_episode(
    series, narrow_ranges, discount
):
    expected = []
    for key in ("long", "short", "single"):
        steps = sorted(row for row in series.collect() if row.key == key)
        returns = brute_force.returns_to_go([step.reward for step in steps], discount)
        expected += [
            (*step, raw, standardised)
            for step, raw, standardised in zip(steps, *returns)
        ]
    assert_rows_equal(returns_to_go(series, ["key"], "step", discount), expected)


def test_repeat_rows(spark):
    counts = [("none", 0), ("one", 1), ("exact", 1024), ("many", 2500)]
    repeated_df = ordered.repeat_rows(
        create_local_dataframe(spark, counts, "key string, n bigint"), "n", "number"
    )
    assert_rows_equal(
        repeated_df, [(key, n, index + 1) for key, n in counts for index in range(n)]
    )
    n = 2**20 + 5
    large_df = ordered.repeat_rows(
        create_local_dataframe(spark, [(n,)], "n bigint"), "n", "number"
    )
    assert large_df.selectExpr("count(*)", "max(number)", "sum(number)").first() == (
        n,
        n,
        n * (n + 1) // 2,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, how):
    fact_df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "-id AS value")
    assert_rows_equal(
        partitioning.join_lookup(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how).collect(),
    )


def test_salting_splits_hot_and_null_keys(spark, no_broadcast):
    fact_df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    counts_df = (
        partitioning.SaltedJoin(fact_df, ["key"])
        .scatter(fact_df)
        .groupBy("key", "_salt")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 40


@pytest.fixture(scope="module")
def edges(spark):
    """Create four MDPs: two larger ones that converge at different sweeps, one that hits the sweep limit, and a small one."""
    rng = np.random.default_rng(2)
    rows = [
        (
            process,
            state,
            action,
            [None, 0, int(rng.integers(n_states + 3))][outcome],
            1 / 3,
            reward_scale * rng.normal(),
        )
        for process, n_states, reward_scale in [
            (1, 30, 1.0),
            (2, 20, 0.02),
            (3, 20, 1e6),
            (4, 2, 1.0),
        ]
        for state in range(n_states)
        for action in range(1 + state % 3)
        for outcome in range(3)
    ]
    return create_local_dataframe(spark, rows, f"process int, {EDGE_SCHEMA}")


def test_distributed_sweeps_match_single_task_sweeps(edges, monkeypatch):
    def solve():
        value_iteration_rows = planning.value_iteration(
            edges, ["process"], ["state"], 0.1, max_sweeps=5
        ).collect()
        q_learning_df = planning.batch_q_learning(
            edges, ["process"], ["state"], 0.9, actions=3, step_size=0.1, sweeps=3
        )
        return value_iteration_rows, q_learning_df.collect()

    single_task_results = solve()
    assert len({row.sweeps for row in single_task_results[0] if row.process < 4}) == 3
    monkeypatch.setattr(planning, "MAX_TASK_EDGES", 50)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    for actual, expected in zip(solve(), single_task_results):
        assert_rows_equal(actual, expected)


def test_moments_merge_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    moments = compute_moments(
        spark.range(0, 1000, 1, 7).selectExpr("id + 1e9 AS x", "0.1D AS constant"),
        ["x", "constant"],
    )
    assert (moments.n, moments.mean[0]) == (1000, 1e9 + 499.5)
    assert moments.covariance().tolist() == [
        [pytest.approx(np.arange(1000).var()), 0.0],
        [0.0, 0.0],
    ]


def test_quartiles_are_exact_with_outliers_ties_and_extreme_values(spark):
    rng = np.random.default_rng(4)
    columns = {
        "crowded": np.append(1e9 + rng.normal(size=501) * 1e-4, -1e18),
        "tied": rng.choice([0.0, 0.0, 0.0, 5.0], 502),
        "vast": np.append(rng.normal(size=500), [-1.7e308, 1.7e308]),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), "crowded double, tied double, vast double"
    )
    actual = describe(df.withColumn("empty", lit(math.nan)), [*columns, "empty"])
    expected = [
        (name, 502, *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in columns.items()
    ]
    expected.append(("empty", 0, None, None, None))
    assert_rows_equal(
        actual.select("column_name", "n", "q25", "q50", "q75"), expected, rel=1e-15
    )


def test_split_sizes_are_exact_when_random_values_collide(spark, monkeypatch):
    monkeypatch.setattr(
        splitting, "uniform", lambda seed, purpose, keys: col("id") % 3 / 3
    )
    split_df = splitting.random_split(
        spark.range(101), "id", splitting.three_way_sizes, 1
    )
    assert Counter(row.split for row in split_df.collect()) == {
        "train": 80,
        "validation": 10,
        "test": 11,
    }
