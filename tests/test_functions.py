"""Test the column expressions against known values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.functions import control, draws, numeric, tensors
from fitloom.sources.tables import create_local_dataframe


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, values, data_type="double"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_invalid_numeric_inputs_become_null(apply):
    values = [math.e, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert apply(numeric.finite_or_null("x"), values) == [
        math.e,
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.safe_log("x"), values) == [1.0, *[None] * 6]


def test_thresholds_are_strict_and_extremes_stay_finite(apply):
    assert apply(numeric.binarize("x", 0.5), [0.5, 0.6, None]) == [0, 1, None]
    assert apply(numeric.sigmoid(col("x")), [-1e4, 0.0, 1e4]) == [0.0, 0.5, 1.0]
    assert apply(numeric.relu(col("x")), [-2.0, 0.3, None]) == [0.0, 0.3, None]
    assert apply(numeric.cross_entropy("x", lit(1)), [0.0, 0.5]) == pytest.approx(
        [34.538776, 0.693147]
    )


def test_quantize_clips_and_truncates(apply):
    assert apply(tensors.quantize("x"), [[-3, 254.9, 300, None]], "array<double>") == [
        [0, 254, 255, None]
    ]


def test_reshape_is_row_major(apply):
    reshaped = apply(
        tensors.reshape("x", (2, 2, 3)), [list(range(12)), [1], None], "array<int>"
    )
    assert reshaped == [np.arange(12).reshape(2, 2, 3).tolist(), None, None]


def test_one_hot_uses_label_as_index_and_returns_null_when_out_of_range(apply):
    assert apply(tensors.one_hot("x", 3), [0, 2, 3, -1, None], "int") == [
        [1, 0, 0],
        [0, 0, 1],
        None,
        None,
        None,
    ]


def test_bin_index_is_exact_at_bin_boundaries(apply):
    (edges,) = control.grid_edges([-1.2], [0.6], 20)
    values = [*edges, *np.nextafter(edges, -9), *np.nextafter(edges, 9)]
    assert (
        apply(control.bin_index("x", edges), values)
        == np.digitize(values, edges).tolist()
    )
    assert apply(
        control.bin_index("x", edges), [-1.2, math.nan, math.inf], "float"
    ) == [0, None, None]


def test_shaped_reward(apply):
    assert apply(
        control.shaped_reward("x", lit(-0.02), 0.6, 0.07), [-0.5]
    ) == pytest.approx([-1.15])


def test_exploration_rate_increases_briefly_before_decay(apply):
    rates = apply(
        control.exploration_rate("x", 0.15, 100_000),
        [19_999, 20_000, 100_000, 100_001],
        "bigint",
    )
    assert rates == pytest.approx([1.0, 0.15, 0.15, 0.15 / math.log(2)])


def test_random_samples_are_well_distributed_independent_and_deterministic(spark):
    columns = [
        draws.uniform(1, "a", ["id"]),
        draws.uniform(1, "b", ["id"]),
        draws.normal(1, "a", ["id"]),
    ]
    samples = np.array(spark.range(0, 20_000, 1, 3).select(*columns).collect())
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0.0], abs=0.02)
    assert np.cov(samples.T) == pytest.approx(
        np.diag([1 / 12, 1 / 12, 1]), rel=0.04, abs=0.007
    )
    assert np.array_equal(
        spark.range(0, 50, 1, 7).select(*columns).collect(), samples[:50]
    )
