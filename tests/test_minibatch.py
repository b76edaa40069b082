"""Test mini-batch ridge regression against a sequential reference and check its shuffle volume."""

import numpy as np
import pytest

from fitloom.operators import arrow, epochs, minibatch
from fitloom.operators.linear import LinearModel, MultiLinearModel
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.test_epochs import reference_gradient_descent


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_shuffle_bytes_per_row_epoch(
    spark, targets: list[str], initial_model
) -> float:
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id", "sin(id) AS x", "cos(id) AS y", "cos(3 * id) AS z"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    minibatch.fit_minibatch(
        df,
        "id",
        ["x"],
        targets,
        initial_model,
        StepDecayDescent(0.1),
        epochs=3,
        batch_size=4096,
        l2=0,
        seed=1,
    )
    return (get_shuffle_write_bytes(spark) - bytes_before) / 120_000


def test_shuffles_partial_sums_instead_of_rows(spark):
    assert (
        0
        < measure_shuffle_bytes_per_row_epoch(spark, ["y"], LinearModel([0.0], [0.0]))
        < 2
    )


@pytest.mark.parametrize(
    "size, rows_per_shuffle", [(1, 1000), (7, 1000), (7, 70), (1000, 70)]
)
def test_batches_can_split_duplicate_keys_and_span_epoch_segments(
    spark, monkeypatch, size, rows_per_shuffle
):
    monkeypatch.setattr(minibatch, "ROWS_PER_SHUFFLE", rows_per_shuffle)
    monkeypatch.setattr(minibatch, "BIN_BITS", 1)
    monkeypatch.setattr(epochs, "CHUNK_BYTES", 1)
    rows = [(key or None, float(key % 3), np.sin(key)) for key in [*range(60)] * 2]
    df = create_local_dataframe(spark, rows, "key int, x double, y double")
    initial_model = LinearModel([0.0], [0.0])
    settings = {"epochs": 2, "batch_size": size, "l2": 0, "seed": 1}
    fit = minibatch.fit_minibatch(
        df, "key", ["x"], "y", initial_model, StepDecayDescent(0.1), **settings
    )
    parameters, losses = reference_gradient_descent(rows, 2, size)
    assert fit.model.flatten() == pytest.approx(parameters, rel=1e-10)
    assert_rows_equal(fit.losses, enumerate(losses))


def test_multi_target_fit_shuffles_partial_sums(spark):
    assert (
        0
        < measure_shuffle_bytes_per_row_epoch(
            spark, ["y", "z"], MultiLinearModel(np.zeros((1, 2)), np.zeros(2))
        )
        < 2
    )


def fit_linear_model(df, batch_size: int):
    settings = {"epochs": 2, "batch_size": batch_size, "l2": 0, "seed": 1}
    return minibatch.fit_minibatch(
        df,
        "id",
        ["x"],
        "y",
        LinearModel([0.0], [0.0]),
        StepDecayDescent(0.1),
        **settings,
    )


@pytest.mark.parametrize("rows_per_shuffle", [100_000, 3000])
def test_keys_are_hashed_once_per_epoch_regardless_of_segment_count(
    spark, monkeypatch, rows_per_shuffle
):
    hash_count = spark.sparkContext.accumulator(0)
    original_digests = minibatch.epoch_digests
    monkeypatch.setattr(
        minibatch,
        "epoch_digests",
        lambda *args: hash_count.add(len(args[-1])) or original_digests(*args),
    )
    monkeypatch.setattr(minibatch, "ROWS_PER_SHUFFLE", rows_per_shuffle)
    fit_linear_model(
        spark.range(0, 8000, 1, 4).selectExpr("id", "sin(id) AS x", "cos(id) AS y"),
        1000,
    )
    assert 1 <= hash_count.value / 16_000 < 1.1


def test_batch_gram_matrix_is_computed_per_task_not_per_chunk(spark, monkeypatch):
    gram_count = spark.sparkContext.accumulator(0)
    original_add_grams = minibatch._add_grams
    monkeypatch.setattr(
        minibatch,
        "_add_grams",
        lambda *args: gram_count.add(np.count_nonzero(args[1]))
        or original_add_grams(*args),
    )
    monkeypatch.setattr(epochs, "CHUNK_BYTES", 1)
    monkeypatch.setattr(arrow, "MATRIX_NUMBERS", 300)
    fit = fit_linear_model(
        spark.range(0, 8000, 1, 4).selectExpr("id", "sin(id) AS x", "cos(id) AS y"), 400
    )
    assert 0 < gram_count.value <= 5 * fit.steps


def test_skewed_partitions_are_rebalanced(spark, monkeypatch):
    monkeypatch.setattr(epochs, "UNEVEN_ROWS", 1000)
    monkeypatch.setattr(arrow, "MATRIX_NUMBERS", 300)
    df = (
        spark.range(0, 32_000, 1, 4)
        .filter("id < 8100")
        .selectExpr("id", "sin(id) AS x", "cos(id) AS y")
    )
    with epochs.keyed_rows(df, "id", ["x", "y"]) as keyed:
        partition_sizes = keyed.chunks.mapPartitions(
            lambda chunks: [sum(len(chunk[0]) for chunk in chunks)]
        ).collect()
    assert sum(partition_sizes) == 8100 and max(partition_sizes) < 2500
    assert fit_linear_model(df, 400).model.flatten() == pytest.approx(
        reference_gradient_descent(df.collect(), 2, 400)[0], rel=1e-10
    )
