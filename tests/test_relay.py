"""Tests for mini-batch gradient descent with custom losses, checked against a NumPy reference."""

import numpy as np
import pytest
from pyspark import SparkContext

from fitloom.model import ModelError
from fitloom.operators import relay
from fitloom.operators.linear import LinearModel, linear_objective
from fitloom.operators.optimisers import Adam, OptimiserState, StepDecayDescent
from fitloom.operators.relay import run_minibatch_descent
from fitloom.operators.relu_network import ReluNetwork
from fitloom.operators.scaling import Scaler
from fitloom.plans import timings
from fitloom.plans.timings.custom import huber_gradient, huber_loss
from fitloom.plans.timings.data import SETTING_COLUMNS
from fitloom.sources.models import ModelStore
from fitloom.sources.tables import create_local_dataframe
from tests.brute_force import add_bias_column
from tests.helpers import (
    assert_rows_equal,
    read_json,
    assign_folds,
    is_finite,
    md5,
    read_stored_table,
)

RNG = np.random.default_rng(0)
X = RNG.normal(size=(200, 2))
Y = X @ [2.0, -1.0] + RNG.standard_cauchy(200)
HUBER_OBJECTIVE = linear_objective(huber_loss, huber_gradient)


def iter_batches(keys, seed: int, epochs: int, batch_size: int):
    for epoch in range(epochs):
        order = np.argsort([md5(seed, epoch, key) for key in keys])
        yield from np.split(order, range(batch_size, len(order), batch_size))


@pytest.fixture
def rows(spark, monkeypatch):
    """Return training data, with limits patched so an epoch spans five blocks and a shuffle ends mid-epoch."""
    monkeypatch.setattr(relay, "BLOCK_NUMBERS", 120)
    monkeypatch.setattr(relay, "MAX_SHUFFLE_BLOCKS", 7)
    monkeypatch.setattr(relay, "HELD_LOSSES", 25)
    return create_local_dataframe(
        spark, zip(range(200), X, Y), "key int, x array<double>, y double"
    )


@pytest.mark.parametrize("size", [7, 130, 1000])
def test_huber_descent_matches_reference_and_reads_only_required_blocks(
    rows, monkeypatch, size
):
    parameters, losses = np.zeros(3), []
    for step, batch in enumerate(iter_batches(range(200), 5, 2, size)):
        errors = add_bias_column(X[batch]) @ parameters - Y[batch]
        losses.append(
            np.mean(np.where(abs(errors) <= 1, errors**2 / 2, abs(errors) - 0.5))
        )
        parameters -= (
            max(0.005, 0.5 * 0.9 ** (step // 3))
            * errors.clip(-1, 1)
            @ add_bias_column(X[batch])
            / len(batch)
        )

    job_blocks, run_job = [], SparkContext.runJob
    monkeypatch.setattr(
        SparkContext,
        "runJob",
        lambda *args: job_blocks.append(args[-1]) or run_job(*args),
    )
    problem = HUBER_OBJECTIVE, np.zeros(3), StepDecayDescent(0.5, 0.9, 3)
    result = run_minibatch_descent(
        rows, "key", ["x"], "y", *problem, epochs=2, batch_size=size, seed=5
    )
    assert result.parameters == pytest.approx(parameters, rel=1e-12) and (
        result.rows,
        result.steps,
    ) == (200, len(losses))
    assert_rows_equal(result.losses, enumerate(losses))
    assert [block for blocks in job_blocks for block in blocks] == [
        *range(7),
        *range(3),
    ]
    assert (max(map(len, job_blocks)) > 1) == (size > 100)


def test_short_epochs_share_one_block_and_spark_job(rows, monkeypatch):
    """Three epochs fit in one block. With 190 rows, epoch and batch boundaries fall inside a task's input matrices."""
    monkeypatch.setattr(relay, "BLOCK_NUMBERS", 1800)
    monkeypatch.setattr(relay, "MAX_SHUFFLE_BLOCKS", 2)
    parameters = np.zeros(3)
    for batch in iter_batches(range(190), 5, 7, 64):
        parameters -= (
            0.5
            * (add_bias_column(X[batch]) @ parameters - Y[batch]).clip(-1, 1)
            @ add_bias_column(X[batch])
            / len(batch)
        )

    job_blocks, run_job = [], SparkContext.runJob
    monkeypatch.setattr(
        SparkContext,
        "runJob",
        lambda *args: job_blocks.append(args[-1]) or run_job(*args),
    )
    problem = HUBER_OBJECTIVE, np.zeros(3), StepDecayDescent(0.5, 1.0, 1)
    result = run_minibatch_descent(
        rows.filter("key < 190"),
        "key",
        ["x"],
        "y",
        *problem,
        epochs=7,
        batch_size=64,
        seed=5
    )
    assert (
        result.parameters == pytest.approx(parameters, rel=1e-12) and result.steps == 21
    )
    assert job_blocks == [[0], [1], [0]]


def test_minibatch_adam_network_training_matches_reference(rows):
    network = ReluNetwork.untrained([2, 4, 2])
    labels = (Y > 0).astype(float)
    state = OptimiserState(network.parameters)
    for batch in iter_batches(range(200), 1, 2, 32):
        gradient = network.objective()(state.parameters, X[batch], labels[batch])[1]
        state = Adam(0.1).step(state, gradient / len(batch))
    problem = network.objective(), network.parameters, Adam(0.1)
    result = run_minibatch_descent(
        rows,
        "key",
        ["x"],
        (rows.y > 0).cast("int"),
        *problem,
        epochs=2,
        batch_size=32,
        seed=1
    )
    assert result.parameters == pytest.approx(state.parameters, rel=1e-9)


def test_evicted_blocks_are_recomputed_deterministically(rows, monkeypatch):
    def fit() -> list[float]:
        settings = {"epochs": 1, "batch_size": 30, "seed": 0}
        return run_minibatch_descent(
            rows,
            "key",
            ["x"],
            "y",
            HUBER_OBJECTIVE,
            np.zeros(3),
            StepDecayDescent(0.5),
            **settings
        ).parameters

    baseline, run_job = fit(), SparkContext.runJob
    monkeypatch.setattr(
        SparkContext,
        "runJob",
        lambda sc, rdd, *args: run_job(sc, rdd.unpersist(True), *args),
    )
    assert (fit() == baseline).all()


def test_raises_on_empty_input_or_divergence(rows):
    squared_error = linear_objective(
        lambda p, y: (p - y) ** 2, lambda p, y: 2 * (p - y)
    )
    problem = (squared_error, np.zeros(3), StepDecayDescent(1e100))
    settings = {"epochs": 1, "batch_size": 5, "seed": 0}
    with pytest.raises(ValueError, match="no training rows"):
        run_minibatch_descent(rows.limit(0), "key", ["x"], "y", *problem, **settings)
    with pytest.raises(ArithmeticError, match="diverged"):
        run_minibatch_descent(rows, "key", ["x"], "y", *problem, **settings)


def test_runtime_quantile_model_is_trained_saved_and_evaluated(
    spark, data, tmp_path, length
):
    all_rows = data.rows("kernel_timings")
    valid_rows = [
        row
        for row in all_rows
        if is_finite(*map(vars(row).get, [*SETTING_COLUMNS, "run_time"]))
        and row.run_time > 0
    ]
    ids = np.array([row.timing_id for row in valid_rows])
    y = np.log([row.run_time for row in valid_rows])
    raw = np.array(
        [[getattr(row, name) for name in SETTING_COLUMNS] for row in valid_rows], float
    )
    x = add_bias_column((raw - raw.min(axis=0)) / np.maximum(np.ptp(raw, axis=0), 1))
    is_test = assign_folds(123, ids) == 9
    initial_model = data.model("runtime_linear")
    epochs = length(12, 100)
    losses = []
    parameters, train_x, train_y = (
        np.append(initial_model.weight, initial_model.bias),
        x[~is_test],
        y[~is_test],
    )
    for step, batch in enumerate(iter_batches(ids[~is_test], 123, epochs, 4096)):
        errors = train_x[batch] @ parameters - train_y[batch]
        gradients = np.where(errors >= 0, 0.1, -0.9)
        losses.append(np.mean(gradients * errors))
        parameters -= (
            max(0.0001, 0.01 * 0.99 ** (step // 10))
            * gradients
            @ train_x[batch]
            / len(batch)
        )

    errors = x[is_test] @ parameters - y[is_test]
    metrics = np.mean(np.where(errors >= 0, 0.1, -0.9) * errors), np.mean(errors >= 0)
    result_df = timings.custom_loss_train_evaluate(spark, data, tmp_path, epochs=epochs)
    assert_rows_equal(
        result_df,
        [(*row, *metrics) for row in zip(ids[is_test], x[is_test] @ parameters)],
    )
    assert result_df.columns == ["timing_id", "log_bound", "test_loss", "coverage"]
    assert_rows_equal(read_stored_table(spark, tmp_path / "losses"), enumerate(losses))
    assert read_json(tmp_path / "input_rows.json")["left_out"] == len(all_rows) - len(
        valid_rows
    )
    assert read_json(tmp_path / "config.json")["loss"] == "quantile_loss"
    store = ModelStore(spark, tmp_path / "models")
    assert store.load("runtime_linear", LinearModel).flatten() == pytest.approx(
        parameters
    )
    assert (
        store.load("settings_scaler", Scaler).offset.tolist()
        == raw.min(axis=0).tolist()
    )
    with pytest.raises(ModelError, match="has tensors"):
        timings.custom_loss_train_evaluate(spark, data, start="slow_logistic")
