"""Test the flower jobs against NumPy reference implementations and held-out accuracy."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pytest

from fitloom.plans import flowers
from fitloom.plans.flowers.preparation import MEASUREMENT_COLUMNS
from tests.brute_force import network_gradient, network_outputs, add_bias_column
from tests.helpers import (
    assert_rows_equal,
    read_json,
    assign_folds,
    is_finite,
    md5,
    read_stored_table,
)

TENSOR_NAMES = ("w1", "b1", "w2", "b2")


@pytest.fixture(scope="module")
def used(data):
    samples = [
        (row, [getattr(row, name) for name in MEASUREMENT_COLUMNS])
        for row in data.rows("flower_samples")
    ]
    rows, raw_features = zip(
        *[
            (row, values)
            for row, values in samples
            if is_finite(*values) and row.target in (0, 1, 2)
        ]
    )
    ids, targets = np.array([(row.sample_id, row.target) for row in rows]).T
    x = (raw_features - np.mean(raw_features, axis=0)) / np.std(raw_features, axis=0)
    return SimpleNamespace(
        x=x,
        ids=ids,
        targets=targets,
        test=assign_folds(42, ids) >= 8,
        left_out=len(samples) - len(rows),
    )


def reference_gradient_descent(data, dataset, epochs: int):
    x = dataset.x[~dataset.test]
    targets = dataset.targets[~dataset.test]
    losses = []
    tensors = [getattr(data.model("flower_net_start"), name) for name in TENSOR_NAMES]
    for _ in range(epochs):
        error, gradients = network_gradient(x, targets, *tensors)
        losses.append(error / (3 * len(x)))
        tensors = [
            tensor - 12 * gradient / len(x)
            for tensor, gradient in zip(tensors, gradients)
        ]
    return tensors, losses


def test_loss_curve_matches_reference_gradient_descent(spark, data, used):
    assert_rows_equal(
        flowers.network_loss_curve(spark, data),
        enumerate(reference_gradient_descent(data, used, 1000)[1]),
        rel=1e-7,
    )


def test_network_training_matches_reference_gradient_descent(
    spark, data, used, length, tmp_path
):
    tensors, losses = reference_gradient_descent(
        data, used, epochs := length(120, 1000)
    )
    outputs = network_outputs(used.x[used.test], *tensors)
    predicted = (outputs > 0.5).argmax(axis=1)
    accuracy = np.mean(predicted == used.targets[used.test])
    expected = [
        (*row, accuracy)
        for row in zip(
            used.ids[used.test], used.targets[used.test], *outputs.T, predicted
        )
    ]

    assert_rows_equal(
        flowers.flower_network_train_evaluate(spark, data, tmp_path, epochs=epochs),
        expected,
        rel=1e-7,
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "losses"), enumerate(losses), rel=1e-7
    )
    assert read_json(tmp_path / "input_rows.json")["left_out"] == used.left_out
    assert read_json(tmp_path / "measures.json")["accuracy"] == pytest.approx(accuracy)

    first_sample = data.table("flower_samples").filter(
        pc.field("sample_id") == expected[0][0]
    )
    single_sample_data = data.changed(tmp_path / "alone", flower_samples=first_sample)
    scored_df = flowers.network_outputs(
        spark, single_sample_data, models=tmp_path / "models"
    )
    assert_rows_equal(scored_df, [(expected[0][0], *outputs[0])], rel=1e-7)


def test_multi_target_regression_matches_sequential_minibatch_updates(
    spark, data, length, tmp_path
):
    samples = data.rows("flower_samples", unique_by=["sample_id"])
    rows = [
        (row.sample_id, *[getattr(row, name) for name in MEASUREMENT_COLUMNS])
        for row in samples
    ]
    ids, raw_features, y = np.hsplit(
        np.array([row for row in rows if is_finite(*row)]), [1, 3]
    )
    x = add_bias_column(
        (raw_features - raw_features.mean(axis=0)) / raw_features.std(axis=0)
    )
    n_train = len(ids) * 9 // 10
    epochs, batch_size, parameters, losses = (
        length(6, 100),
        length(300, 4096),
        np.zeros((3, 2)),
        [],
    )
    for epoch in range(epochs):
        order = np.argsort([md5(123, epoch, int(key)) for key in ids[:n_train, 0]])
        for batch in np.split(order, range(batch_size, n_train, batch_size)):
            error = x[batch] @ parameters - y[batch]
            learning_rate = max(0.0001, 0.01 * 0.99 ** (len(losses) // 10))
            losses.append(np.mean(error**2))
            parameters = parameters - learning_rate * (
                2 * x[batch].T @ error / len(batch) + [[20], [20], [0]] * parameters
            )
    test_mse = np.mean((x[n_train:] @ parameters - y[n_train:]) ** 2, axis=0)
    feature_names = [*MEASUREMENT_COLUMNS[:2], "bias"]
    targets = MEASUREMENT_COLUMNS[2:]
    expected = [
        (targets[j], feature_names[i], value, test_mse[j])
        for (i, j), value in np.ndenumerate(parameters)
    ]
    assert_rows_equal(
        flowers.multi_target_regression_train(
            spark, data, tmp_path, epochs=epochs, batch_size=batch_size
        ),
        expected,
    )
    assert_rows_equal(read_stored_table(spark, tmp_path / "losses"), enumerate(losses))
    assert (
        flowers.multi_target_regression_train(
            spark, data, targets=["target"], shuffle=True, epochs=1
        ).count()
        == 3
    )


def test_gradient_matches_numerical_derivative(spark, data, used):
    saved_tensors = {
        name: getattr(data.model("flower_net"), name) for name in TENSOR_NAMES
    }

    def compute_loss(tensors):
        return (
            (network_outputs(used.x, **tensors) - np.eye(3)[used.targets]) ** 2
        ).sum() / 2

    expected, n = [], len(used.x)
    for name, tensor in saved_tensors.items():
        for index, perturbation in enumerate(
            np.eye(tensor.size).reshape(-1, *tensor.shape)
        ):
            derivative = (
                compute_loss(
                    {**saved_tensors, name: tensor + 1e-20j * perturbation}
                ).imag
                / 1e-20
            )
            expected.append(
                (name, index, derivative, n, compute_loss(saved_tensors) / (3 * n))
            )
    assert_rows_equal(flowers.mlp_gradient(spark, data), expected)


def test_deep_classifier_reaches_nearest_centroid_accuracy(spark, data, used, tmp_path):
    centroids = np.array(
        [
            used.x[~used.test & (used.targets == target)].mean(axis=0)
            for target in range(3)
        ]
    )
    baseline_predictions = np.linalg.norm(
        used.x[used.test, None] - centroids, axis=2
    ).argmin(axis=1)
    confusion = flowers.classifier_confusion(spark, data, tmp_path).collect()
    accuracy = (
        sum(row.n for row in confusion if row.target == row.predicted) / used.test.sum()
    )
    assert sum(row.n for row in confusion) == used.test.sum()
    assert accuracy >= np.mean(baseline_predictions == used.targets[used.test]) - 0.01
    assert read_json(tmp_path / "measures.json")["accuracy"] == pytest.approx(accuracy)
    report = read_json(tmp_path / "training.json")
    assert (report["n_layers"], report["output_activation"]) == (4, "softmax")
    assert 0 < report["iterations"] <= 1000 and report["final_loss"] < math.log(3)


def test_split_has_exact_sizes_and_is_unbiased(spark, data):
    rows = data.rows("flower_samples", unique_by=["sample_id"])
    splits = dict(flowers.train_test_split(spark, data).collect())
    n_test = math.ceil(len(rows) / 5)
    assert Counter(splits.values()) == {"test": n_test, "train": len(rows) - n_test}
    for decile in np.array_split([splits[row.sample_id] == "test" for row in rows], 10):
        assert abs(decile.mean() - n_test / len(rows)) <= 2 / math.sqrt(len(decile))
    assert dict(flowers.train_test_split(spark, data, seed=1).collect()) != splits
