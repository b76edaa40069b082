"""Tests for the ReLU classifier, checked against finite differences and a reference training loop."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.model import ModelError
from fitloom.operators.optimisers import PlateauDetector
from fitloom.operators.relu_network import ReluNetwork
from fitloom.plans import digits, flowers
from tests.helpers import assert_rows_equal, read_json, md5, read_stored_table


@pytest.mark.parametrize("widths", [[3, 2], [3, 5, 4], [3, 6, 5, 4, 7, 3]])
def test_gradients_match_finite_differences_at_any_depth(widths):
    rng = np.random.default_rng(0)
    network = ReluNetwork.untrained(widths, seed=1)
    x = rng.normal(size=(40, 3))
    labels = rng.integers(widths[-1], size=40)

    def objective(parameters):
        return [
            sum(pair)
            for pair in zip(
                network.objective()(parameters, x, labels), penalty(parameters)
            )
        ]

    penalty = network.weight_penalty(0.3)
    perturbations = 1e-6 * np.eye(len(network.parameters))
    numerical_grad = [
        (objective(network.parameters + h)[0] - objective(network.parameters - h)[0])
        / 2e-6
        for h in perturbations
    ]
    assert objective(network.parameters)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_handles_large_inputs_and_ties_and_rejects_invalid_labels_and_widths():
    network = ReluNetwork.untrained([2, 8, 3])
    assert network.classify(np.array([[1e9, -1e9]]))["probability"] == [1.0]
    assert ReluNetwork([2, 3], np.zeros(9)).classify(np.ones((1, 2)))["predicted"] == [
        0
    ]
    with pytest.raises(ValueError, match="from 0 to 2"):
        network.objective()(network.parameters, np.ones((1, 2)), np.array([3.0]))
    for widths in ([2], [2, 4], [2, 0, 9], [0.5, 6]):
        with pytest.raises(ModelError, match="widths"):
            ReluNetwork(widths, np.zeros(9))


def test_plateau_detector_compares_against_best_loss_not_previous():
    plateau = PlateauDetector(tolerance=0.1, patience=2)
    assert [plateau.is_reached([5.0] * n) for n in range(1, 6)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert plateau.is_reached([1.0, 9.0, 5.0, 0.95]) and not plateau.is_reached(
        [1.0, 1.0, 0.8, 0.8, 0.8]
    )


def train_reference_network(x, labels, epochs: int, tolerance: float):
    """Train a NumPy network and return a function that predicts class probabilities, plus the per-epoch losses."""
    tensors, losses, stalled_epochs = [], [], 0
    for layer, fan_in in enumerate([784, 10, 10], 1):
        hashes = np.array(
            [
                [int(md5(layer, row, unit)[:8], 16) for unit in range(10)]
                for row in range(fan_in + 1)
            ]
        )
        tensors += np.split(
            (2 * hashes / 2**32 - 1) * np.sqrt(6 / (fan_in + 10)), [fan_in]
        )
    w1, b1, w2, b2, w3, b3 = tensors
    moments = [np.zeros((2, *tensor.shape)) for tensor in tensors]

    def forward(features):
        h1 = np.maximum(features @ w1 + b1, 0)
        h2 = np.maximum(h1 @ w2 + b2, 0)
        exp_logits = np.exp(h2 @ w3 + b3 - (h2 @ w3 + b3).max(axis=1, keepdims=True))
        return h1, h2, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    while len(losses) < epochs and stalled_epochs < 11:
        h1, h2, probs = forward(x)
        squared_norm = sum((weights**2).sum() for weights in (w1, w2, w3))
        losses.append(
            -np.log(probs[range(len(x)), labels]).mean()
            + 0.00005 * squared_norm / len(x)
        )
        stalled_epochs = (
            stalled_epochs + 1
            if losses[-1] > min(losses[:-1], default=np.inf) - tolerance
            else 0
        )
        d3 = probs - np.eye(10)[labels]
        d2 = d3 @ w3.T * (h2 > 0)
        d1 = d2 @ w2.T * (h1 > 0)
        layers = [(x, d1, w1), (h1, d2, w2), (h2, d3, w3)]
        grads = [
            grad / len(x)
            for inputs, d, w in layers
            for grad in (inputs.T @ d + 0.0001 * w, d.sum(axis=0))
        ]
        for tensor, grad, (m, v) in zip(tensors, grads, moments):
            m[:], v[:] = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
            tensor -= (
                0.001
                * m
                / (1 - 0.9 ** len(losses))
                / (np.sqrt(v / (1 - 0.999 ** len(losses))) + 1e-8)
            )
    return lambda features: forward(features)[2], losses


def test_digit_classifier_matches_reference_with_early_stopping(
    spark, data, tmp_path, length
):
    all_rows = data.rows("digit_images")
    valid_rows = [
        row
        for row in all_rows
        if row.split in ("train", "test") and len(row.pixels or ()) == 784
    ]
    valid_rows = [row for row in valid_rows if None not in row.pixels]
    pixels = np.array([row.pixels for row in valid_rows], float)
    x = (pixels - pixels.mean(axis=0)) / np.where(
        pixels.std(axis=0) > 0, pixels.std(axis=0), np.inf
    )
    train_idx = [
        i
        for i, row in enumerate(valid_rows)
        if row.split == "train" and row.label in range(10)
    ]
    test_idx = [i for i, row in enumerate(valid_rows) if row.split == "test"]
    tolerance = length(0.03, 0.0001)
    predict, losses = train_reference_network(
        x[train_idx], [valid_rows[i].label for i in train_idx], 1000, tolerance
    )

    result_df = digits.digit_classifier_train_evaluate(
        spark, data, tmp_path, tolerance=tolerance
    )
    expected = [
        (valid_rows[i].image_id, valid_rows[i].label, p.argmax(), p.max())
        for i, p in zip(test_idx, predict(x[test_idx]))
    ]
    assert result_df.columns == [
        "image_id",
        "label",
        "predicted",
        "probability",
        "epochs_done",
        "last_loss",
    ]
    assert_rows_equal(
        result_df, [(*row, len(losses), losses[-1]) for row in expected], rel=1e-7
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "losses"), enumerate(losses), rel=1e-7
    )
    is_correct = [
        label == predicted for _, label, predicted, _ in expected if label in range(10)
    ]
    assert read_json(tmp_path / "measures.json") == {
        "n": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }
    assert read_json(tmp_path / "input_rows.json")["left_out"] == len(all_rows) - len(
        valid_rows
    )
    report = read_json(tmp_path / "training.json")
    assert (report["n_layers"], report["iterations"], report["output_activation"]) == (
        4,
        len(losses),
        "softmax",
    )


def test_table_classifier_supports_custom_columns_and_hidden_layers(spark, tmp_path):
    points = np.random.default_rng(2).choice([-1.0, 1.0], (300, 3))
    columns = {
        "a": [None, *points[1:, 0]],
        "b": [*points[:-1, 1:], [1.0]],
        "kind": (points[:, 0] == points[:, 2]) + 0,
    }
    pq.write_table(
        pa.table({**columns, "split": ["train", "train", "test"] * 100}),
        tmp_path / "table.parquet",
    )
    settings = {
        "features": ["a", "b"],
        "label": "kind",
        "hidden": [12, 9, 6],
        "rate": 0.05,
        "max_epochs": 25,
    }
    predictions = digits.table_classifier_train_evaluate(
        spark, tmp_path / "table.parquet", tmp_path, **settings
    ).collect()
    assert len(predictions) == 99 and all(
        row.predicted == row.kind and row.epochs_done == 25 for row in predictions
    )
    assert read_json(tmp_path / "input_rows.json")["left_out"] == 2


def test_digit_classifier_raises_on_empty_training_set(spark, made_up, tmp_path):
    with pytest.raises(ValueError, match="no training rows"):
        empty_data = made_up.changed(
            tmp_path, digit_images=made_up.table("digit_images")[:0]
        )
        digits.digit_classifier_train_evaluate(spark, empty_data)


def test_flower_classifier_supports_lbfgs_and_rejects_unknown_solver(
    spark, made_up, tmp_path
):
    result_df = flowers.flower_classifier_train_evaluate(
        spark, made_up, tmp_path, solver="lbfgs", max_iterations=30
    )
    assert (
        result_df.first().accuracy > 0.6
        and read_json(tmp_path / "training.json")["n_layers"] == 4
    )
    with pytest.raises(ValueError, match="unknown solver"):
        flowers.flower_classifier_train_evaluate(spark, made_up, solver="guess")
