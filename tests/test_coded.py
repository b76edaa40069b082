"""Test dictionary-encoded features: parity with dense matrix products, encoded size and training without decoding."""

import pickle

import numpy as np
import pytest

from fitloom.operators import blocks, coded
from fitloom.operators.coded import EncodedRows, code_blocks
from fitloom.operators.logistic import cross_entropy_objective
from fitloom.plans import timings


def make_discrete_features(cardinalities: list[int], num_rows: int) -> np.ndarray:
    return (
        np.random.default_rng(0).integers(
            0, cardinalities, (num_rows, len(cardinalities))
        )
        / 7
        - 0.5
    )


@pytest.mark.parametrize(
    "levels", [[4, 4, 2, 3, 3, 3, 256], [3, 10**9, 1, 300, 2], [10**9] * 3, [1] * 70]
)
@pytest.mark.parametrize("rows", [1, 2000])
def test_encoded_products_match_dense_products(levels, rows):
    rng = np.random.default_rng(1)
    x = make_discrete_features(levels, rows)
    y = rng.integers(0, 2, rows) * 1.0
    beta = rng.normal(size=(3, len(levels) + 1)) / np.abs(x).max()
    (block,) = code_blocks([np.column_stack([x, y])])
    encoded = EncodedRows(*block)
    assert encoded @ beta[0, :-1] == pytest.approx(x @ beta[0, :-1], rel=1e-10)
    for coefficients in (beta, beta[0]):
        expected_outputs = cross_entropy_objective(coefficients, x, y)
        for actual, expected in zip(
            cross_entropy_objective(coefficients, encoded, encoded.target),
            expected_outputs,
        ):
            assert actual == pytest.approx(expected, rel=1e-10)


def test_blocks_respect_size_limit_and_preserve_rows_and_targets(monkeypatch):
    monkeypatch.setattr(coded, "CODED_NUMBERS", 900)
    matrix = make_discrete_features([3, 5, 10**9], 1000)
    encoded = [EncodedRows(*block) for block in code_blocks(np.split(matrix, 10))]
    assert [*map(len, encoded)] == [300, 300, 300, 100]
    assert (
        np.vstack(
            [np.column_stack([rows @ np.eye(2), rows.target]) for rows in encoded]
        )
        == matrix
    ).all()


def test_packs_multiple_columns_per_byte():
    (block,) = code_blocks(
        [
            np.column_stack(
                [make_discrete_features([3] * 15, 30_000), np.arange(30_000) % 2]
            )
        ]
    )
    assert len(pickle.dumps(block)) < 6 * 30_000


def test_classifier_trains_without_decoding_features(
    spark, made_up, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "expand", None)
    assert timings.classifier_loss_curve(spark, made_up, tmp_path, steps=2).count() == 2
