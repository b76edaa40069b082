"""Test the cross-entropy objective on a batch of logistic models."""

import numpy as np
import pytest

from fitloom.operators.logistic import cross_entropy_objective
from tests.helpers import measure_peak_bytes


def test_batched_objective_holds_at_most_two_probability_arrays_in_memory():
    rng = np.random.default_rng(0)
    beta = rng.normal(size=(6, 4))
    x = rng.random((20_000, 3))
    y = rng.integers(0, 2, 20_000) * 1.0
    p = 1 / (1 + np.exp(-beta[:, :-1] @ x.T - beta[:, -1:]))
    loss, gradient = cross_entropy_objective(beta, x, y)
    assert loss == pytest.approx(-np.log(np.where(y, p, 1 - p)).sum(axis=1), rel=1e-12)
    assert gradient == pytest.approx(
        (p - y) @ np.column_stack([x, np.ones(len(x))]), rel=1e-10
    )
    assert (
        measure_peak_bytes(lambda: cross_entropy_objective(beta, x, y)) < 2.5 * p.nbytes
    )
