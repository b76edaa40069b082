"""Test the Gaussian mixture E-step on high-dimensional data against a direct computation."""

import numpy as np
import pytest

from fitloom.operators import mixture
from tests.helpers import measure_peak_bytes


@pytest.mark.parametrize("separation", [0.2, 5.0])
def test_computes_sufficient_statistics_without_copying_points_per_component(
    separation,
):
    rng = np.random.default_rng(0)
    means = 1e4 + separation * rng.normal(size=(10, 50))
    points = means[np.arange(2560) % 10] + rng.normal(size=(2560, 50))
    e_step = mixture._expectation(
        [mixture.GaussianMixtureModel(np.full(10, 0.1), means, [np.eye(50)] * 10)]
    )
    offsets = points - means[:, None]
    responsibilities = np.exp(-(offsets**2).sum(axis=2) / 2)
    responsibilities /= responsibilities.sum(axis=0)
    expected = [
        [resp.sum(), *resp @ centred, *((centred.T * resp) @ centred).ravel()]
        for resp, centred in zip(responsibilities, offsets)
    ]
    np.testing.assert_allclose(e_step(points)[0], expected, rtol=1e-10, atol=1e-10)
    assert measure_peak_bytes(lambda: e_step(points)) < offsets.nbytes
