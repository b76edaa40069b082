"""Tests for training a network on unscaled features, with the scaling fused into its first layer."""

import numpy as np
import pytest

from fitloom.operators.packing import compact, expand
from fitloom.operators.relu_network import NetworkTrainingConfig
from fitloom.operators.scaling import Scaler
from fitloom.sources.tables import create_local_dataframe

PIXELS = np.random.default_rng(0).integers(0, 256, (90, 70)).astype(float)
PIXELS[:, 0] = 7


def test_pixels_are_cached_as_single_bytes():
    assert compact(PIXELS).nbytes == PIXELS.size


@pytest.mark.parametrize(
    "matrix", [PIXELS, PIXELS + 1, PIXELS / 3, -PIXELS[:, 1:4], PIXELS[:, :5] % 4 / 3]
)
def test_compact_expand_round_trip_is_lossless(matrix):
    blocks = list(expand(compact(matrix), 40, 1000))
    assert all(
        len(block) <= 40 and block.size <= 1000 and block.dtype == np.float64
        for block in blocks
    )
    assert (np.vstack(blocks) == matrix).all()


@pytest.mark.parametrize("offset", [0, 1e12])
def test_training_with_scaler_matches_training_on_prescaled_features(spark, offset):
    raw = PIXELS + offset
    config = NetworkTrainingConfig(max_epochs=5)
    scaler = Scaler(raw.mean(axis=0), PIXELS.std(axis=0))
    df = create_local_dataframe(
        spark, zip(raw, np.arange(90) % 3), "x array<double>, y int"
    )
    expected = config.fit(df, scaler.scaled_vector("x"), "y", 70, 3)
    actual = config.fit(df, "x", "y", 70, 3, scaler)
    assert actual.losses == pytest.approx(expected.losses, rel=1e-12)
    assert actual.network.parameters == pytest.approx(
        expected.network.parameters, abs=1e-11
    )
