"""Batch inference with a saved convolutional image encoder.

The weights can be hundreds of megabytes, so they are broadcast once and reused across tasks by each Python worker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from fitloom.model import Model, ModelError
from fitloom.operators.arrow import map_vectors

NORM_EPSILON = 1e-5

# Convolution needs far more memory than its input, so only this many images are processed at a time.
CONV_BATCH_SIZE = 16

# The first dense layer's weights are read from memory once per batch of this many images.
DENSE_BATCH_SIZE = 64


@dataclass(frozen=True, eq=False)
class ConvEncoder(Model):
    """Encoder for square single-channel images: normalisation, two padded convolutions, two dense layers.

    Each convolution and the first dense layer are followed by a ReLU. All sizes are inferred from the tensors.
    """

    norm_mean: np.ndarray
    norm_var: np.ndarray
    norm_weight: np.ndarray
    norm_bias: np.ndarray
    conv1_weight: np.ndarray
    conv1_bias: np.ndarray
    conv2_weight: np.ndarray
    conv2_bias: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    SHAPES = {
        "norm_mean": (1,),
        "norm_var": (1,),
        "norm_weight": (1,),
        "norm_bias": (1,),
        "conv1_weight": ("channels1", 1, "kernel1", "kernel1"),
        "conv1_bias": ("channels1",),
        "conv2_weight": ("channels2", "channels1", "kernel2", "kernel2"),
        "conv2_bias": ("channels2",),
        "w1": ("flattened", "hidden"),
        "b1": ("hidden",),
        "w2": ("hidden", "dimensions"),
        "b2": ("dimensions",),
    }

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.side**2 * len(self.conv2_bias) != len(self.w1):
            raise ModelError(
                "the first dense layer doesn't fit the feature maps of a square image"
            )
        if not (self.conv1_weight.shape[-1] % 2 and self.conv2_weight.shape[-1] % 2):
            raise ModelError("convolution kernels must have an odd size")
        if self.norm_var[0] < 0:
            raise ModelError("the normalising variance is negative")

    @property
    def side(self) -> int:
        return math.isqrt(len(self.w1) // len(self.conv2_bias))

    @property
    def sizes(self) -> dict[str, int]:
        return {**super().sizes, "inputs": self.side**2}

    def encode(self, pixels: np.ndarray) -> np.ndarray:
        return _encode(SimpleNamespace(**self.tensors), pixels)

    def code(self, pixels: Column | str) -> Column:
        """Return the embedding of a flattened pixel array, or null if the image is incomplete."""
        weights = self._broadcast
        return map_vectors(
            pixels,
            self.side**2,
            lambda images: _encode(weights.value, images),
            "array<double>",
        )

    @cached_property
    def _broadcast(self) -> Broadcast[SimpleNamespace]:
        """Broadcast the tensors in a form workers can unpickle without this library. The model store caps their size."""
        return SparkSession.active().sparkContext.broadcast(
            SimpleNamespace(**self.tensors)
        )


def _encode(model: SimpleNamespace, pixels: np.ndarray) -> np.ndarray:
    embeddings = []
    for images in _split_rows(pixels, DENSE_BATCH_SIZE):
        features = np.concatenate(
            [
                _extract_conv_features(model, batch)
                for batch in _split_rows(images, CONV_BATCH_SIZE)
            ]
        )
        embeddings.append(
            np.maximum(features @ model.w1 + model.b1, 0.0) @ model.w2 + model.b2
        )
    return np.concatenate(embeddings)


def _split_rows(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _extract_conv_features(model: SimpleNamespace, pixels: np.ndarray) -> np.ndarray:
    side = math.isqrt(pixels.shape[1])
    feature_maps = (pixels.reshape(-1, 1, side, side) - model.norm_mean) / np.sqrt(
        model.norm_var + NORM_EPSILON
    )
    feature_maps = _convolve(
        feature_maps * model.norm_weight + model.norm_bias,
        model.conv1_weight,
        model.conv1_bias,
    )
    return _convolve(feature_maps, model.conv2_weight, model.conv2_bias).reshape(
        len(pixels), -1
    )


def _convolve(
    feature_maps: np.ndarray, weight: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Apply a zero-padded cross-correlation to [images, channels, rows, columns] as one matmul, then a ReLU."""
    num_images, _, side, _ = feature_maps.shape
    padding = weight.shape[-1] // 2
    padded = np.pad(
        feature_maps, [(0, 0), (0, 0), (padding, padding), (padding, padding)]
    )
    windows = sliding_window_view(padded, (side, side), axis=(2, 3)).reshape(
        num_images, -1, side * side
    )
    output = weight.reshape(len(weight), -1) @ windows
    output += bias[:, None]
    return np.maximum(output, 0.0, out=output).reshape(num_images, -1, side, side)
