"""Base class for all fitted models: named tensors whose shapes are validated on construction."""

from __future__ import annotations

import math
from typing import ClassVar, Self

import numpy as np


class ModelError(ValueError):
    """Raised when a model is missing, malformed or incompatible with the task."""


class Model:
    """Base class for frozen dataclasses whose fields are tensors.

    ``SHAPES`` declares each tensor's axes. An integer is a fixed length; a string is a named axis whose
    length must be the same wherever it occurs.
    """

    SHAPES: ClassVar[dict[str, tuple[int | str, ...]]]

    def __post_init__(self) -> None:
        sizes: dict[str, int] = {}
        for name, axes in self.SHAPES.items():
            tensor = np.asarray(getattr(self, name), dtype=np.float64)
            object.__setattr__(self, name, tensor)
            if tensor.ndim != len(axes) or tensor.size == 0:
                raise ModelError(
                    f"tensor '{name}' has shape {tensor.shape}, expected {axes}"
                )
            expected = tuple(
                sizes.setdefault(axis, length) if isinstance(axis, str) else axis
                for axis, length in zip(axes, tensor.shape)
            )
            if tensor.shape != expected:
                raise ModelError(
                    f"tensor '{name}' has shape {tensor.shape}, expected {expected}"
                )
            if not np.isfinite(tensor).all():
                raise ModelError(f"tensor '{name}' holds values that are not finite")

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        return {name: getattr(self, name) for name in self.SHAPES}

    @property
    def sizes(self) -> dict[str, int]:
        """The length of every named axis."""
        return {
            axis: length
            for name, axes in self.SHAPES.items()
            for axis, length in zip(axes, getattr(self, name).shape)
            if isinstance(axis, str)
        }

    def require(self, **sizes: int) -> Self:
        """Return the model if its named axes have the given lengths; otherwise raise ``ModelError``."""
        for axis, length in sizes.items():
            if self.sizes[axis] != length:
                raise ModelError(
                    f"the model has {self.sizes[axis]} {axis}, expected {length}"
                )
        return self

    def flatten(self) -> np.ndarray:
        """Flatten all parameters into one vector: tensors in declaration order, each in row-major order."""
        return np.concatenate([tensor.ravel() for tensor in self.tensors.values()])

    def with_parameters(self, vector: np.ndarray) -> Self:
        """Build a model with the same shapes from a parameter vector in the layout produced by ``flatten``."""
        return type(self)(*split_parameters(vector, self.layout))

    @property
    def layout(self) -> list[tuple[int, ...]]:
        return [tensor.shape for tensor in self.tensors.values()]


def split_parameters(
    vector: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a parameter vector into views with the given shapes."""
    tensors, start = [], 0
    for shape in shapes:
        end = start + math.prod(shape)
        tensors.append(vector[start:end].reshape(shape))
        start = end
    return tensors
