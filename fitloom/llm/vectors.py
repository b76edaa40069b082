"""Shared helpers for the embedding operators: vector validation, normalization and random rotations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, desc, forall, size

from fitloom.functions.numeric import is_finite


def is_finite_nonzero(vector_column: str) -> Column:
    """Check that the vector is not null, empty or all zeros, and has no null, NaN or infinite component."""
    min_value = array_min(vector_column)
    max_value = array_max(vector_column)
    has_no_nulls = forall(vector_column, lambda component: component.isNotNull())
    return (
        has_no_nulls
        & is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
    )


def is_comparable(vector_column: str, dim: int) -> Column:
    return (size(vector_column) == dim) & is_finite_nonzero(vector_column)


def most_common_dimension(df: DataFrame, vector_column: str) -> tuple[int, int]:
    """Return the most common dimension among finite, non-zero vectors and its count. Ties go to the largest."""
    dim_counts = (
        df.filter(is_finite_nonzero(vector_column))
        .groupBy(size(vector_column).alias("width"))
        .count()
    )
    return tuple(dim_counts.orderBy(desc("count"), desc("width")).first() or (1, 0))


def random_rotation(dim: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((dim, dim))).Q


def rescaled(vectors: np.ndarray, axis: int | None = -1) -> np.ndarray:
    """Divide by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    _, exponents = np.frexp(np.abs(vectors).max(axis, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
