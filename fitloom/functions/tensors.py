"""Expressions on array columns that hold vectors and images."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    exists,
    get,
    isnull,
    lit,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitloom.functions.numeric import all_of, as_column, clip, is_finite


def is_complete(vector: Column | str, length: int) -> Column:
    """Return true if the array has exactly ``length`` elements and none is null."""
    # Unlike a lambda, array_contains uses codegen, and is false only if there are no nulls. Any rare value works.
    may_contain_null = coalesce(
        array_contains(as_column(vector).try_cast("array<double>"), -0.3), lit(True)
    )
    return (size(vector) == length) & ~(may_contain_null & exists(vector, isnull))


def is_finite_vector(vector: Column | str, length: int) -> Column:
    """Return true if the array has exactly ``length`` elements, all finite. Intended for short arrays."""
    return all_of(
        [size(vector) == length, *[is_finite(get(vector, i)) for i in range(length)]]
    )


def indexed_column_names(prefix: str, count: int) -> list[str]:
    """Generate column names for the elements of a vector."""
    return [f"{prefix}{i}" for i in range(count)]


def vector_to_columns(vector: Column | str, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements of an array as named double columns."""
    return [get(vector, i).cast("double").alias(name) for i, name in enumerate(names)]


def assemble_vector(columns: Sequence[Column | str]) -> Column:
    """Columns as one ``array<double>`` feature vector; a null stays a null element."""
    return array(*columns).cast("array<double>")


def one_hot(label: Column | str, num_classes: int) -> Column:
    """Return a dense one-hot vector of length ``num_classes``, or null for labels outside ``0..num_classes-1``."""
    label = as_column(label)
    zeros_before = array_repeat(lit(0), label)
    zeros_after = array_repeat(lit(0), num_classes - 1 - label)
    return when(
        label.between(0, num_classes - 1),
        concat(zeros_before, array(lit(1)), zeros_after),
    )


def reshape(values: Column | str, shape: Sequence[int]) -> Column:
    """Reshape a flat array in row-major order. Return null if its length does not match the shape."""
    values = as_column(values)

    def build_subarray(start: int, dims: Sequence[int]) -> Column:
        if len(dims) == 1:
            return F.slice(values, start + 1, dims[0])
        stride = math.prod(dims[1:])
        return array(
            *[build_subarray(start + i * stride, dims[1:]) for i in range(dims[0])]
        )

    return when(size(values) == math.prod(shape), build_subarray(0, shape))


def quantize(values: Column | str) -> Column:
    """Convert floating-point intensities to 8-bit pixel values by clipping to 0..255 and truncating."""
    return transform(values, lambda value: clip(value, 0.0, 255.0).cast("smallint"))


def mean_squared_difference(left: Column | str, right: Column | str) -> Column:
    """Compute the mean squared difference between two arrays of the same length."""
    squared_diffs = zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2)
    return try_divide(
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x), size(left)
    )
