"""Scalar arithmetic expressions that handle invalid values safely."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    when,
)

PROBABILITY_EPSILON = 1e-15


def as_column(value: Column | str | float) -> Column:
    """Convert a column name or numeric literal to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. Uses a range check to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    value = as_column(value).cast("double")
    return when(is_finite(value), value)


def is_positive(value: Column | str) -> Column:
    """Return true for finite values greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def safe_log(value: Column | str) -> Column:
    """Return the natural logarithm of finite, positive values, and null otherwise."""
    return when(is_positive(value), log(value))


def clip(value: Column | str, low: float, high: float) -> Column:
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column | str, tolerance: float = 1e-9) -> Column:
    """Round near-zero values to zero to remove floating-point cancellation error."""
    value = as_column(value)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def binarize(value: Column | str, threshold: Column | float | None) -> Column:
    """Return class label 1 if the value is strictly greater than the threshold, else 0."""
    return (as_column(value) > threshold).cast("int")


def sigmoid(value: Column) -> Column:
    return 1.0 / (1.0 + exp(-value))


def relu(value: Column) -> Column:
    return (value + F.abs(value)) * 0.5


def affine(columns: Sequence[str], weights: Iterable[float], bias: float) -> Column:
    """Compute ``dot(columns, weights) + bias`` as a single code-generated expression."""
    terms = [
        f"`{name}` * {float(weight)!r}D"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([*terms, f"{float(bias)!r}D"]))


def cross_entropy(probability: Column | str, label: Column | str) -> Column:
    """Compute per-row binary cross-entropy, clipping the probability to avoid 0 and 1."""
    probability = clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    label = as_column(label)
    return -(label * log(probability) + (1 - label) * log(1 - probability))


def first_true_index(conditions: Sequence[Column]) -> Column:
    """Return the zero-based index of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, i) for i, condition in enumerate(conditions)])


def argmax(columns: Sequence[str]) -> Column:
    """Return the zero-based index of the column with the largest value, breaking ties by lowest index."""
    max_value = array_max(array(*columns))
    return first_true_index([col(name) == max_value for name in columns])
