"""Feature scaling. Fit and transform are separate, so a scaler can be saved and applied to other tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop, stddev_samp, when

from fitloom.functions.numeric import finite_or_null
from fitloom.model import Model
from fitloom.operators.arrow import map_vectors
from fitloom.operators.blocks import summarize


@dataclass(frozen=True, eq=False)
class Scaler(Model):
    """Maps each column to ``(value - offset) / spread``; a spread of 0 marks a constant column."""

    offset: np.ndarray
    spread: np.ndarray

    SHAPES = {"offset": ("features",), "spread": ("features",)}

    @property
    def factor(self) -> np.ndarray:
        """The scale factor for each column: ``1 / spread``, or 0 for a constant column."""
        return np.divide(
            1.0, self.spread, out=np.zeros_like(self.spread), where=self.spread != 0
        )

    def scaled(self, columns: Sequence[str]) -> list[Column]:
        """Return scaled column expressions. Constant columns map to 0 and non-finite values to null."""
        return [
            (
                (finite_or_null(name) - offset) / spread
                if spread
                else when(finite_or_null(name).isNotNull(), 0.0)
            )
            for name, offset, spread in zip(
                columns, self.offset.tolist(), self.spread.tolist(), strict=True
            )
        ]

    def scaled_vector(self, vector: Column | str) -> Column:
        """Scale an array column element-wise, returning null for incomplete vectors."""

        def scale(vectors: np.ndarray) -> np.ndarray:
            return np.divide(
                vectors - self.offset,
                self.spread,
                out=np.zeros_like(vectors),
                where=self.spread != 0,
            )

        return map_vectors(vector, len(self.offset), scale, "array<double>")

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the columns with their scaled values."""
        return df.withColumns(dict(zip(columns, self.scaled(columns))))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's finite values to [0, 1]."""
    return _fit_scaler(df, columns, F.min, lambda name: F.max(name) - F.min(name))


def fit_standard(df: DataFrame, columns: Sequence[str], sample: bool = False) -> Scaler:
    """Fit a scaler that gives each column zero mean and unit population or sample standard deviation."""
    stddev = stddev_samp if sample else stddev_pop
    return _fit_scaler(
        df, columns, avg, lambda name: when(F.max(name) > F.min(name), stddev(name))
    )


def fit_standard_vector(df: DataFrame, vector: Column | str) -> Scaler | None:
    """Fit a standard scaler to the elements of a wide array column. Return None for empty input."""

    def compute_moments(block: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        # Subtract the first row so that a constant feature has exactly zero variance.
        shifted = block - block[0]
        return (
            len(block),
            block[0] + shifted.mean(axis=0),
            len(block) * shifted.var(axis=0),
        )

    def merge_moments(left: tuple, right: tuple) -> tuple[int, np.ndarray, np.ndarray]:
        (n, mean, m2), (other_n, other_mean, other_m2) = left, right
        delta = other_mean - mean
        weight = other_n / (n + other_n)
        return n + other_n, mean + delta * weight, m2 + other_m2 + delta**2 * n * weight

    if summary := summarize(df, [vector], compute_moments, merge_moments):
        n, mean, m2 = summary
        return Scaler(mean, np.sqrt(m2 / n))
    return None


def _fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    offset_agg: Callable[[str], Column],
    spread_agg: Callable[[str], Column],
) -> Scaler:
    finite_df = df.select(*[finite_or_null(name).alias(name) for name in columns])
    offsets, spreads = finite_df.agg(
        array(*map(offset_agg, columns)), array(*map(spread_agg, columns))
    ).first()
    return Scaler(
        [value or 0.0 for value in offsets], [value or 0.0 for value in spreads]
    )
