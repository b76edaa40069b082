"""Single-pass means and covariances, used for ridge regression, PCA and mixture initialisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from fitloom.operators.blocks import add_each, summarize
from fitloom.operators.partitioning import reliable_checkpoint


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, mean and scatter matrix (the sum of centred outer products). ``+`` merges two instances.

    Storing centred products avoids the catastrophic cancellation that affects raw sums of squares.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Moments:
        if not len(block):
            return cls.empty(block.shape[1])
        # Subtract the first row so that the scatter of a constant column is exactly zero.
        shifted = block - block[0]
        shifted_mean = shifted.mean(axis=0)
        shifted -= shifted_mean
        return cls(len(block), block[0] + shifted_mean, shifted.T @ shifted)

    @classmethod
    def empty(cls, num_columns: int) -> Moments:
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    def __add__(self, other: Moments) -> Moments:
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return type(self)(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def covariance(self, sample: bool = False) -> np.ndarray:
        """Return the population or sample covariance, or all zeros if there are too few rows."""
        return self.scatter / max(1, self.n - sample)

    def of_columns(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        return type(self)(
            self.n, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    def rescaled(self, offset: np.ndarray, factor: np.ndarray) -> Moments:
        """Return the moments of the data after applying ``(row - offset) * factor``."""
        return type(self)(
            self.n,
            (self.mean - offset) * factor,
            self.scatter * np.outer(factor, factor),
        )


def compute_moments(df: DataFrame, columns: Sequence[Column | str]) -> Moments | None:
    """Compute the moments of numeric or array columns in one pass. Returns None if the input is empty."""
    return summarize(df, columns, Moments.of)


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[Column | str],
    group_col: Column | str,
    num_groups: int,
) -> list[Moments]:
    """Compute the moments of numeric columns for each group ID in ``0..num_groups-1``, in one pass."""

    def aggregate_block(block: np.ndarray) -> list[Moments]:
        return [
            Moments.of(block[block[:, 0] == group_id, 1:])
            for group_id in range(num_groups)
        ]

    return (
        summarize(df, [group_col, *columns], aggregate_block, add_each)
        or [Moments.empty(len(columns))] * num_groups
    )


def group_covariances(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and column pair ``i, j``. Scales to any number of groups, but only a few columns.

    Each row has the group's row count ``n``, its ``share`` of all rows, ``mean_i`` and the sample ``covariance``.
    """
    cell_exprs = [
        f"named_struct('i', {i}, 'j', {j}, 'mean_i', avg(`{columns[i]}`), "
        f"'covariance', covar_samp(`{columns[min(i, j)]}`, `{columns[max(i, j)]}`))"
        for i in range(len(columns))
        for j in range(len(columns))
    ]
    stats_df = df.groupBy(group_col).agg(
        count("*").alias("n"), expr(f"array({', '.join(cell_exprs)}) AS cells")
    )
    stats_df = reliable_checkpoint(stats_df)
    row_fraction = col("n") / stats_df.agg(F.sum("n")).scalar()
    return stats_df.withColumn("share", row_fraction).select(
        group_col, "n", "share", inline("cells")
    )
