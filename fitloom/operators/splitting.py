"""Reproducible splits and mini-batches. ``key`` must be unique; results are independent of input row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, shiftright, when

from fitloom.functions.draws import hex_prefix_to_long, md5_key, uniform
from fitloom.operators import ordered
from fitloom.operators.selection import RankBracket, select_ranks

# Maps the total row count to the size of each split, in order.
SplitSizesFunction = Callable[[int], dict[str, int]]


def two_way_sizes(n: int, held_out: float = 0.2) -> dict[str, int]:
    """Return train and test sizes, rounding the test size up."""
    test_size = math.ceil(n * Fraction(str(held_out)))
    return {"train": n - test_size, "test": test_size}


def three_way_sizes(n: int, held_out: float = 0.2) -> dict[str, int]:
    """Return train, validation and test sizes. The holdout is split evenly, with any remainder going to test."""
    train_size, holdout_size = two_way_sizes(n, held_out).values()
    return {
        "train": train_size,
        "validation": holdout_size // 2,
        "test": holdout_size - holdout_size // 2,
    }


def random_split(
    df: DataFrame, key: str, split_sizes: SplitSizesFunction, seed: int
) -> DataFrame:
    """Add a ``split`` column that randomly assigns rows to splits of exact sizes.

    Rank selection finds the random draw at each split boundary, so the rows are neither sorted nor shuffled.
    """
    draw = uniform(seed, "split", [key])
    n = df.count()
    split_ends = _cumulative_sizes(split_sizes(n))
    draws = df.select(draw.alias("draw"))
    boundaries = select_ranks(
        draws,
        [RankBracket("draw", end, 0.0, 1.0) for end in split_ends.values() if end < n],
    )

    def is_before_boundary(end: int) -> Column:
        if end == n:
            return lit(True)
        boundary = boundaries["draw", end]
        if boundary.below == end:
            return draw < boundary.low
        # Rows with identical draws span the boundary, so break ties by ascending key.
        last_key = (
            df.filter(draw == boundary.low)
            .select(key)
            .orderBy(key)
            .take(end - boundary.below)[-1][0]
        )
        return (draw < boundary.low) | ((draw == boundary.low) & (col(key) <= last_key))

    return df.withColumn(
        "split",
        coalesce(
            *[when(is_before_boundary(end), name) for name, end in split_ends.items()]
        ),
    )


def ordered_split(
    df: DataFrame, key: str, split_sizes: SplitSizesFunction
) -> DataFrame:
    """Add ``place``, a zero-based index by ascending integer key, and a ``split`` that holds out the last rows."""
    split_ends = _cumulative_sizes(split_sizes(df.count()))
    numbered_df = ordered.with_row_number(df, [], [key], "place").withColumn(
        "place", col("place") - 1
    )
    return numbered_df.withColumn(
        "split",
        coalesce(*[when(col("place") < end, name) for name, end in split_ends.items()]),
    )


def holdout_split(
    df: DataFrame, key: str, share: float, shuffle: bool, seed: int
) -> DataFrame:
    """Add a ``split`` with an exact test fraction: random rows if ``shuffle``, otherwise the highest keys."""
    split_sizes = partial(two_way_sizes, held_out=share)
    if shuffle:
        return random_split(df, key, split_sizes, seed)
    split_df = ordered_split(df.withColumnRenamed(key, "_key"), "_key", split_sizes)
    return split_df.drop("place").withColumnRenamed("_key", key)


def merge_splits(*splits: DataFrame) -> DataFrame:
    """Union the splits by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, splits)


def assign_batches(
    df: DataFrame, key: str, epochs: Sequence[int], batch_size: int, seed: int
) -> DataFrame:
    """Repeat the rows for each ``epoch``, adding a zero-based row index (``place``) and a ``batch_id``.

    Each epoch is ordered by the hex MD5 of ``'<seed>:<epoch>:<key>'``. The final partial batch is kept.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one row")
    epoch_df = df.withColumn("epoch", explode(lit(list(epochs))))
    epoch_df = epoch_df.withColumn("_digest", md5_key(seed, ["epoch", key]))
    # Digests are uniformly distributed, so their leading bits partition an epoch into balanced ranges.
    prefix_bits = max(3, df.count().bit_length() - ordered.ROW_BITS)
    prefix_lengths = [
        *range(ordered.RANGE_BITS, prefix_bits, ordered.RANGE_BITS),
        prefix_bits,
    ]
    ranges = [
        [shiftright(hex_prefix_to_long("_digest", 10), 40 - length)]
        for length in prefix_lengths
    ]
    return (
        ordered.with_row_number(epoch_df, ["epoch"], ["_digest"], "place", ranges)
        .withColumn("place", col("place") - 1)
        .withColumn("batch_id", expr(f"place div {batch_size}"))
        .drop("_digest")
    )


def _cumulative_sizes(sizes: dict[str, int]) -> dict[str, int]:
    return dict(zip(sizes, accumulate(sizes.values())))
