"""Episode metrics computed from step logs: returns, returns-to-go and evaluation summaries.

Steps must already be deduplicated. ``episode_keys`` lists the columns that identify an episode.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lit, stddev_pop

from fitloom.functions.numeric import as_column, finite_or_null
from fitloom.operators.arrow import extend_schema, map_sorted_groups
from fitloom.operators.ordered import Ranges, compute_integer_ranges, with_ranges
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup

# Single-precision epsilon, added to an episode's standard deviation to avoid division by zero when standardising.
MIN_STDDEV = 2.0**-23


def episode_return(discount: Column | str | float = 1.0) -> Column:
    """Return the aggregate ``sum(discount**t * reward)``, ignoring non-finite rewards."""
    return coalesce(
        F.sum(F.pow(as_column(discount), "t") * finite_or_null("reward")), lit(0.0)
    )


def episode_outcomes(df: DataFrame, episode_keys: Sequence[str]) -> DataFrame:
    """Aggregate steps into each episode's undiscounted ``total_reward`` and ``won`` flag (any step is terminal)."""
    return df.groupBy(*episode_keys).agg(
        episode_return().alias("total_reward"), bool_or("terminal").alias("won")
    )


def summarize_outcomes(outcomes_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate ``episode_outcomes`` per group: count, reward mean and population standard deviation, and win rate."""
    return outcomes_df.groupBy(*group_keys).agg(
        count("*").alias("n_episodes"),
        avg("total_reward").alias("mean_reward"),
        stddev_pop("total_reward").alias("std_reward"),
        avg(col("won").cast("double")).alias("win_rate"),
    )


def returns_to_go(
    df: DataFrame,
    episode_keys: Sequence[str],
    order_by: str,
    discount: Column | str | float,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add each step's discounted ``return_to_go`` and its z-score within the episode, ``standardised``.

    The recurrence runs backwards and never divides by a power of the discount, so it is numerically stable
    at any episode length. Episodes too long for one task are split into ranges. If the steps are expensive
    to compute, pass ``ranges`` from ``compute_integer_ranges`` on the raw log.
    """
    ranges = (
        compute_integer_ranges(df, episode_keys, [order_by])
        if ranges is None
        else ranges
    )
    initial_cols = {"return_to_go": col("reward"), "_decay": as_column(discount)}
    ranged_df, levels = with_ranges(df.withColumns(initial_cols), ranges)
    if levels:
        returns = reliable_checkpoint(
            _scan_ranges(ranged_df, episode_keys, [order_by], levels)
        )
        moments = [
            avg("return_to_go").alias("_mean"),
            stddev_pop("return_to_go").alias("_deviation"),
        ]
        returns = join_lookup(
            returns.drop("_mean", "_deviation"),
            returns.groupBy(*episode_keys).agg(*moments),
            episode_keys,
        )
    else:
        returns = _scan_groups(ranged_df, episode_keys, [order_by])
    standardised = (col("return_to_go") - col("_mean")) / (
        col("_deviation") + MIN_STDDEV
    )
    return returns.select(
        *df.columns, "return_to_go", standardised.alias("standardised")
    )


def _scan_groups(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run the reverse scan ``return_to_go += _decay * next return_to_go`` over each bounded-size group.

    ``_decay`` becomes the cumulative discount applied to returns after the group's end. ``_next`` and
    ``_next_decay`` hold the next row's results; ``_mean`` and ``_deviation`` hold the group's statistics.
    """
    passthrough_cols = [
        name for name in df.columns if name not in ("return_to_go", "_decay")
    ]

    def reverse_scan(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        sizes = np.diff(offsets, append=len(table))
        remaining = np.repeat(offsets + sizes, sizes) - np.arange(len(table)) - 1
        value, decay = (
            table[name].to_numpy().astype(np.float64)
            for name in ("return_to_go", "_decay")
        )
        # Hillis-Steele scan: each pass doubles the number of rows accumulated into each value.
        for stride in 2 ** np.arange(int(remaining.max()).bit_length()):
            idx = np.flatnonzero(remaining >= stride)
            value[idx], decay[idx] = (
                value[idx] + decay[idx] * value[idx + stride],
                decay[idx] * decay[idx + stride],
            )

        def compute_group_mean(values: np.ndarray) -> np.ndarray:
            return np.repeat(np.add.reduceat(values, offsets) / sizes, sizes)

        mean = compute_group_mean(value)
        return pa.table(
            {
                **{name: table[name] for name in passthrough_cols},
                "return_to_go": value,
                "_decay": decay,
                "_next": np.where(remaining > 0, np.roll(value, -1), 0.0),
                "_next_decay": np.where(remaining > 0, np.roll(decay, -1), 1.0),
                "_is_first": np.roll(remaining, 1) == 0,
                "_mean": mean,
                "_deviation": np.sqrt(compute_group_mean((value - mean) ** 2)),
            }
        )

    new_fields = (
        "return_to_go double, _decay double, _next double, _next_decay double, _is_first boolean, "
        "_mean double, _deviation double"
    )
    return map_sorted_groups(
        df,
        group_keys,
        order_by,
        reverse_scan,
        extend_schema(df, passthrough_cols, new_fields),
    )


def _scan_ranges(
    df: DataFrame,
    episode_keys: Sequence[str],
    order_by: Sequence[str],
    levels: Sequence[Sequence[str]],
) -> DataFrame:
    """Scan within each range, then recurse with each range as one step to carry in the returns of later ranges."""
    if not levels:
        return _scan_groups(df, episode_keys, order_by)
    keys = [*episode_keys, *levels[-1]]
    partial_df = reliable_checkpoint(_scan_groups(df, keys, order_by))
    totals_df = partial_df.filter("_is_first").select(*keys, "return_to_go", "_decay")
    carry_df = _scan_ranges(totals_df, episode_keys, levels[-1], levels[:-1]).select(
        *keys, col("_next").alias("_beyond")
    )
    updated_cols = {
        "return_to_go": col("return_to_go") + col("_decay") * col("_beyond"),
        "_next": col("_next") + col("_next_decay") * col("_beyond"),
    }
    return partial_df.join(carry_df, keys).withColumns(updated_cols).drop("_beyond")
