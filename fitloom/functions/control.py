"""Per-step expressions for decision logs: state discretization, reward shaping and exploration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, least, lit, log, try_divide, when

from fitloom.functions.numeric import as_column, finite_or_null, is_finite

# Exploration schedule: steps before RANDOM_EXPLORATION_STEPS are fully random, and the logarithmic
# decay counts steps from DECAY_ORIGIN_STEP.
RANDOM_EXPLORATION_STEPS = 20_000
DECAY_ORIGIN_STEP = 99_999


def grid_edges(
    low: Sequence[float], high: Sequence[float], counts: int | Sequence[int]
) -> list[list[float]]:
    """Return evenly spaced bin edges for each feature, including both endpoints."""
    counts = [counts] * len(low) if isinstance(counts, int) else counts
    if not len(low) == len(high) == len(counts):
        raise ValueError(
            f"bounds and edge counts differ in length: {len(low)} low, {len(high)} high, {len(counts)} counts"
        )
    if any(count < 2 or start >= stop for start, stop, count in zip(low, high, counts)):
        raise ValueError(
            "every feature needs at least two edges and a low bound below its high bound"
        )
    return [np.linspace(*feature).tolist() for feature in zip(low, high, counts)]


def bin_index(value: Column | str, edges: Sequence[float]) -> Column:
    """Return the number of evenly spaced edges at or below the value, or null if it is not finite.

    Dividing by the bin width can give the wrong bin for values on or near an edge, so the division
    only finds the nearest edge. Comparing against that edge then determines the bin.
    """
    value = as_column(value).cast("double")
    last_idx = len(edges) - 1
    fractional_idx = (value - edges[0]) * (last_idx / (edges[-1] - edges[0]))
    nearest_idx = least(greatest(fractional_idx + 0.5, lit(0.0)), lit(last_idx)).cast(
        "int"
    )
    return when(
        is_finite(value),
        nearest_idx + (value >= get(lit(list(edges)), nearest_idx)).cast("int"),
    )


def shaped_reward(
    position: Column | str, velocity: Column | str, goal: float, max_speed: float
) -> Column:
    """Return a dense reward that increases towards zero with speed and progress to the goal."""
    return finite_or_null(position) - goal + F.abs(finite_or_null(velocity)) - max_speed


def exploration_rate(
    step: Column | str, base_rate: Column | str | float, decay_after: Column | int
) -> Column:
    """Return epsilon for a training step: 1 during warm-up, then ``base_rate``, decaying after ``decay_after``."""
    step = as_column(step)
    base_rate = as_column(base_rate)
    return (
        when(step < RANDOM_EXPLORATION_STEPS, 1.0)
        .when(step <= decay_after, base_rate)
        .otherwise(try_divide(base_rate, log(step - DECAY_ORIGIN_STEP)))
    )
