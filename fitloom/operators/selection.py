"""Exact order statistics without sorting the table.

Each pass builds a histogram of the interval known to contain a target rank and narrows it to the
bucket containing that rank. Only histograms are shuffled, and a bucket of equal values ends the search
immediately, so duplicates speed it up. A trillion distinct values need about four passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr

from fitloom.sources.tables import create_local_dataframe

NUM_BUCKETS = 2**13


class RankBracket(NamedTuple):
    """Bounds ``low..high`` on a column's value at zero-based ``rank``. ``below`` counts values less than ``low``."""

    column: str
    rank: int
    low: float
    high: float
    below: int = 0


def select_ranks(
    df: DataFrame, brackets: Iterable[RankBracket]
) -> dict[tuple[str, int], RankBracket]:
    """Narrow each bracket to a single value. Columns must contain finite doubles; nulls are ignored."""
    results = {(bracket.column, bracket.rank): bracket for bracket in brackets}
    while unresolved := [
        bracket for bracket in results.values() if bracket.low < bracket.high
    ]:
        results.update(
            {
                (bracket.column, bracket.rank): bracket
                for bracket in _narrow_brackets(df, unresolved)
            }
        )
    return results


def _narrow_brackets(df: DataFrame, brackets: list[RankBracket]) -> list[RankBracket]:
    # Ranks in the same interval share a histogram, so only one row per interval is broadcast.
    ranks_by_interval: dict[RankBracket, list[int]] = {}
    for bracket in brackets:
        ranks_by_interval.setdefault(bracket._replace(rank=0), []).append(bracket.rank)
    intervals = create_local_dataframe(
        df.sparkSession,
        [
            (
                interval_id,
                column,
                low,
                high,
                0.5 if math.isinf(high - low) else 1.0,
                below,
                ranks,
            )
            for interval_id, ((column, _, low, high, below), ranks) in enumerate(
                ranks_by_interval.items()
            )
        ],
        "interval int, name string, low double, high double, shrink double, below bigint, ranks array<bigint>",
    )
    bucket = expr(
        f"floor((value * shrink - low * shrink) / (high * shrink - low * shrink) * {NUM_BUCKETS})"
    )
    histogram = (
        df.unpivot(
            [], sorted({bracket.column for bracket in brackets}), "name", "value"
        )
        .join(broadcast(intervals), "name")
        .filter(col("value").between(col("low"), col("high")))
        .groupBy("interval", bucket.alias("bucket"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("interval").orderBy("bucket")
    ) - col("n")
    target_buckets = (
        histogram.join(broadcast(intervals), "interval")
        .withColumn("below", col("below") + preceding_count)
        .withColumn("rank", explode("ranks"))
        .filter((col("rank") - col("below")).between(0, col("n") - 1))
    )
    narrowed = [
        RankBracket(*row)
        for row in target_buckets.select(
            "name", "rank", "least", "most", "below"
        ).collect()
    ]
    if len(narrowed) != len(brackets):
        raise ValueError(
            "a rank lies outside its column, or the values changed between passes"
        )
    return narrowed
