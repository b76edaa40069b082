"""Column profiling: count, mean, standard deviation, min, max and quartiles of each column's finite values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    get,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.selection import RankBracket, select_ranks
from fitloom.sources.tables import create_local_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

PROFILE_SCHEMA = (
    "column_name string, n bigint, mean double, std double, min_value double, "
    "q25 double, q50 double, q75 double, max_value double"
)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per column, with exact, linearly interpolated quartiles."""
    finite_df = _select_finite_values(df, columns)
    summaries = finite_df.agg(*map(_summary_struct, columns)).first()
    brackets = select_ranks(
        finite_df,
        [
            RankBracket(
                summary.column_name,
                round_fn((summary.n - 1) * prob),
                summary.min_value,
                summary.max_value,
            )
            for summary in summaries
            for prob in QUARTILES.values()
            for round_fn in (math.floor, math.ceil)
            if summary.n
        ],
    )

    def interpolate_quantile(name: str, n: int, prob: float) -> float | None:
        if not n:
            return None
        rank = (n - 1) * prob
        lower = brackets[name, math.floor(rank)].low
        upper = brackets[name, math.ceil(rank)].low
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    profile_rows = [
        (
            name,
            n,
            mean,
            std,
            min_value,
            *[interpolate_quantile(name, n, prob) for prob in QUARTILES.values()],
            max_value,
        )
        for name, n, mean, std, min_value, max_value in summaries
    ]
    return create_local_dataframe(df.sparkSession, profile_rows, PROFILE_SCHEMA)


def describe_approx(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Approximate ``describe`` in a single pass. A quartile's rank may be off by ``relative_error`` times the count."""
    # Merging sketches across tasks loses some precision, so use a higher accuracy than requested.
    accuracy = math.ceil(4 / relative_error)
    summaries = [
        _summary_struct(name).withField(
            "quartiles", percentile_approx(name, list(QUARTILES.values()), accuracy)
        )
        for name in columns
    ]
    profile_df = (
        _select_finite_values(df, columns)
        .agg(array(*summaries).alias("all"))
        .select(inline("all"))
    )
    quartiles = [
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return profile_df.select(
        "column_name", "n", "mean", "std", "min_value", *quartiles, "max_value"
    )


def count_classes(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with ``n_classes``, the exact number of distinct non-null labels."""
    return df.agg(count_distinct(label_col).cast("int").alias("n_classes"))


def _select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[finite_or_null(name).alias(name) for name in columns])


def _summary_struct(name: str) -> Column:
    return struct(
        lit(name).alias("column_name"),
        count(name).alias("n"),
        avg(name).alias("mean"),
        stddev_samp(name).alias("std"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    )
