"""Row numbers, cumulative aggregates and rolling windows over series of any length.

A plain window sends a whole series to one task, which causes skew when one series dominates a table.
These operators split each series into nested ranges of its order columns. Windows run within the
innermost ranges, and the aggregate of all preceding ranges is computed from one summary row per range.

Key and order columns must be non-null, and together they must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from fitloom.functions.numeric import all_of
from fitloom.operators.partitioning import get_shuffle_partitions

# Range levels from coarsest to finest. Each level's columns preserve the sort order of the rows.
Ranges = Sequence[Sequence[Column]]

# An innermost range holds at most about 2**ROW_BITS rows, and an outer range about 2**RANGE_BITS subranges.
ROW_BITS = 14
RANGE_BITS = 18


def compute_integer_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Ranges:
    """Compute ranges for integer order columns, with as many levels as the widest series needs.

    Runs one aggregation to measure the spans. An empty result means that no series needs splitting.
    """
    spans = [
        (F.max(name).cast("decimal(20)") - F.min(name)).alias(name) for name in order
    ]
    max_spans = (
        df.groupBy(*keys).agg(*spans).agg(*[F.max(name) for name in order]).first()
    )
    bit_widths = [int(span or 0).bit_length() for span in max_spans]

    def drop_low_bits(num_bits: int) -> list[Column]:
        index = len(order) - 1
        while num_bits >= bit_widths[index]:
            num_bits = num_bits - bit_widths[index]
            index = index - 1
        return [
            *map(col, order[:index]),
            shiftright(col(order[index]).cast("bigint"), num_bits),
        ]

    return [
        drop_low_bits(num_bits)
        for num_bits in reversed(range(ROW_BITS, sum(bit_widths), RANGE_BITS))
    ]


def with_ranges(df: DataFrame, ranges: Ranges) -> tuple[DataFrame, list[list[str]]]:
    """Return the DataFrame with range columns added and, per level, the column names that identify a range."""
    # Ranges may be derived from existing range columns, so avoid overwriting those.
    existing_names = set(df.columns)
    available_names = (
        name for suffix in count() if (name := f"_range{suffix}") not in existing_names
    )
    columns: dict[str, Column] = {}
    levels = []
    for level in ranges:
        columns.update({next(available_names): column for column in level})
        levels.append(list(columns))
    return df.withColumns(columns), levels


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number within each series."""
    return with_running_total(df.withColumn(name, lit(1)), keys, order, name, ranges)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Replace ``column`` with its cumulative sum within each series, including the current row."""
    ranged_df, levels = with_ranges(
        df, compute_integer_ranges(df, keys, order) if ranges is None else ranges
    )

    def add_ignoring_nulls(prefix_sum: Column, local_sum: Column) -> Column:
        return coalesce(prefix_sum + local_sum, prefix_sum, local_sum)

    return _cumulative_aggregate(
        ranged_df, keys, order, levels, [column], F.sum, add_ignoring_nulls
    ).select(*df.columns)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value in the series."""
    sortable_structs = {
        name: when(col(name).isNotNull(), struct(*order, col(name).alias("_value")))
        for name in columns
    }
    ranged_df, levels = with_ranges(
        df.withColumns(sortable_structs), compute_integer_ranges(df, keys, order)
    )
    filled_df = _cumulative_aggregate(
        ranged_df, keys, order, levels, columns, F.max, greatest
    )
    return filled_df.withColumns(
        {name: col(name)["_value"] for name in columns}
    ).select(*df.columns)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    aggregates: Mapping[str, Column],
    position: str = "position",
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add aggregates over the current and ``size - 1`` preceding rows, plus a 1-based row number."""
    if size < 1:
        raise ValueError("a window must hold at least one row")
    ranges = compute_integer_ranges(df, keys, order) if ranges is None else ranges
    numbered_df = with_row_number(df, keys, order, position, ranges)

    def apply_window(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys, *extra_keys)
            .orderBy(*order)
            .rowsBetween(1 - size, 0)
        )
        return input_df.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
        )

    if not ranges:
        return apply_window(numbered_df)
    # Replicate each bucket's trailing rows into the next bucket, so no window frame crosses a partition.
    bucket_size = max(2**ROW_BITS, size)
    source_bucket, last_bucket = (
        expr(f"(`{position}` + {offset}) div {bucket_size}") for offset in (0, size - 1)
    )
    replicated_df = numbered_df.withColumn(
        "_stretch", explode(sequence(source_bucket, last_bucket))
    )
    return (
        apply_window(replicated_df, "_stretch")
        .filter(col("_stretch") == source_bucket)
        .drop("_stretch")
    )


def repeat_rows(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering copies from 1 and distributing large counts across tasks."""
    repeated_df = df.filter(col(count_col) > 0).withColumns(
        {name: lit(1).cast("bigint"), "_last": col(count_col)}
    )
    for stride in (2**20, 2**10):
        repeated_df = repeated_df.withColumn(
            name, explode(sequence(name, "_last", lit(stride)))
        )
        repeated_df = repeated_df.withColumn(
            "_last", least(col(name) + (stride - 1), col("_last"))
        )
        repeated_df = repeated_df.repartition(get_shuffle_partitions(df.sparkSession))
    return repeated_df.withColumn(name, explode(sequence(name, "_last"))).drop("_last")


def _cumulative_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    levels: Sequence[Sequence[str]],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
    frame_end: int = 0,
) -> DataFrame:
    """Replace ``columns`` with their aggregate from the start of the series up to ``frame_end``."""
    partition_cols = [*keys, *(levels[-1] if levels else ())]
    if levels:
        # Filter explicitly: the join would push its null filter to only one side, preventing shuffle reuse.
        df = df.filter(
            all_of(col(name).isNotNull() for name in [*partition_cols, *order])
        )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    windowed_df = df.withColumns({name: agg_fn(name).over(window) for name in columns})
    if not levels:
        return windowed_df
    totals_df = df.groupBy(*partition_cols).agg(
        *[agg_fn(name).alias(name) for name in columns]
    )
    prefix_df = _cumulative_aggregate(
        totals_df,
        keys,
        levels[-1],
        levels[:-1],
        columns,
        agg_fn,
        merge_fn,
        frame_end=-1,
    )
    prefix_names = {name: f"_before_{name}" for name in columns}
    # Only the summaries need a shuffle, since the window has already partitioned the rows by range.
    joined_df = windowed_df.join(
        prefix_df.withColumnsRenamed(prefix_names).hint("shuffle_hash"), partition_cols
    )
    merged_df = joined_df.withColumns(
        {name: merge_fn(col(prefix_names[name]), col(name)) for name in columns}
    )
    return merged_df.drop(*prefix_names.values())
