"""Stateful folds over ordered rows, for online learners where each update depends on the previous one.

Keys are processed in parallel. A key with too many rows for one task is split into segments that run
in successive waves, with its state checkpointed between waves. As a result, no task holds more than one
segment, and losing an executor costs one segment's work. A wave never launches more tasks than it has keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from fitloom.operators.arrow import extend_schema, group_starts
from fitloom.operators.ordered import with_row_number
from fitloom.operators.partitioning import (
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
    staged,
)
from fitloom.sources.scratch import create_scratch_folder
from fitloom.sources.stored import StoredTable

# Roughly two seconds of training and 100 MB per segment.
SEGMENT_ROWS = 1_000_000

# Maps (sorted segment, state rows, whether this is the key's last segment) to rows with the state schema
# plus a boolean ``carry`` column. Rows with ``carry`` set become the next segment's state; the rest are results.
StateUpdateFunction = Callable[[pa.Table, pa.Table, bool], pa.Table]


def fold(
    rows: DataFrame,
    state_df: DataFrame,
    key: str,
    order: Sequence[str],
    update_state: StateUpdateFunction,
) -> DataFrame:
    """Apply ``update_state`` to each key's ordered rows and return the results.

    Rows are deduplicated on ``key`` and the integer ``order`` columns.
    """
    key_counts_df = rows.groupBy(key).count()
    num_keys, max_rows_per_key = key_counts_df.agg(count("*"), F.max("count")).first()

    def process_single_wave(
        small_rows_df: DataFrame, small_state_df: DataFrame
    ) -> DataFrame:
        single_segment_df = small_rows_df.withColumn("_is_last", lit(True))
        return _process_wave(
            single_segment_df, small_state_df, key, order, update_state, num_keys
        ).drop("carry")

    if not num_keys or max_rows_per_key <= SEGMENT_ROWS:
        return process_single_wave(rows, state_df)
    large_keys_df = reliable_checkpoint(
        key_counts_df.where(col("count") > SEGMENT_ROWS).select(key)
    )

    def filter_by_large_keys(join_type: str) -> list[DataFrame]:
        return [
            join_lookup(df, large_keys_df, [key], join_type).select(*df.columns)
            for df in (rows, state_df)
        ]

    large_rows_df, current_state_df = filter_by_large_keys("left_semi")
    large_rows_df = staged(large_rows_df.distinct())
    totals_df = reliable_checkpoint(
        large_rows_df.groupBy(key).agg(count("*").alias("_total"))
    )
    numbered_df = join_lookup(
        with_row_number(large_rows_df, [key], order, "_place"), totals_df, [key]
    )
    results = StoredTable(create_scratch_folder(rows.sparkSession))
    for segments_df, num_active_keys in iter_waves(
        numbered_df, key, expr(f"(_place - 1) div {SEGMENT_ROWS}")
    ):
        segments_df = segments_df.select(
            *rows.columns, expr("_place = _total AS _is_last")
        )
        output_df = reliable_checkpoint(
            _process_wave(
                segments_df, current_state_df, key, order, update_state, num_active_keys
            )
        )
        results.add(output_df.where(~col("carry")).drop("carry"))
        current_state_df = output_df.where("carry").drop("carry")
    return process_single_wave(*filter_by_large_keys("left_anti")).union(results.read())


def iter_waves(
    df: DataFrame, key: str, wave_expr: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Write the rows partitioned by wave, then yield each wave's rows and distinct key count in wave order."""
    spark = df.sparkSession
    scratch_folder = create_scratch_folder(spark)
    waves_df = df.withColumn("wave", wave_expr)
    waves_df.write.partitionBy("wave").parquet(scratch_folder.path)
    keys_per_wave_df = (
        spark.read.schema(waves_df.schema)
        .parquet(scratch_folder.path)
        .groupBy("wave")
        .agg(count_distinct(key))
    )
    for wave_number, num_keys in sorted(keys_per_wave_df.collect()):
        yield spark.read.schema(df.schema).parquet(
            (scratch_folder / f"wave={wave_number}").path
        ), num_keys


def _process_wave(
    rows: DataFrame,
    state_df: DataFrame,
    key: str,
    order: Sequence[str],
    update_state: StateUpdateFunction,
    keys: int,
) -> DataFrame:
    schema = extend_schema(state_df, state_df.columns, "carry boolean")
    arrow_schema = to_arrow_schema(schema)

    def process_group(group, group_state):
        is_last = not group.num_rows or pc.any(group["_is_last"]).as_py()
        segment = group.sort_by([(name, "ascending") for name in order])
        updated = update_state(
            segment.take(group_starts(segment, order)), group_state, is_last
        )
        return updated.select(arrow_schema.names).cast(arrow_schema)

    num_partitions = min(get_shuffle_partitions(rows.sparkSession), max(keys, 1))
    grouped_rows, grouped_state = (
        df.repartition(num_partitions, key).groupBy(key) for df in (rows, state_df)
    )
    return grouped_rows.cogroup(grouped_state).applyInArrow(process_group, schema)
