"""Test the task count and memory footprint of a single pass over a table's blocks."""

import pickle

from fitloom.operators.blocks import CachedBlocks, summarize


def test_pass_uses_at_most_one_task_per_core(spark):
    with CachedBlocks(spark.range(0, 1000, 1, 40), ["id"]) as blocks:
        assert blocks.partitions == spark.sparkContext.defaultParallelism
        assert blocks.sized_for(10**6) is blocks and blocks.sized_for(1).partitions == 2
        assert blocks.summarize(lambda block: block.sum()) == 499_500


def test_low_cardinality_columns_are_cached_in_about_one_byte_per_value(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        *[f"id % {cardinality} / 7 AS x{cardinality}" for cardinality in range(2, 12)]
    )
    with CachedBlocks(df, df.columns) as blocks:
        assert (
            blocks._blocks.map(
                lambda cached_block: len(pickle.dumps(cached_block))
            ).sum()
            < 2 * 40_000
        )


def test_summarize_limits_block_size_for_wide_rows(spark):
    df = spark.range(0, 200, 1, 1).selectExpr("array_repeat(int(id), 10000) AS vector")
    sizes = summarize(df, ["vector"], lambda block: [block.size])
    assert sum(sizes) == 2_000_000 and max(sizes) <= 2**19
