"""Model-sized aggregates of a DataFrame, computed from dense blocks of its rows.

Rows stay on the executors. Each task reduces its blocks to one partial aggregate, and these are merged
by tree aggregation, so no process receives many more than ``FAN_IN`` of them.

These blocks are the library's only use of RDDs. An iterative fit makes hundreds of identical passes that
leave Catalyst nothing to optimise, and planning each one as a query takes longer than running it.
"""

from __future__ import annotations

import copy
import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame

from fitloom.operators.arrow import split_batch, to_matrix
from fitloom.operators.coded import EncodedRows, code_blocks
from fitloom.operators.packing import compact, expand
from fitloom.sources.folders import get_shared_folder

T = TypeVar("T")

FAN_IN = 32

# Maximum rows and elements per block in a repeated pass, so that a block fits in the CPU cache.
BLOCK_ROWS = 2560
BLOCK_NUMBERS = 100_000

# A task with fewer multiplications than this takes longer to start than to run.
MIN_TASK_WORK = 1_000_000


def summarize(
    df: DataFrame,
    columns: Sequence[Column | str],
    summarize_block: Callable[[np.ndarray], T],
    merge: Callable[[T, T], T] = operator.add,
) -> T | None:
    """Aggregate ``summarize_block(block)`` over all blocks in a single pass. Return None if there are no rows."""
    return tree_merge(
        map_blocks(df, columns, _make_partition_summarizer(summarize_block, merge)),
        merge,
    )


class CachedBlocks:
    """Context manager that caches DataFrame columns as compact matrices for repeated passes.

    A pass runs at most one task per core, regardless of the number of input files. The blocks are also
    checkpointed to the shared folder, so they can be recovered if an executor is lost.
    """

    def __init__(self, df: DataFrame, columns: Sequence[Column | str]):
        df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        self._blocks = map_blocks(df, columns, self._store)
        self.count = 0
        get_shared_folder(df.sparkSession)

    @staticmethod
    def _store(matrices: Iterator[np.ndarray]) -> Iterator:
        return map(compact, matrices)

    @staticmethod
    def _load(stored_block: np.ndarray | tuple) -> Iterator:
        return expand(stored_block, BLOCK_ROWS, BLOCK_NUMBERS)

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        try:
            self.count = self.summarize(len) or 0
            if not self.count:
                raise ValueError("there are no training rows")
        except BaseException:
            self._blocks.unpersist()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def summarize(
        self,
        summarize_block: Callable[[np.ndarray], T],
        merge: Callable[[T, T], T] = operator.add,
    ) -> T:
        """Aggregate ``summarize_block(block)`` over all blocks in one Spark job."""
        blocks = self._blocks.flatMap(self._load)
        return tree_merge(
            blocks.mapPartitions(_make_partition_summarizer(summarize_block, merge)),
            merge,
        )

    def sized_for(self, ops_per_row: int) -> CachedBlocks:
        """Return the blocks, coalesced if ``ops_per_row`` multiplications per row don't justify every partition."""
        if (
            num_tasks := 2 + self.count * ops_per_row // MIN_TASK_WORK
        ) >= self.partitions:
            # Coalescing keeps only host-level locality, so tasks would fetch blocks from other executors on the host.
            return self
        coalesced = copy.copy(self)
        coalesced._blocks = self._blocks.coalesce(num_tasks)
        return coalesced

    @property
    def partitions(self) -> int:
        return self._blocks.getNumPartitions()


class EncodedBlocks(CachedBlocks):
    """Cached ``EncodedRows`` blocks, for passes that only multiply by the features. The last column is the target."""

    _store = staticmethod(code_blocks)

    @staticmethod
    def _load(stored_block: tuple) -> Iterator[EncodedRows]:
        yield EncodedRows(*stored_block)


def tree_merge(
    summaries: RDD[T], merge: Callable[[T, T], T] = operator.add
) -> T | None:
    """Tree-aggregate the summaries, merging about ``FAN_IN`` per process. Return None if the RDD is empty."""

    def merge_nullable(left: T | None, right: T | None) -> T | None:
        return right if left is None else left if right is None else merge(left, right)

    depth = math.ceil(math.log(max(summaries.getNumPartitions(), 2), FAN_IN))
    return summaries.treeAggregate(None, merge_nullable, merge_nullable, depth)


def add_each(left: Sequence[T], right: Sequence[T]) -> list[T]:
    """Add two lists of partial sums element-wise, for passes shared by several models."""
    return [a + b for a, b in zip(left, right)]


def _make_partition_summarizer(
    summarize_block: Callable[[np.ndarray], T], merge: Callable[[T, T], T]
):
    def summarize_partition(blocks):
        summaries = map(summarize_block, blocks)
        for first in summaries:
            yield reduce(merge, summaries, first)

    return summarize_partition


def map_blocks(
    df: DataFrame,
    columns: Sequence[Column | str],
    func: Callable[[Iterator[np.ndarray]], Iterator[T]],
) -> RDD[T]:
    """Apply ``func`` to each partition's blocks. Rows arrive via Arrow; only whole blocks or summaries are pickled."""

    def process_batches(batches):
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in split_batch(batch, _count_elements(batch))
        )
        for item in func(to_matrix(sub_batch.columns) for sub_batch in sub_batches):
            yield pa.record_batch(
                {"item": pa.array([cloudpickle.dumps(item)], pa.binary())}
            )

    selected_df = df.select(*columns).toDF(*[f"c{i}" for i in range(len(columns))])
    return selected_df.mapInArrow(process_batches, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


def _count_elements(batch: pa.RecordBatch) -> int:
    def count_column_elements(column: pa.Array) -> int:
        if pa.types.is_binary(column.type):
            return column.nbytes
        return len(column.values if pa.types.is_list(column.type) else column)

    return sum(map(count_column_elements, batch.columns))
