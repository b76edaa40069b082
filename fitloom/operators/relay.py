"""Exact mini-batch gradient descent for any loss and optimiser, where each step reads only its own batch.

The expensive work runs in parallel: rows are hashed into each epoch's order and cached as sorted blocks of
bounded size. The block sizes then determine the batch boundaries. Each step depends on the previous one, so the
parameters pass sequentially from block to block, and each block's task runs the steps whose batches end in it.
Blocks contained within one large batch are aggregated in parallel. Rows never leave the executors.

A large epoch spans many blocks and small epochs share one, so the number of jobs scales with the rows read rather
than the number of epochs or steps. Rows are shuffled as packed arrays, and shuffle files are deleted as soon as
their steps complete, so disk usage doesn't grow with the number of epochs.

For squared error, ``minibatch`` parallelises the steps themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame

from fitloom.operators.blocks import FAN_IN, add_each
from fitloom.operators.descent import Objective, make_block_evaluator
from fitloom.operators.digests import epoch_digests
from fitloom.operators.epochs import (
    Chunk,
    KeyedRows,
    held,
    concat_chunks,
    keyed_rows,
    taken,
)
from fitloom.operators.optimisers import Optimiser, OptimiserState
from fitloom.operators.packing import ColumnDictionaries, dictionary_decode
from fitloom.sources.scratch import create_scratch_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe

# Approximate size of a packed block in float64 equivalents, and the number of values decoded at a time.
BLOCK_NUMBERS = 2**22
MAX_DECODED_VALUES = 2**18

# Minimum row size in float64 equivalents: the digest needs this much during the sort, regardless of encoding.
MIN_VALUES_PER_ROW = 2

# Each shuffle produces one epoch's worth of blocks, clamped to these bounds.
MIN_SHUFFLE_BLOCKS = 16
MAX_SHUFFLE_BLOCKS = 2**16

# Flush the loss buffer to storage when it reaches this size.
HELD_LOSSES = 100_000


@dataclass(frozen=True)
class MiniBatchDescentResult:
    """Training result. ``losses`` has each zero-based ``step`` and its batch's mean ``loss`` before the update."""

    parameters: np.ndarray
    losses: DataFrame
    rows: int
    steps: int


def run_minibatch_descent(
    rows: DataFrame,
    key: str,
    features: Sequence[Column | str],
    target: Column | str,
    objective: Objective,
    start: np.ndarray,
    optimiser: Optimiser,
    *,
    epochs: int,
    batch_size: int,
    seed: int,
) -> MiniBatchDescentResult:
    """Run one step on the mean gradient of each ``splitting.assign_batches`` batch, including partial batches."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("training needs at least one epoch and one row per batch")
    spark = rows.sparkSession
    loss_table, loss_buffer = StoredTable(create_scratch_folder(spark)), []

    def flush_losses() -> None:
        numbered_losses = enumerate(
            loss_buffer, state.position.steps - len(loss_buffer)
        )
        loss_table.add(
            create_local_dataframe(
                spark, numbered_losses, "step bigint, loss double"
            ).coalesce(1)
        )
        loss_buffer.clear()

    with keyed_rows(rows, key, [*features, target]) as keyed:
        row_size = sum(
            1 if dictionary is None else 1 / 8 for dictionary in keyed.levels
        )
        layout = _BlockLayout.of(
            epochs, math.ceil(keyed.count * max(row_size, MIN_VALUES_PER_ROW))
        )
        state = _DescentState(
            objective,
            optimiser,
            keyed.count,
            batch_size,
            OptimiserState(np.asarray(start, dtype=np.float64)),
        )
        for block_ids in layout.shuffles():
            with held(_sorted_blocks(keyed, layout, block_ids, seed)) as blocks:
                for state, batch_losses in _train_blocks_sequentially(
                    blocks, keyed.levels, state
                ):
                    state.position.require_finite()
                    loss_buffer += batch_losses
                    if len(loss_buffer) >= HELD_LOSSES:
                        flush_losses()
    flush_losses()
    return MiniBatchDescentResult(
        state.position.parameters, loss_table.read(), keyed.count, state.position.steps
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Maps epochs to consecutive block IDs. Every ``span`` epochs fill ``pieces`` blocks; one of the two is 1."""

    epochs: int
    span: int
    pieces: int

    @classmethod
    def of(cls, epochs: int, epoch_size: int) -> _BlockLayout:
        return cls(
            epochs,
            max(BLOCK_NUMBERS // epoch_size, 1),
            math.ceil(epoch_size / BLOCK_NUMBERS),
        )

    def shuffles(self) -> Iterator[range]:
        """Yield the range of block IDs produced by each shuffle."""
        block_ids = range(math.ceil(self.epochs / self.span) * self.pieces)
        blocks_per_shuffle = min(
            max(self.pieces, MIN_SHUFFLE_BLOCKS), MAX_SHUFFLE_BLOCKS
        )
        return (
            block_ids[offset : offset + blocks_per_shuffle]
            for offset in block_ids[::blocks_per_shuffle]
        )

    def epochs_in(self, numbers: range) -> range:
        end = min((numbers[-1] // self.pieces + 1) * self.span, self.epochs)
        return range(numbers[0] // self.pieces * self.span, end)

    def cut(self, epoch: int, digests: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Range-partition an epoch into (block ID, row indices). Digests are uniform, so blocks are balanced."""
        buckets = ((digests[0] >> 32) * self.pieces >> 32).astype(
            np.min_scalar_type(self.pieces)
        )
        order = buckets.argsort(kind="stable")
        ends = np.bincount(buckets).cumsum()
        return enumerate(
            (order[start:end] for start, end in pairwise([0, *ends])),
            epoch // self.span * self.pieces,
        )


def _sorted_blocks(
    rows: KeyedRows, layout: _BlockLayout, numbers: range, seed: int
) -> RDD[Chunk]:
    """Return one sorted partition of packed rows per block. Lost blocks are recomputed deterministically."""
    dictionaries = rows.levels
    rows_per_chunk = math.ceil(MAX_DECODED_VALUES / len(rows.levels))

    def assign_partitions(chunk: Chunk) -> Iterator[tuple[int, tuple[int, Chunk]]]:
        for epoch in layout.epochs_in(numbers):
            for block_id, row_indices in layout.cut(
                epoch, epoch_digests(seed, epoch, chunk[0])
            ):
                if block_id in numbers and len(row_indices):
                    yield block_id - numbers[0], (epoch, taken(chunk, row_indices))

    def sort_partition(
        records: Iterable[tuple[int, tuple[int, Chunk]]],
    ) -> Iterator[Chunk]:
        chunks_by_epoch: dict[int, list[Chunk]] = {}
        for _, (epoch, chunk) in records:
            chunks_by_epoch.setdefault(epoch, []).append(chunk)
        for epoch in sorted(chunks_by_epoch):
            keys, *packed = concat_chunks(chunks_by_epoch.pop(epoch))
            order = _argsort_by_digest(
                epoch_digests(seed, epoch, keys), packed, dictionaries
            )
            yield from (
                taken(packed, order[offset : offset + rows_per_chunk])
                for offset in range(0, len(order), rows_per_chunk)
            )

    return (
        rows.chunks.flatMap(assign_partitions)
        .partitionBy(len(numbers), int)
        .mapPartitions(sort_partition)
    )


def _argsort_by_digest(
    digests: np.ndarray, packed: Chunk, dictionaries: ColumnDictionaries
) -> np.ndarray:
    """Return indices that sort rows by digest, then value. In practice, only duplicate keys tie on the high bits."""
    high, low = digests
    order = high.argsort()
    if len(duplicates := np.flatnonzero(np.diff(high[order]) == 0)):
        tied = order[tie_positions := np.union1d(duplicates, duplicates + 1)]
        order[tie_positions] = tied[
            np.lexsort(
                [
                    *dictionary_decode(*taken(packed, tied), dictionaries).T[::-1],
                    low[tied],
                    high[tied],
                ]
            )
        ]
    return order


@dataclass(frozen=True)
class _DescentState:
    """State passed between blocks. ``place`` is the epoch's row offset; ``sums`` are the current batch's totals."""

    objective: Objective
    optimiser: Optimiser
    rows: int
    batch_size: int
    position: OptimiserState
    place: int = 0
    sums: Sequence = (0, 0.0, 0.0)

    @property
    def missing(self) -> int:
        """The number of rows needed to complete the current batch."""
        return min(
            self.batch_size - self.place % self.batch_size, self.rows - self.place
        )

    def sums_of(self, matrices: Iterable[np.ndarray]) -> Sequence:
        return reduce(
            add_each,
            map(
                make_block_evaluator(self.objective, self.position.parameters), matrices
            ),
        )

    def including(self, sums: Sequence) -> _DescentState:
        return replace(
            self,
            place=(self.place + sums[0]) % self.rows,
            sums=add_each(self.sums, sums),
        )

    def through(self, block: Iterable[np.ndarray]) -> tuple[_DescentState, list[float]]:
        """Train on a block and return the updated state and the losses of the batches completed in it."""
        state, losses = self, []
        for matrix in block:
            while len(matrix) >= (rows_needed := state.missing):
                state = state.including(state.sums_of([matrix[:rows_needed]]))
                matrix = matrix[rows_needed:]
                n, loss, gradient = state.sums
                losses.append(float(loss / n))
                state = replace(
                    state,
                    position=self.optimiser.step(state.position, gradient / n),
                    sums=(0, 0.0, 0.0),
                )
            if len(matrix):
                state = state.including(state.sums_of([matrix]))
        return state, losses


def _train_blocks_sequentially(
    packed: RDD[Chunk], dictionaries: ColumnDictionaries, state: _DescentState
) -> Iterator[tuple[_DescentState, list[float]]]:
    """Train on the blocks in order, yielding the state and losses. Each job reads only the partitions it needs."""
    sc = packed.context
    blocks = packed.map(lambda chunk: dictionary_decode(*chunk, dictionaries))
    block_sizes = packed.mapPartitions(
        lambda chunks: [sum(len(codes) for codes, _ in chunks)]
    ).collect()

    def accumulate_blocks(state: _DescentState, block_ids: list[int]) -> _DescentState:
        for partition_ids in batched(block_ids, FAN_IN**2):
            sums = sc.runJob(
                blocks, lambda block: [state.sums_of(block)], list(partition_ids)
            )
            state = state.including(reduce(add_each, sums))
        return state

    pending_blocks, pending_rows = [], 0
    for block_id, size in enumerate(block_sizes):
        if pending_rows + size < state.missing:
            pending_blocks += [block_id] if size else []
            pending_rows += size
            continue
        state, pending_blocks, pending_rows = (
            accumulate_blocks(state, pending_blocks),
            [],
            0,
        )
        ((state, losses),) = sc.runJob(
            blocks,
            lambda block, initial_state=state: [initial_state.through(block)],
            [block_id],
        )
        yield state, losses
    yield accumulate_blocks(state, pending_blocks), []
