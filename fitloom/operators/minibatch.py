"""Exact mini-batch gradient descent for ridge regression, without a Spark job per step.

With squared error loss, a step depends on its batch only through the batch's Gram matrix, and is a linear
transformation of the state vector ``(weight, bias, -1)``. All Gram matrices are therefore computed in parallel, the
update matrices of each span of consecutive steps are multiplied together in parallel, and only one matrix per span
is applied sequentially. The result is the same as running the steps one by one. With multiple targets, each has its
own state vector and all share the update matrices.

Epochs are never globally sorted. A fine-grained histogram of an epoch's hash digests identifies the bins that contain
batch boundaries. In any other bin, the bin determines a row's batch, so the row is added to that batch's Gram matrix
map-side. Only these partial sums and the few rows in boundary bins are shuffled. Hashing is the most expensive part,
so each row's bin is cached between the counting and aggregation passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitloom.operators.digests import epoch_digests
from fitloom.operators.epochs import (
    Chunk,
    KeyedRows,
    coalesce_chunks,
    held,
    concat_chunks,
    keyed_rows,
    taken,
)
from fitloom.operators.linear import LinearModel, MultiLinearModel
from fitloom.operators.optimisers import StepDecayDescent
from fitloom.operators.packing import ColumnDictionaries, dictionary_decode
from fitloom.sources.scratch import create_scratch_folder
from fitloom.sources.stored import StoredTable

# Epochs share a shuffle until it covers this many rows, or a task buffers about this many counts and sums for it.
ROWS_PER_SHUFFLE = 250_000_000
MAX_BUFFERED_VALUES = 2**23

# A batch covers at least 2**BIN_BITS bins, and a bin holds at most about 2**BIN_ROW_BITS rows.
BIN_BITS = 7
BIN_ROW_BITS = 15

# Each matrix multiplication reads a batch's rows from one buffer of coalesced chunks. Buffers grow with the number
# of batches until they hold this many rows per batch, or reach this many bytes.
ROWS_PER_MATMUL = 192
BUFFER_BYTES = 2**27

# Approximate number of values processed at a time when decoding rows and building update matrices.
VALUES_PER_CHUNK = 2**16

# Per span: the offset of its first row in the epoch, its row count and, for each later batch that starts in it,
# that batch's first bin and the offset of that bin's first row.
BatchBoundaries = tuple[int, int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MiniBatchFit:
    """Training result. ``losses`` holds each zero-based ``step`` and its batch's MSE before the update."""

    model: LinearModel | MultiLinearModel
    losses: DataFrame
    rows: int
    steps: int


def fit_minibatch(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    targets: str | Sequence[str],
    start: LinearModel | MultiLinearModel,
    schedule: StepDecayDescent,
    *,
    epochs: int,
    batch_size: int,
    l2: float,
    seed: int,
) -> MiniBatchFit:
    """Run gradient descent on ``mean(error**2) + l2 * sum(weight**2)``, batched as in ``splitting.assign_batches``."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("training needs at least one epoch and one row per batch")
    start.require(features=len(features))
    targets = [targets] if isinstance(targets, str) else targets
    state = np.vstack(
        [start.flatten().reshape(len(features) + 1, -1), -np.eye(len(targets))]
    )
    spark = df.sparkSession
    rule = _UpdateRule(schedule, l2, len(features), len(state))
    losses = StoredTable(create_scratch_folder(spark))
    offset = 0
    partial_gram = 0.0
    with keyed_rows(df, key, [*features, lit(1.0), *targets]) as keyed:
        layout = _SpanLayout.of(keyed.count, batch_size, seed, len(state))
        for spans, binned_rdd in _iter_binned_chunks(keyed, layout, epochs):
            boundaries = _find_batch_boundaries(binned_rdd, layout, spans, offset)
            offset = (
                offset + sum(count for _, count, _, _ in boundaries.values())
            ) % keyed.count
            with held(
                _compute_gram_matrices(
                    binned_rdd, keyed.levels, layout, boundaries, partial_gram
                )
            ) as grams:
                start_states = {}
                for span, matrix, partial_gram in sorted(
                    grams.map(rule.compose).collect()
                ):
                    start_states[span], state = state, matrix @ state
                if not np.isfinite(state).all():
                    raise ArithmeticError(
                        "the descent diverged; lower the rate or scale the features"
                    )
                losses.add(
                    spark.createDataFrame(
                        grams.flatMap(rule.replay(start_states)),
                        "step bigint, loss double",
                    )
                )
    model = start.with_parameters(state[: -len(targets)].ravel())
    return MiniBatchFit(model, losses.read(), keyed.count, epochs * layout.per_epoch)


@dataclass(frozen=True)
class _SpanLayout:
    """Splits each epoch into ``pieces`` spans of ``bins`` equal-width digest ranges. Spans are numbered across epochs.

    ``together`` is the number of spans per shuffle. Spans only share a shuffle when each is a whole epoch.
    """

    rows: int
    batch_size: int
    seed: int
    per_epoch: int
    pieces: int
    bins: int
    together: int

    @classmethod
    def of(cls, num_rows: int, batch_size: int, seed: int, width: int) -> _SpanLayout:
        num_batches = math.ceil(num_rows / batch_size)
        num_bins = max(num_batches << BIN_BITS, num_rows >> BIN_ROW_BITS)
        load = max(
            num_rows / ROWS_PER_SHUFFLE,
            (num_bins + num_batches * math.comb(width + 1, 2)) / MAX_BUFFERED_VALUES,
        )
        num_spans = math.ceil(load)
        return cls(
            num_rows,
            batch_size,
            seed,
            num_batches,
            num_spans,
            math.ceil(num_bins / num_spans),
            max(1, int(1 / load)),
        )

    def bins_of(self, digests: np.ndarray) -> np.ndarray:
        """Map the output of ``epoch_digests`` to bin indices within the epoch."""
        num_bins = self.pieces * self.bins
        return (digests[0] // (2**64 // num_bins + 1)).astype(
            np.min_scalar_type(num_bins)
        )

    def within(self, span: int, chunk: Chunk) -> tuple[Chunk, np.ndarray]:
        """Filter a chunk from ``_iter_binned_chunks`` to one span, returning the rows and their span-relative bins."""
        epoch, span_in_epoch = divmod(span, self.pieces)
        keys, codes, raw_values, *bins_by_epoch = chunk
        bins = bins_by_epoch[epoch % self.together]
        if self.pieces == 1:
            return (keys, codes, raw_values), bins
        *rows, bins = taken(
            (keys, codes, raw_values, bins),
            np.flatnonzero(bins // self.bins == span_in_epoch),
        )
        return rows, bins - span_in_epoch * self.bins


def _iter_binned_chunks(
    rows: KeyedRows, layout: _SpanLayout, epochs: int
) -> Iterator[tuple[Sequence[int], RDD[Chunk]]]:
    """Yield each shuffle's spans and a cached RDD of chunks with bin indices appended for those spans' epochs."""

    def with_bins(epoch_ids: Sequence[int]):
        return lambda chunk: [
            *chunk,
            *(
                layout.bins_of(epoch_digests(layout.seed, epoch, chunk[0]))
                for epoch in epoch_ids
            ),
        ]

    for epoch_ids in batched(range(epochs), layout.together):
        with held(rows.chunks.map(with_bins(epoch_ids))) as binned_rdd:
            for spans in batched(
                range(
                    epoch_ids[0] * layout.pieces, (epoch_ids[-1] + 1) * layout.pieces
                ),
                layout.together,
            ):
                yield spans, binned_rdd


def _find_batch_boundaries(
    binned_rdd: RDD[Chunk], layout: _SpanLayout, spans: Sequence[int], place: int
) -> dict[int, BatchBoundaries]:
    """Find the batch boundaries in each span. ``place`` is the offset of each span's first row within its epoch."""

    def count_rows_per_bin(chunks: Iterable[Chunk]) -> Iterator[tuple[int, np.ndarray]]:
        counts = np.zeros((len(spans), layout.bins), np.int64)
        for chunk in chunks:
            for span, hist in zip(spans, counts):
                np.add.at(hist, layout.within(span, chunk)[1], 1)
        return (
            (span, hist.astype(np.min_scalar_type(-1 - hist.max())))
            for span, hist in zip(spans, counts)
        )

    def locate_boundaries(counts: np.ndarray) -> BatchBoundaries:
        bin_ends = place + counts.cumsum(dtype=np.int64)
        batch_size = layout.batch_size
        bins = np.searchsorted(
            bin_ends,
            np.arange((place // batch_size + 1) * batch_size, bin_ends[-1], batch_size),
            "right",
        )
        return place, int(bin_ends[-1]) - place, bins, bin_ends[bins] - counts[bins]

    num_partitions = min(len(spans), binned_rdd.context.defaultParallelism)
    counts_rdd = binned_rdd.mapPartitions(count_rows_per_bin).reduceByKey(
        lambda a, b: np.add(a, b, dtype=np.int64), num_partitions, int
    )
    with held(counts_rdd.mapValues(locate_boundaries)) as boundaries_rdd:
        return boundaries_rdd.collectAsMap()


def _compute_gram_matrices(
    binned_rdd: RDD[Chunk],
    levels: ColumnDictionaries,
    layout: _SpanLayout,
    boundaries: dict[int, BatchBoundaries],
    partial_gram: np.ndarray | float,
) -> RDD[tuple]:
    """Return an RDD of (span, first step, Gram matrices of completed batches, Gram matrix of the incomplete batch).

    Matrices are stored as upper triangles. ``partial_gram`` carries over the previous span's incomplete batch.
    """
    triu_size = math.comb(len(levels) + 1, 2)

    def aggregate_partition(
        chunks: Iterable[Chunk],
    ) -> Iterable[tuple[int, tuple[np.ndarray, list[Chunk]]]]:
        partials = {
            span: (np.zeros((len(bins) + 1, triu_size)), [])
            for span, (_, _, bins, _) in boundaries.items()
        }
        for buffer in coalesce_chunks(
            chunks, BUFFER_BYTES, ROWS_PER_MATMUL * layout.per_epoch
        ):
            for span, (sums, boundary_chunks) in partials.items():
                rows, bins = layout.within(span, buffer)
                batch_ids = _map_bins_to_batches(boundaries[span][2], layout.bins).take(
                    bins
                )
                order = batch_ids.argsort(kind="stable")
                sizes = np.bincount(batch_ids, minlength=len(sums))[: len(sums)]
                _add_grams(sums, sizes, order, rows[1:], levels)
                boundary_chunks.append(taken(rows, order[sizes.sum() :]))
        return partials.items()

    def finalise_span(item: tuple[int, tuple[np.ndarray, list[Chunk]]]) -> tuple:
        span, (sums, boundary_chunks) = item
        (offset, count, boundary_bins, bin_offsets), epoch = (
            boundaries[span],
            span // layout.pieces,
        )
        (keys, *packed), sums, first_batch = (
            concat_chunks(boundary_chunks),
            sums.copy(),
            offset // layout.batch_size,
        )
        digests = epoch_digests(layout.seed, epoch, keys)
        order = np.lexsort(digests[::-1])
        bins = layout.bins_of(digests)[order] % layout.bins
        row_offsets = (
            bin_offsets[np.searchsorted(boundary_bins, bins)]
            + np.arange(len(bins))
            - np.searchsorted(bins, bins)
        )
        _add_grams(
            sums,
            np.bincount(row_offsets // layout.batch_size - first_batch),
            order,
            packed,
            levels,
        )
        sums[0] += partial_gram
        num_complete = (
            layout.per_epoch
            if offset + count == layout.rows
            else (offset + count) // layout.batch_size
        ) - first_batch
        return (
            span,
            epoch * layout.per_epoch + first_batch,
            sums[:num_complete],
            sums[num_complete:].sum(axis=0),
        )

    num_partitions = min(len(boundaries), binned_rdd.context.defaultParallelism)
    aggregated_rdd = binned_rdd.mapPartitions(aggregate_partition).reduceByKey(
        lambda a, b: (a[0] + b[0], a[1] + b[1]), num_partitions, int
    )
    return aggregated_rdd.map(finalise_span)


def _map_bins_to_batches(boundary_bins: np.ndarray, num_bins: int) -> np.ndarray:
    """Map each bin to its batch index within the span. Boundary bins get a sentinel one past the last index.

    Uses the smallest dtype that fits, because narrow integers sort in linear time.
    """
    num_batches = len(boundary_bins) + 1
    batch_ids = np.arange(num_batches, dtype=np.min_scalar_type(num_batches)).repeat(
        np.diff(boundary_bins, prepend=0, append=num_bins)
    )
    batch_ids[boundary_bins] = num_batches
    return batch_ids


def _add_grams(
    sums: np.ndarray,
    sizes: np.ndarray,
    places: np.ndarray,
    packed: Chunk,
    levels: ColumnDictionaries,
) -> None:
    """Accumulate dictionary-encoded rows into the per-batch Gram matrices in ``sums``, in place.

    ``places`` holds the row indices ordered by batch, and ``sizes`` the row count of each batch.
    """
    triu_indices = np.flatnonzero(np.tri(len(levels)).T)
    chunk_size = math.ceil(VALUES_PER_CHUNK / len(levels))
    batch_ids = np.flatnonzero(sizes)
    starts = sizes[batch_ids].cumsum() - sizes[batch_ids]
    places = places[: sizes.sum()]
    for offset in range(0, len(places), chunk_size):
        matrix = dictionary_decode(
            *taken(packed, places[offset : offset + chunk_size]), levels
        )
        low, high = starts.searchsorted([offset + 1, offset + chunk_size])
        parts = (
            matrix[a:b]
            for a, b in pairwise(
                [0, *(starts[low:high] - offset).tolist(), len(matrix)]
            )
        )
        sums[batch_ids[low - 1 : high]] += np.array(
            [(part.T @ part).take(triu_indices) for part in parts]
        )


@dataclass(frozen=True)
class _UpdateRule:
    schedule: StepDecayDescent
    l2: float
    features: int
    width: int

    def steps(
        self, first: int, triangles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (step number, mean Gram matrix, update matrix) for each batch in order, starting at step ``first``."""
        (i, j), chunk_size = np.triu_indices(self.width), math.ceil(
            VALUES_PER_CHUNK / self.width**2
        )
        for offset in range(0, len(triangles), chunk_size):
            chunk = triangles[offset : offset + chunk_size]
            sums = np.empty((len(chunk), self.width, self.width))
            sums[:, i, j] = sums[:, j, i] = chunk
            # The intercept column is all ones, so its diagonal entry is the batch's row count.
            grams = sums / sums[:, self.features, self.features, None, None]
            gradients = 2 * (
                grams + np.diag(self.l2 * (np.arange(self.width) < self.features))
            )
            gradients[:, self.features + 1 :] = 0.0
            step_numbers = first + offset + np.arange(len(chunk))
            update_matrices = (
                np.eye(self.width)
                - self.schedule.at(step_numbers)[:, None, None] * gradients
            )
            yield from zip(step_numbers.tolist(), grams, update_matrices)

    def compose(self, record: tuple) -> tuple[int, np.ndarray, np.ndarray]:
        """Reduce a ``_compute_gram_matrices`` record to (span, product of its update matrices, partial Gram matrix)."""
        (span, first_step, triangles, partial_gram), product = record, np.eye(
            self.width
        )
        for _, _, update_matrix in self.steps(first_step, triangles):
            product = update_matrix @ product
        return span, product, partial_gram

    def replay(self, start_states: dict[int, np.ndarray]):
        """Return a function that maps a ``_compute_gram_matrices`` record to (step, loss) pairs.

        ``start_states`` holds the state at the start of each span.
        """

        def compute_step_losses(record: tuple) -> Iterator[tuple[int, float]]:
            span, first_step, triangles, _ = record
            state = start_states[span]
            for step, gram, update_matrix in self.steps(first_step, triangles):
                yield step, float(np.vdot(state, gram @ state)) / state.shape[1]
                state = update_matrix @ state

        return compute_step_losses
