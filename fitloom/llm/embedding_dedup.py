"""Near-duplicate embedding detection using an exact subspace pigeonhole similarity join.

Unit vectors with cosine similarity at least t have a squared distance of at most ``2 - 2t``. If their rotated
coordinates are split into blocks, each with a proportional share of that distance budget, at least one block must
stay within its share. Each block is therefore range-joined in its low-dimensional subspace, using a grid across
tasks and bounding boxes within a task, and the union of the candidates is verified on the original vectors.

A pair is verified and counted only in the first block where it is a candidate. So that all tasks agree on that
block, the joins use coordinates quantized to integers, with the budget widened to cover the rounding error.

A task holds a cell's own rows in memory (the build side) and streams rows from other cells against them (the probe
side, flagged by ``is_visitor``). Per-block grids replicate a vector for every block, which only pays off when they
are fine-grained. When it reduces replication, all blocks instead share one grid with the full budget, and a vector
is shuffled once to a task that joins all blocks.

Members of a large dense cluster of near-duplicates are already known to match each other. They join only as probe
rows, which are never compared with other probe rows, so the cost of a cluster is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from fitloom.llm.components import UnionFind, label_components
from fitloom.llm.crowds import (
    NO_CLUSTER,
    DenseClusters,
    find_dense_clusters,
    count_intra_cluster_links,
)
from fitloom.llm.joins import TILE_COLUMNS, assign_tiles, salted_join
from fitloom.llm.vectors import (
    most_common_dimension,
    is_comparable,
    random_rotation,
    rescaled,
    l2_normalize,
)
from fitloom.operators.arrow import iter_groups, to_arrow, to_matrix
from fitloom.operators.partitioning import reliable_checkpoint, get_shuffle_partitions

# Norm of the quantized vectors, chosen so that their squared distances are exact in float32.
CODE_LENGTH = 1024

# One matrix product compares the build rows of a bounding box with at most NEARBY_ROWS rows near that box.
BOUNDING_BOX_ROWS = 128
NEARBY_ROWS = 2048

# Candidate pairs from multiple boxes are verified in batches of about this size.
PAIR_BATCH_SIZE = 2048

# Minimum number of grid cells, even for a small table, and maximum probe rows per tile, as a multiple of cell size.
MIN_CELLS = 8
MAX_PROBE_CELLS = 16

CELLS_SCHEMA = "array<struct<grid: int, cell: bigint, is_visitor: boolean>>"
PLACEMENT_SCHEMA = f"struct<crowd: int, cells: {CELLS_SCHEMA}>"
TILE_KEY = ["grid", "cell", *TILE_COLUMNS]


def find_embedding_duplicates(
    df: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_dim: int = 8,
    elements_per_cell: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity at least ``min_cosine`` and mark one to keep per connected component.

    Returns one row per input row: its id, ``n_links`` (number of other directly linked rows), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether that is its own id). The result does not depend on
    ``seed``, ``block_dim`` or ``elements_per_cell`` (the grid cell size, as rows times vector dimension).

    Identical vectors are deduplicated before the join, large dense clusters skip the self-join, and oversized cells
    are split into tiles. Tiles emit link counts and spanning edges rather than all matching pairs.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or differs from the
    most common dimension. Repeated rows count as duplicates. A null id is linked normally, but never labels a
    component that has a non-null id. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = df.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    dim, count = most_common_dimension(df, "vector")
    rows_per_cell = max(1, elements_per_cell // dim)
    df = df.withColumn("vector", when(is_comparable("vector", dim), col("vector")))
    df = df.withColumn("digest", unhex(sha2(col("vector").cast("string"), 256)))
    valid_df = df.dropna(subset="vector")
    clusters = find_dense_clusters(valid_df, dim, count, min_cosine)
    join = SubspaceJoin(
        dim,
        min(block_dim, dim),
        min_cosine,
        math.ceil(count / rows_per_cell),
        clusters,
        seed,
    )

    distinct = valid_df.groupBy("digest").agg(
        first("vector"), F.min("id"), F.count("*")
    )
    placement = arrow_udf(lambda vectors: join.place(vectors), PLACEMENT_SCHEMA)(
        "vector"
    )
    nodes = distinct.toDF("digest", "vector", "first_id", "copies").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = reliable_checkpoint(nodes.withColumn("placement", placement))

    members = nodes.select("node", "copies", "vector", inline("placement.cells"))
    tiles = assign_tiles(
        members, ["grid", "cell"], rows_per_cell, MAX_PROBE_CELLS * rows_per_cell
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), join.cells * len(join.grids)
    )
    partition_id = (
        col("grid") * join.cells
        + col("cell")
        + pmod(xxhash64(*TILE_COLUMNS), num_partitions)
    ).cast("int")
    tiles = tiles.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *TILE_KEY, "part", "is_visitor"
    )
    joined = tiles.mapInArrow(
        lambda batches: join.link(batches), "node bigint, other bigint, links bigint"
    )
    edges = reliable_checkpoint(
        joined.union(
            count_intra_cluster_links(nodes.select("node", "copies", "placement.crowd"))
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = label_components(nodes.select("node", "first_id"), edges).join(
        link_counts, "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    results = nodes.join(labelled, "node").select(
        "digest", n_links.alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "id")
    return salted_join(
        reliable_checkpoint(df.drop("vector")), results, "digest", "id"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


class SubspaceJoin:
    """Subspace join state shared by all tasks: the rotation, blocks, distance budget and grids.

    Each entry of ``grids`` is the range of blocks a grid covers. The grid partitions its first block into ``cells``.
    """

    def __init__(
        self,
        dim: int,
        block_dim: int,
        min_cosine: float,
        num_cells: int,
        clusters: DenseClusters,
        seed: int,
    ):
        self.blocks = math.ceil(dim / block_dim)
        self.min_cosine = min_cosine
        self.crowds = clusters
        padded_dim = self.blocks * block_dim
        rng = np.random.default_rng(seed)
        self.rotation = random_rotation(padded_dim, rng)[:dim]
        radius = CODE_LENGTH * math.sqrt(2 - 2 * min_cosine) + math.sqrt(padded_dim)
        self.budget = math.ceil(radius**2 / self.blocks)
        # Rotated coordinates are approximately normal, so normal quantiles give roughly equal-frequency bins.
        quantile = NormalDist(0, CODE_LENGTH / math.sqrt(padded_dim)).inv_cdf
        num_splits = math.ceil(math.log2(max(num_cells, MIN_CELLS)))
        axis_bins = [
            2 ** len(range(axis, num_splits, block_dim))
            for axis in range(min(block_dim, num_splits))
        ]
        self.slab_edges = [
            np.rint([-np.inf, *(quantile(i / n) for i in range(1, n)), np.inf])
            for n in axis_bins
        ]
        self.cells = 2**num_splits

        sample = self.codes(rng.standard_normal((64, dim)))[0]
        block_cost, shared_cost = (
            len(self._cells_in_reach(sample, np.zeros(64, bool), n)[0])
            for n in (1, self.blocks)
        )
        blocks_per_grid = self.blocks if shared_cost <= self.blocks * block_cost else 1
        self.grids = [
            range(start, start + blocks_per_grid)
            for start in range(0, self.blocks, blocks_per_grid)
        ]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated, quantized coordinates with shape [blocks, vectors, block_dim].

        Unlike matmul, einsum sums every row in the same order, so all tasks quantize a vector identically.
        """
        rotated = np.einsum(
            "ij,jk->ik", l2_normalize(vectors), CODE_LENGTH * self.rotation
        )
        return (
            np.rint(rotated)
            .reshape(len(vectors), self.blocks, -1)
            .swapaxes(0, 1)
            .astype(np.float32, order="C")
        )

    def place(self, vectors: pa.Array) -> pa.Array:
        """Assign each vector its dense cluster and its target cells in every grid."""
        vectors = to_matrix([vectors])
        codes = self.codes(vectors)
        cluster_ids = self.crowds.of(l2_normalize(vectors))
        by_grid = [
            self._cells_in_reach(
                codes[blocks[0]], cluster_ids != NO_CLUSTER, len(blocks)
            )
            for blocks in self.grids
        ]
        rows, cells, is_probe = map(np.concatenate, zip(*by_grid))
        grids = np.repeat(
            np.arange(len(by_grid), dtype=np.int32),
            [len(grid_rows) for grid_rows, _, _ in by_grid],
        )
        order = np.argsort(rows, kind="stable")
        entries = to_arrow(
            {"grid": grids[order], "cell": cells[order], "is_visitor": is_probe[order]}
        )
        offsets = np.searchsorted(rows[order], np.arange(len(vectors) + 1)).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [cluster_ids, pa.ListArray.from_arrays(offsets, entries)],
            ["crowd", "cells"],
        )

    def _cells_in_reach(
        self, points: np.ndarray, is_clustered: np.ndarray, num_blocks: int
    ) -> tuple[np.ndarray, ...]:
        """Return row indices, cell ids and probe flags for target cells within the budget of ``num_blocks`` blocks."""
        rows = np.arange(len(points))
        home_cells = cells = sq_dists = np.zeros(len(points), np.int64)
        for values, edges in zip(points.T, self.slab_edges):
            num_bins = len(edges) - 1
            home_cells = (
                home_cells * num_bins + np.searchsorted(edges, values, "right") - 1
            )
            totals = (
                sq_dists[:, None]
                + _distance_to_interval(values[rows, None], edges[:-1], edges[1:]) ** 2
            )
            in_range, bin_idx = np.nonzero(totals <= num_blocks * self.budget)
            rows = rows[in_range]
            cells = cells[in_range] * num_bins + bin_idx
            sq_dists = totals[in_range, bin_idx]
        # For each pair of cells, only one probes the other. Choosing it by parity balances probe rows across cells.
        # A dense cluster member is never on the build side, so it must probe every cell in range.
        home_cells = home_cells[rows]
        is_clustered = is_clustered[rows]
        is_needed = is_clustered | (
            (cells > home_cells) == ((cells + home_cells) % 2 == 1)
        )
        return (
            rows[is_needed],
            cells[is_needed],
            (is_clustered | (cells != home_cells))[is_needed],
        )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each tile, yield every linked node with its link count and tile-local component representative."""
        for (grid, _, low_part, high_part), tile in iter_groups(batches, TILE_KEY):
            groups = iter_groups(tile, ["part", "is_visitor"])
            group_key, group = next(groups)
            if group_key == (low_part, False):
                build = _TileMembers(pa.concat_batches(list(group)), self)
                streamed = (
                    _TileMembers(batch, self) for _, group in groups for batch in group
                )
                probes = chain([build], streamed) if low_part == high_part else streamed
                yield from self._link_tile(build, probes, self.grids[grid])

    def _link_tile(
        self, build: _TileMembers, probes: Iterable[_TileMembers], blocks: range
    ) -> Iterator[pa.RecordBatch]:
        positions = np.arange(len(build.nodes))
        roots = positions
        for probe in probes:
            offset = 0 if probe is build else len(positions)
            union_find = UnionFind(offset + len(probe.nodes))
            union_find.link(positions, roots)
            candidates = (self._candidates(build, probe, block) for block in blocks)
            for left, right, rows, columns in chain.from_iterable(candidates):
                dots = _pair_dots(
                    build.vectors, probe.vectors, left, right, rows, columns
                )
                build_idx, probe_idx = left[rows], right[columns]
                is_match = (
                    dots / np.sqrt(build.squares[build_idx] * probe.squares[probe_idx])
                    >= self.min_cosine
                )
                build_idx = build_idx[is_match]
                probe_idx = probe_idx[is_match]
                np.add.at(build.links, build_idx, probe.copies[probe_idx])
                np.add.at(probe.links, probe_idx, build.copies[build_idx])
                union_find.link(build_idx, offset + probe_idx)
            roots = union_find.roots[: len(positions)]
            if probe is not build:
                yield probe.report(
                    build.nodes.take(union_find.roots[offset:], mode="clip")
                )
        yield build.report(build.nodes[roots])

    def _candidates(
        self, build: _TileMembers, probe: _TileMembers, block: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pairs ``(left[rows], right[columns])`` within budget in this block but not in any earlier block."""
        as_left, as_right = build.as_left, probe.as_right
        for left, right, rows, columns in self._range_join(build, probe, block):
            is_new = left[rows] < right[columns] if probe is build else slice(None)
            for prev_block in range(block):
                rows, columns = rows[is_new], columns[is_new]
                is_new = (
                    _pair_dots(
                        as_left[prev_block],
                        as_right[prev_block],
                        left,
                        right,
                        rows,
                        columns,
                    )
                    > self.budget
                )
            yield left, right, rows[is_new], columns[is_new]

    def _range_join(
        self, build: _TileMembers, probe: _TileMembers, block: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the pairs within a block's budget. Dense boxes are yielded individually and sparse ones are batched."""
        all_indices = np.arange(len(build.nodes)), np.arange(len(probe.nodes))
        coords = build.codes[block].T.copy(), probe.codes[block].T.copy()
        batch, num_pairs = [], 0
        for left, right in self._boxes(
            *coords, *all_indices, np.zeros(len(probe.nodes), np.float32), {}
        ):
            sq_dists = (
                build.as_left[block][left] @ probe.as_right[block].take(right, axis=0).T
            )
            rows, columns = np.divmod(
                np.flatnonzero(sq_dists <= self.budget), len(right)
            )
            if _is_dense(len(rows), left, right):
                yield left, right, rows, columns
                continue
            batch.append((left[rows], right[columns]))
            if (num_pairs := num_pairs + len(rows)) >= PAIR_BATCH_SIZE:
                yield *all_indices, *np.hstack(batch)
                batch, num_pairs = [], 0
        if batch:
            yield *all_indices, *np.hstack(batch)

    def _boxes(
        self,
        left_points: np.ndarray,
        right_points: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        sq_dists: np.ndarray,
        bounds: dict[int, tuple],
        axis: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively bisect the left points into bounding boxes, yielding each with the right points within budget.

        Both point arrays have shape [axes, rows]. ``sq_dists`` holds each right point's squared distance to the
        current box, and ``bounds`` holds the box's interval on each axis split so far.
        """
        if len(left) <= BOUNDING_BOX_ROWS or not len(right):
            yield from (
                (left, right[start : start + NEARBY_ROWS])
                for start in range(0, len(right), NEARBY_ROWS)
            )
            return
        values = right_points[axis, right]
        sq_dists = (
            sq_dists - _distance_to_interval(values, *bounds[axis]) ** 2
            if axis in bounds
            else sq_dists
        )
        for half in np.array_split(left[left_points[axis, left].argsort()], 2):
            interval = tuple(left_points[axis, half[[0, -1]]])
            totals = sq_dists + _distance_to_interval(values, *interval) ** 2
            nearby = np.flatnonzero(totals <= self.budget)
            child_bounds = {**bounds, axis: interval}
            yield from self._boxes(
                left_points,
                right_points,
                half,
                right[nearby],
                totals[nearby],
                child_bounds,
                (axis - 1) % len(left_points),
            )


class _TileMembers:
    """A batch of rows from a tile, with a running link count for each row.

    In each block, the dot product of one row's ``as_left`` and another's ``as_right`` is their squared distance.
    """

    def __init__(self, batch: pa.RecordBatch, join: SubspaceJoin):
        self.nodes = batch["node"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.vectors = rescaled(to_matrix([batch["vector"]]))
        self.squares, self.codes = np.vecdot(self.vectors, self.vectors), join.codes(
            self.vectors
        )
        self.links = np.zeros(len(batch), np.int64)

    @cached_property
    def as_left(self) -> np.ndarray:
        sq_norms = np.vecdot(self.codes, self.codes)[..., None]
        return np.concatenate(
            [-2 * self.codes, sq_norms, np.ones_like(sq_norms)], axis=2
        )

    @cached_property
    def as_right(self) -> np.ndarray:
        sq_norms = np.vecdot(self.codes, self.codes)[..., None]
        return np.concatenate([self.codes, np.ones_like(sq_norms), sq_norms], axis=2)

    def report(self, roots: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"node": self.nodes, "other": roots, "links": self.links}
        ).filter(self.links > 0)


def _distance_to_interval(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each value's distance to ``[low, high]``, or 0 if it lies inside."""
    return np.maximum(np.maximum(low - values, values - high), 0)


def _is_dense(num_pairs: int, left: np.ndarray, right: np.ndarray) -> bool:
    return 32 * num_pairs > len(left) * len(right)


def _pair_dots(
    a: np.ndarray,
    b: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute row-wise dot products of ``a[left[rows]]`` and ``b[right[columns]]``, using one matmul if dense."""
    if _is_dense(len(rows), left, right):
        return (a[left] @ b[right].T)[rows, columns]
    return np.einsum(
        "ij,ij->i", a.take(left[rows], axis=0), b.take(right[columns], axis=0)
    )
