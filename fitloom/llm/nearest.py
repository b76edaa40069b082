"""Approximate maximum inner product search by collision counting.

This follows query-aware locality-sensitive hashing (Huang et al., VLDB 2015). Each hash function is a single
projection, stored as a sorted array. A vector collides with a query when it falls into a window centred on the
query. Widening the windows increases the search radius without rebuilding the arrays (virtual rehashing). Vectors
that collide in enough arrays become candidates and are scored exactly.

The index is sharded by vector norm and searched in rounds of increasing size, largest norms first. Each query's
k-th best score so far is its minimum score for later shards: it sets the search radius, filters the results, and
prunes shards whose norms are too small to reach it. Each task handles a group of shards (the ``rack`` column), so
a query is shuffled once per group rather than once per shard.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    get,
    hypot,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitloom.llm.texts import lengths_to_offsets
from fitloom.llm.vectors import (
    most_common_dimension,
    is_comparable,
    random_rotation,
    rescaled,
    l2_normalize,
)
from fitloom.operators.arrow import to_matrix
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.sources.tables import create_local_dataframe

# Pages per sorted array. Windows are rounded out to page boundaries.
NUM_PAGES = 128

# Queries per collision-counting batch, small enough for their window bitmaps to stay in the CPU cache.
QUERY_BATCH_SIZE = 32

# Each round multiplies the total number of shards searched by this factor.
ROUND_GROWTH_FACTOR = 16

# Maximum shards per group. Below this cap, the group size is about the square root of the round's shard count.
SHARDS_PER_GROUP = 16

# Rows are assigned to shard groups by log-scale norm band, with BANDS_PER_DOUBLING bands per power of two.
# Within a shard, the smallest norm is at least NORM_RATIO times the largest.
BANDS_PER_DOUBLING = 8
NORM_RATIO = 0.8

# Margin well above the rounding error of a norm, so that pruning never skips a vector whose score would tie.
TOLERANCE_FACTOR = 1 + 1e-9

# Window half-width, in standard deviations of the projection of a difference vector as long as the search radius.
WINDOW_SCALE = 1.5

# Initial radius as a fraction of the query's typical distance from the shard, and its growth factor per rehash.
INITIAL_RADIUS = 0.5
RADIUS_GROWTH = 1.3

# The indices of a query's neighbours in a shard, and their scores.
SearchResult = tuple[np.ndarray, np.ndarray]


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    projections: int = 128,
    miss_rate: float = 0.05,
    shard_rows: int = 8192,
    block_rows: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Find each query's top ``k`` corpus rows by inner product, excluding the row with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the exact inner product in double
    precision. Ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all. A true
    neighbour is missed with a probability of at most about ``miss_rate``.

    Every corpus row is indexed, in shards of about ``shard_rows``. Each task searches one shard group for one block
    of about ``block_rows`` queries. Rows with equal norms are distributed by hash, so clustered vectors don't cause
    task skew.

    Rows are dropped if their id is null, or if their vector is null, empty or zero, has a null or non-finite
    component, or doesn't match the corpus's most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    dimension, _ = most_common_dimension(corpus, vector)

    def prepare_vectors(df: DataFrame) -> DataFrame:
        valid = df.filter(col(id_column).isNotNull() & is_comparable(vector, dimension))
        deduplicated = valid.groupBy(col(id_column).alias("id")).agg(
            F.min(vector).alias("vector")
        )
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        return reliable_checkpoint(
            deduplicated.withColumn("norm", least(norm, lit(sys.float_info.max)))
        )

    queries = prepare_vectors(queries).withColumnRenamed("id", "query_id")
    corpus = prepare_vectors(corpus)
    ordering = NormOrdering(corpus)
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), n_blocks).cast("int")
    )
    hashes = LshProjections(dimension + 1, projections, miss_rate, seed)

    def search(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
        return _search(query_block, shard_group, hashes, k, shard_rows)

    schema = (
        StructType([queries.schema["query_id"], corpus.schema["id"]])
        .add("score", "double")
        .toNullable()
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = create_local_dataframe(corpus.sparkSession, [], schema).withColumn(
        "rank", lit(0)
    )
    for offsets in _plan_search_rounds(ordering.length, shard_rows):
        min_scores = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        probes = ordering.asked(queries.join(min_scores, "query_id", "left"), offsets)
        groups = ordering.racks(corpus, offsets).withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        probes, groups = (
            df.withColumn("task", (col("rack") * n_blocks + col("block")).cast("int"))
            .drop("rack", "block", "norm")
            .repartitionById(len(offsets) * n_blocks, "task")
            .groupBy("task")
            for df in (probes, groups)
        )
        hits = probes.cogroup(groups).applyInArrow(search, schema)
        top_k = reliable_checkpoint(
            hits.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _plan_search_rounds(n_rows: int, shard_rows: int) -> Iterator[range]:
    """Yield the starting row offsets of the shard groups in each search round."""
    start, end = 0, min(shard_rows, n_rows)
    while start < n_rows:
        n_shards = math.ceil((end - start) / shard_rows)
        yield range(
            start, end, shard_rows * min(math.isqrt(n_shards), SHARDS_PER_GROUP)
        )
        start = end
        end = min(end * ROUND_GROWTH_FACTOR, n_rows)


class NormOrdering:
    """Orders rows by descending ``norm`` band. Doubles span a bounded number of bands, so collecting them is safe."""

    def __init__(self, corpus: DataFrame):
        self._band = F.round(BANDS_PER_DOUBLING * log2("norm")).cast("int")
        band_counts = sorted(corpus.groupBy(self._band).count().collect(), reverse=True)
        bands, counts = np.array(band_counts, np.int64).reshape(-1, 2).T
        self._bands = lit(bands.copy())
        self._starts = lit(lengths_to_offsets(counts))
        self.length = int(counts.sum())

    def racks(self, corpus: DataFrame, offsets: range) -> DataFrame:
        """Select the corpus rows for one search round and assign each to a shard group (``rack``)."""
        start = self._rows_from(self._band + 1)
        end = self._rows_from(self._band)
        positioned = corpus.withColumn(
            "place", start + pmod(xxhash64("id"), end - start) - offsets.start
        )
        round_rows = positioned.filter(
            col("place").between(0, offsets.stop - offsets.start - 1)
        )
        return round_rows.withColumn("rack", expr(f"place div {offsets.step}")).drop(
            "place"
        )

    def asked(self, queries: DataFrame, offsets: range) -> DataFrame:
        """Replicate each query to the round's shard groups whose norms could reach its minimum score (``floor``)."""
        is_bounded = (col("floor") > 0) & (col("floor") < math.inf)
        min_band = (
            BANDS_PER_DOUBLING
            * (log2("floor") - log2("norm") - math.log2(TOLERANCE_FACTOR))
            - 0.5
        )
        n_rows = (
            least(when(is_bounded, self._rows_from(min_band)), lit(offsets.stop))
            - offsets.start
        )
        groups = sequence(lit(0), expr(f"(reach - 1) div {offsets.step}"))
        return (
            queries.withColumn("reach", n_rows)
            .filter("reach > 0")
            .withColumn("rack", explode(groups))
            .drop("reach")
        )

    def _rows_from(self, band: Column) -> Column:
        """Return the number of rows in this band and all higher bands."""
        return get(
            self._starts, size(F.filter(self._bands, lambda other: other >= band))
        )


class LshProjections:
    """Random projections for LSH, and the collision threshold at which a vector becomes a candidate.

    Directions are drawn as orthogonal bases, which separate distances better than independent directions. Their
    collision counts aren't binomial, so the threshold is estimated from random difference vectors at unit radius.
    """

    def __init__(self, dimension: int, count: int, miss_rate: float, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = np.vstack(
            [random_rotation(dimension, rng) for _ in range(0, count, dimension)]
        )[:count]
        self.reach = WINDOW_SCALE / math.sqrt(dimension)
        differences = l2_normalize(rng.standard_normal((4096, dimension)))
        collisions = (np.abs(differences @ self.directions.T) <= self.reach).sum(axis=1)
        self.threshold = int(np.quantile(collisions, miss_rate, method="lower"))


class CollisionIndex:
    """LSH index for one shard, with a sorted array per projection.

    An extra coordinate lifts all vectors onto a sphere, where maximum inner product means minimum distance.
    Each page of an array stores a bitmap of the vectors sorted before it, so a window of any width costs two
    binary searches and the difference of two bitmaps.
    """

    def __init__(self, vectors: np.ndarray, hashes: LshProjections):
        self.vectors = vectors
        self.hashes = hashes
        self.verified = 0
        self.longest = np.hypot.reduce(vectors, axis=1, initial=0).max()
        scaled = rescaled(vectors, axis=None)
        sq_norms = np.vecdot(scaled, scaled)
        self.lifted = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        self.centre = self.lifted.mean(axis=0)

        projected = hashes.directions @ self.lifted.T
        order = np.argsort(projected, axis=1)
        page_rows = math.ceil(len(vectors) / NUM_PAGES)
        self.page_starts = np.take_along_axis(
            projected, order[:, page_rows::page_rows], axis=1
        )
        bitmap_words = math.ceil(len(vectors) / 64)
        next_pages = np.arange(len(vectors)) // page_rows + 1
        self.before = np.zeros((len(order), NUM_PAGES + 1, bitmap_words), "<i8")
        for bitmaps, indices in zip(self.before, order):
            np.add.at(
                bitmaps.ravel(),
                next_pages * bitmap_words + indices // 64,
                1 << indices % 64,
            )
            np.bitwise_or.accumulate(bitmaps, out=bitmaps)

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        self_indices: np.ndarray,
        k: int,
    ) -> list[SearchResult]:
        """Return each query's approximate top ``k``, excluding its self-match and scores below its minimum.

        Ties go to the lower index.
        """
        points = np.column_stack([l2_normalize(queries), np.zeros(len(queries))])
        target_radii = self._distances_at(min_scores, queries)
        radii = np.where(
            np.isinf(target_radii),
            INITIAL_RADIUS * _chord_distance(points @ self.centre),
            target_radii,
        )
        is_unseen = np.arange(len(self.vectors)) != self_indices[:, None]
        results = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        pending = np.arange(len(queries))
        while len(pending):
            for i, is_candidate in zip(
                pending, self.candidates(points[pending], radii[pending])
            ):
                new_indices = np.flatnonzero(is_candidate & is_unseen[i])
                is_unseen[i, new_indices] = False
                self.verified += len(new_indices)
                # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
                scores = np.einsum(
                    "ij,j->i", self.vectors.take(new_indices, axis=0), queries[i]
                )
                is_hit = scores >= min_scores[i]
                indices, _ = results[i] = _top_k(
                    *map(np.append, results[i], (new_indices[is_hit], scores[is_hit])),
                    k,
                )
                if len(indices) == k:
                    target_radii[i] = np.linalg.norm(
                        self.lifted[indices[-1]] - points[i]
                    )
            pending = np.flatnonzero((radii < target_radii) & is_unseen.any(axis=1))
            radii = np.minimum(radii * RADIUS_GROWTH, target_radii)
        return results

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a [lifted queries, vectors] mask of the pairs that meet the collision threshold."""
        half_widths = radii * self.hashes.reach
        windows = []
        for starts, prefix_bitmaps, centres in zip(
            self.page_starts, self.before, self.hashes.directions @ points.T
        ):
            first = starts.searchsorted(centres - half_widths)
            last = starts.searchsorted(centres + half_widths, "right")
            windows.append(
                prefix_bitmaps.take(last + 1, axis=0)
                ^ prefix_bitmaps.take(first, axis=0)
            )
        bitmaps = threshold_bitmaps(windows, self.hashes.threshold).view(np.uint8)
        return np.unpackbits(
            bitmaps, axis=1, count=len(self.vectors), bitorder="little"
        ).view(bool)

    def _distances_at(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Convert each query's score to a distance in the lifted space, or infinity if the cosine isn't finite."""
        with np.errstate(all="ignore"):
            cosines = scores / np.hypot.reduce(queries, axis=1) / self.longest
            return np.where(np.isfinite(cosines), _chord_distance(cosines), np.inf)


def threshold_bitmaps(bitmaps: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` of the bitmaps. Requires ``len(bitmaps) >= threshold``.

    Bit-sliced full adders count all positions in parallel. Each binary digit of the counts is compared with the
    threshold as it is produced.
    """
    result = ~np.zeros_like(bitmaps[0])
    while bitmaps:
        digit, carries = bitmaps[0], []
        for first, second in zip_longest(bitmaps[1::2], bitmaps[2::2], fillvalue=0):
            partial_sum = first ^ second
            carries.append(first & second | digit & partial_sum)
            digit = digit ^ partial_sum
        result = result & digit if threshold % 2 else result | digit
        bitmaps, threshold = carries, threshold // 2
    return result


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to distances between unit vectors, clamped above zero so that a search radius can grow."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-12))


def _top_k(indices: np.ndarray, scores: np.ndarray, k: int) -> SearchResult:
    """Return the top ``k`` by score, breaking ties by index. Only scores at or above the k-th highest are sorted."""
    shortlist = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    best = shortlist[np.lexsort((indices[shortlist], -scores[shortlist]))[:k]]
    return indices[best], scores[best]


def search_shard_group(
    vectors: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    self_indices: np.ndarray,
    hashes: LshProjections,
    k: int,
    shard_rows: int,
) -> tuple[list[SearchResult], int]:
    """Run ``CollisionIndex.search`` on each shard. Return the merged results and the number of candidates scored."""
    results = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    min_scores = min_scores.copy()
    n_verified = 0
    query_norms = np.hypot.reduce(queries, axis=1, initial=0)
    for shard in _shard_by_norm(
        np.hypot.reduce(vectors, axis=1, initial=0), shard_rows
    ):
        index = CollisionIndex(vectors[shard], hashes)
        excluded = np.where(
            np.isin(self_indices, shard), shard.searchsorted(self_indices), -1
        )
        with np.errstate(over="ignore"):
            active_queries = np.flatnonzero(
                query_norms * index.longest * TOLERANCE_FACTOR >= min_scores
            )
        for start in range(0, len(active_queries), QUERY_BATCH_SIZE):
            batch = active_queries[start : start + QUERY_BATCH_SIZE]
            for i, (indices, scores) in zip(
                batch,
                index.search(queries[batch], min_scores[batch], excluded[batch], k),
            ):
                if len(indices):
                    _, scores = results[i] = _top_k(
                        *map(np.append, results[i], (shard[indices], scores)), k
                    )
                    min_scores[i] = scores[-1] if len(scores) == k else min_scores[i]
        n_verified += index.verified
    return results, n_verified


def _shard_by_norm(norms: np.ndarray, shard_rows: int) -> Iterator[np.ndarray]:
    """Yield the sorted vector indices of each shard, starting with the shard with the largest norms."""
    order = np.argsort(-norms, kind="stable")
    bounds = [0]
    while bounds[-1] < len(order):
        bounds.append(np.count_nonzero(norms >= NORM_RATIO * norms[order[bounds[-1]]]))
    for start, end in pairwise(bounds):
        yield from map(
            np.sort,
            np.array_split(order[start:end], max(1, round((end - start) / shard_rows))),
        )


def _search(
    queries: pa.Table,
    shard_group: pa.Table,
    hashes: LshProjections,
    k: int,
    shard_rows: int,
) -> pa.Table:
    if not (len(queries) and len(shard_group)):
        return pa.table(
            {
                "query_id": queries["query_id"][:0],
                "id": shard_group["id"][:0],
                "score": np.empty(0),
            }
        )
    shard_group = shard_group.sort_by("id")
    vectors, query_vectors = (
        to_matrix([table["vector"].combine_chunks()])
        for table in (shard_group, queries)
    )
    min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
    self_indices = (
        pc.index_in(queries["query_id"], shard_group["id"]).fill_null(-1).to_numpy()
    )
    indices, scores = zip(
        *search_shard_group(
            vectors, query_vectors, min_scores, self_indices, hashes, k, shard_rows
        )[0]
    )
    query_ids = queries["query_id"].take(
        np.repeat(np.arange(len(queries)), list(map(len, indices)))
    )
    ids = shard_group["id"].take(np.concatenate(indices))
    return pa.table({"query_id": query_ids, "id": ids, "score": np.concatenate(scores)})
