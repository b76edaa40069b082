"""K-means with k-means++ initialisation.

Several restarts share each pass over the rows and the one with the lowest inertia is selected, which guards against
poor local optima without extra jobs. Random draws are hashed from row keys, so they don't depend on the file layout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame

from fitloom.functions.draws import uniform
from fitloom.model import Model
from fitloom.operators.arrow import map_vectors
from fitloom.operators.blocks import CachedBlocks, add_each


@dataclass(frozen=True, eq=False)
class Centroids(Model):
    centres: np.ndarray

    SHAPES = {"centres": ("clusters", "dimensions")}


@dataclass(frozen=True)
class KMeansFit:
    """A fitted clustering. Points are assigned to the nearest of ``seeds``; ``means`` are the exact cluster means.

    The two are equal once the algorithm has fully converged.
    """

    seeds: np.ndarray
    means: np.ndarray

    def assignment(self, vector_col: Column | str) -> Column:
        """Return a struct of the vector's ``cluster`` and its ``distance`` from that cluster's mean."""

        def assign(points: np.ndarray) -> dict[str, np.ndarray]:
            labels = assign_nearest_centroid(points, self.seeds)
            return {
                "cluster": labels,
                "distance": np.linalg.norm(points - self.means[labels], axis=1),
            }

        return map_vectors(
            vector_col, self.seeds.shape[1], assign, "cluster int, distance double"
        )


def build_point_blocks(
    df: DataFrame, key_col: str, vector_col: Column | str, seed: int
) -> CachedBlocks:
    """Build blocks for clustering. Each row holds a point's coordinates, followed by a seeded uniform random value."""
    return CachedBlocks(df, [vector_col, uniform(seed, "seeding", [key_col])])


def assign_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centroids).argmin(axis=0)


def fit_kmeans(
    blocks: CachedBlocks,
    num_dims: int,
    num_clusters: int,
    num_restarts: int = 8,
    max_iterations: int = 300,
    tolerance: float = 1e-5,
) -> KMeansFit:
    """Cluster the output of ``build_point_blocks`` on its first ``num_dims`` coordinates, leaving no cluster empty.

    Stops when updating the centroids would reduce the best restart's inertia by at most the relative
    ``tolerance``. With fewer distinct points than ``num_clusters``, each point gets its own cluster.
    """
    blocks = blocks.sized_for(num_restarts * num_clusters * num_dims)
    centroids = np.empty((num_restarts, 0, num_dims))
    for step in range(num_clusters):
        if (new_centroids := _sample_distant_points(blocks, centroids, step)) is None:
            break
        centroids = np.concatenate([centroids, new_centroids[:, None]], axis=1)
    for iteration in range(1, max_iterations + 1):
        counts, sums, inertia = blocks.summarize(
            _cluster_sums_aggregator(centroids), add_each
        )
        means = sums / np.maximum(counts, 1)[..., None]
        improvement = (counts * ((means - centroids) ** 2).sum(axis=2)).sum(axis=1)
        best = np.where(counts.all(axis=1), inertia - improvement, np.inf).argmin()
        if counts[best].all() and (
            improvement[best] <= tolerance * inertia[best]
            or iteration == max_iterations
        ):
            return KMeansFit(centroids[best], means[best])
        centroids = np.where(counts[..., None] > 0, means, centroids)
        if len(restarts_to_reseed := np.flatnonzero(~counts.all(axis=1))):
            new_centroids = _sample_distant_points(
                blocks, centroids[restarts_to_reseed], num_clusters + iteration
            )
            centroids[restarts_to_reseed, counts[restarts_to_reseed].argmin(axis=1)] = (
                new_centroids
            )
    raise ArithmeticError(
        f"k-means still had an empty cluster after {max_iterations} iterations"
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances as [centroids, points], centring on the centroids' mean for numerical stability."""
    origin = centroids.mean(axis=0)
    points = points - origin
    centroids = centroids - origin
    return (
        (centroids**2).sum(axis=1)[:, None]
        - 2 * centroids @ points.T
        + (points**2).sum(axis=1)
    )


def _cluster_sums_aggregator(centroids: np.ndarray):
    def summarize_block(block: np.ndarray):
        points = block[:, : centroids.shape[2]]
        totals = []
        for run_centroids in centroids:
            distances = _squared_distances(points, run_centroids)
            one_hot = (
                distances.argmin(axis=0) == np.arange(len(run_centroids))[:, None]
            ).astype(np.float64)
            totals.append(
                (
                    one_hot.sum(axis=1),
                    one_hot @ points,
                    np.maximum(distances.min(axis=0), 0.0).sum(),
                )
            )
        return [np.array(statistic) for statistic in zip(*totals)]

    return summarize_block


def _sample_distant_points(
    blocks: CachedBlocks, centroids: np.ndarray, step: int
) -> np.ndarray | None:
    """Sample one point per restart, weighted by its squared distance from that restart's nearest centroid.

    Uses weighted reservoir sampling: each point's score is its weight divided by an exponential random value,
    and the highest score is selected. Returns None if all points are already centroids.
    """

    def sample_block(block: np.ndarray) -> list[tuple[float, list[float]]]:
        points = block[:, : centroids.shape[2]]
        candidates = []
        hashes = hash_array(block[:, -1]) + np.uint64(step)
        # Duplicates of a centroid may differ from it by rounding error, and must not count as new points.
        noise_floor = 1e-20 * (points**2).sum(axis=1)
        for run_centroids in centroids:
            hashes = hash_array(hashes)
            weights = np.ones(len(points))
            if len(run_centroids):
                weights = (
                    (
                        points
                        - run_centroids[assign_nearest_centroid(points, run_centroids)]
                    )
                    ** 2
                ).sum(axis=1)
                weights[weights <= noise_floor] = 0.0
            scores = weights / -np.log(((hashes >> np.uint64(12)) + 0.5) * 2.0**-52)
            candidates.append((scores.max(), points[scores.argmax()].tolist()))
        return candidates

    best_scores, points = zip(
        *blocks.summarize(sample_block, lambda left, right: list(map(max, left, right)))
    )
    return np.array(points) if all(best_scores) else None
