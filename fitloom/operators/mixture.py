"""Gaussian mixtures with full covariances: scoring, sampling and expectation-maximisation (EM)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fitloom.functions.draws import Keys, normal
from fitloom.functions.tensors import assemble_vector
from fitloom.model import Model, ModelError
from fitloom.operators.arrow import map_vectors
from fitloom.operators.blocks import CachedBlocks, add_each
from fitloom.operators.kmeans import fit_kmeans, assign_nearest_centroid
from fitloom.operators.moments import Moments

# Added to every fitted variance, so the covariance of a component with few points stays invertible.
VARIANCE_FLOOR = 1e-6

MIN_RESPONSIBILITY = 1e-300

# Responsibilities below this fraction of a component's maximum are lost to round-off in that component's sums.
ROUNDOFF_THRESHOLD = 1e-30

# Points are whitened for all components in chunks of about this many values, to fit in the CPU cache.
MAX_WHITENED_VALUES = 2**17


@dataclass(frozen=True, eq=False)
class GaussianMixtureModel(Model):
    """Component weights, means and covariances. All densities are computed in log space."""

    pi: np.ndarray
    means: np.ndarray
    covs: np.ndarray

    SHAPES = {
        "pi": ("clusters",),
        "means": ("clusters", "dimensions"),
        "covs": ("clusters", "dimensions", "dimensions"),
    }

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.pi.min() < 0 or not self.pi.any():
            raise ModelError("mixture weights must not be negative or all zero")
        try:
            np.linalg.cholesky(self.covs)
        except np.linalg.LinAlgError:
            raise ModelError("a covariance is not positive definite") from None

    @classmethod
    def from_groups(cls, groups: Sequence[Moments]) -> GaussianMixtureModel:
        """Build one component per hard-assigned group, from its fraction of rows, mean and sample covariance."""
        counts = np.array([group.n for group in groups])
        covs = np.array([group.covariance(sample=True) for group in groups])
        floor = VARIANCE_FLOOR * np.eye(covs.shape[1])
        return cls(
            counts / counts.sum(), [group.mean for group in groups], covs + floor
        )

    @property
    def whiteners(self) -> np.ndarray:
        """Each component's whitening matrix: the inverse Cholesky factor of its covariance."""
        return np.linalg.inv(np.linalg.cholesky(self.covs))

    def classify(self, points: np.ndarray) -> dict[str, np.ndarray]:
        """Return each point's most probable ``cluster``, its ``confidence`` and ``log_likelihood``.

        Ties go to the lowest cluster index.
        """
        log_densities = _log_densities(points.T - self.means[..., None], self.whiteners)
        resp, log_likelihood = _posterior(log_densities, self.pi)
        return {
            "cluster": resp.argmax(axis=0),
            "confidence": resp.max(axis=0),
            "log_likelihood": log_likelihood,
        }

    def prediction(self, vector: Column | str) -> Column:
        """Return the result of ``classify`` as a struct column, which is null for incomplete vectors."""
        schema = "cluster int, confidence double, log_likelihood double"
        return map_vectors(vector, self.means.shape[1], self.classify, schema)

    def memberships(self, vector: Column | str) -> Column:
        """Return a struct of two per-component arrays: the unweighted ``log_density`` and the ``responsibility``."""

        def score(points: np.ndarray) -> dict[str, np.ndarray]:
            log_densities = _log_densities(
                points.T - self.means[..., None], self.whiteners
            )
            return {
                "log_density": log_densities.T,
                "responsibility": _posterior(log_densities, self.pi)[0].T,
            }

        schema = "log_density array<double>, responsibility array<double>"
        return map_vectors(vector, self.means.shape[1], score, schema)

    def sample(self, component_col: str, seed: int, keys: Keys) -> Column:
        """Sample from each row's component. The result is deterministic given the seed and the row's keys."""
        means = self.means
        cholesky_factors = np.linalg.cholesky(self.covs)

        def transform_noise(rows: np.ndarray) -> np.ndarray:
            component_ids = rows[:, 0].astype(np.int64)
            return (
                means[component_ids]
                + (cholesky_factors[component_ids] @ rows[:, 1:, None])[..., 0]
            )

        valid_component = when(
            col(component_col).between(0, len(means) - 1), col(component_col)
        )
        noise = [
            normal(seed, f"mixture:{axis}", keys) for axis in range(means.shape[1])
        ]
        return map_vectors(
            assemble_vector([valid_component, *noise]),
            len(noise) + 1,
            transform_noise,
            "array<double>",
        )


def init_from_kmeans(
    blocks: CachedBlocks, num_dims: int, num_clusters: int
) -> GaussianMixtureModel:
    """Initialise a mixture by running k-means on the first ``num_dims`` columns of ``build_point_blocks`` output."""
    centroids = fit_kmeans(blocks, num_dims, num_clusters, tolerance=1e-3).seeds
    if len(centroids) < num_clusters:
        raise ValueError(
            f"there are fewer distinct points than the {num_clusters} clusters"
        )

    def aggregate_block(block: np.ndarray) -> list[Moments]:
        points = block[:, :num_dims]
        assignments = assign_nearest_centroid(points, centroids)
        return [
            Moments.of(points[assignments == cluster])
            for cluster in range(num_clusters)
        ]

    return GaussianMixtureModel.from_groups(blocks.summarize(aggregate_block, add_each))


def run_em(
    blocks: CachedBlocks, mixtures: Sequence[GaussianMixtureModel], iterations: int
) -> list[GaussianMixtureModel]:
    """Run exactly ``iterations`` EM iterations on each mixture. A d-dimensional mixture uses the first d columns.

    All mixtures share each pass over the data. The E and M steps are fused, so responsibilities are never stored.
    """
    blocks = blocks.sized_for(sum(mixture.covs.size for mixture in mixtures))
    for _ in range(iterations):
        totals = blocks.summarize(_expectation(mixtures), add_each)
        mixtures = [
            _maximisation(mixture, sums, blocks.count)
            for mixture, sums in zip(mixtures, totals)
        ]
    return list(mixtures)


def evaluate_mixture(
    blocks: CachedBlocks, mixture: GaussianMixtureModel
) -> tuple[np.ndarray, float]:
    """Return the cluster sizes under hard assignment and the mean log likelihood of all points."""

    def aggregate_block(block: np.ndarray):
        scores = mixture.classify(block[:, : mixture.means.shape[1]])
        return (
            np.bincount(scores["cluster"], minlength=len(mixture.pi)),
            scores["log_likelihood"].sum(),
        )

    counts, log_likelihood = blocks.summarize(aggregate_block, add_each)
    return counts, float(log_likelihood / blocks.count)


def _log_densities(deviations: np.ndarray, whiteners: np.ndarray) -> np.ndarray:
    """Compute log densities [components, points] from deviations about the means [components, dimensions, points]."""
    whitened = whiteners @ deviations
    return (
        _log_normalisers(whiteners) - np.einsum("kdn,kdn->kn", whitened, whitened) / 2
    )


def _log_normalisers(whiteners: np.ndarray) -> np.ndarray:
    """Return each component's log normalising constant (its log density at the mean) as a column vector."""
    log_determinants = np.log(np.einsum("kii->ki", whiteners)).sum(
        axis=1, keepdims=True
    )
    return log_determinants - whiteners.shape[1] / 2 * np.log(2 * np.pi)


def _posterior(
    log_densities: np.ndarray, pi: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the responsibilities, with shape [components, points], and each point's log likelihood."""
    with np.errstate(divide="ignore"):
        log_joint = log_densities + np.log(pi)[:, None]
    max_log_joint = log_joint.max(axis=0)
    resp = np.exp(np.maximum(log_joint - max_log_joint, np.log(MIN_RESPONSIBILITY) - 1))
    total = resp.sum(axis=0)
    resp /= total
    resp[resp < MIN_RESPONSIBILITY] = 0.0
    return resp, max_log_joint + np.log(total)


def _expectation(mixtures: Sequence[GaussianMixtureModel]):
    """Build the E-step aggregator, which computes every mixture's sufficient statistics for a block.

    Per component, these are the weighted sums of 1, the deviation from its mean, and that deviation's outer product.
    """
    aggregators = [
        _weighted_sums(mixture.pi, mixture.means, mixture.whiteners)
        for mixture in mixtures
    ]
    return lambda block: [aggregator(block) for aggregator in aggregators]


def _weighted_sums(pi: np.ndarray, means: np.ndarray, whiteners: np.ndarray):
    """Build the block aggregator for one mixture's sufficient statistics.

    One matrix product whitens the points for all components. Centring on the median of the means preserves precision.
    """
    (num_clusters, num_dims), centre, log_normalisers = (
        means.shape,
        np.median(means, axis=0),
        _log_normalisers(whiteners),
    )
    whitening_matrix = np.dstack(
        [whiteners, whiteners @ (centre - means)[..., None]]
    ).reshape(-1, num_dims + 1)
    chunk_size = max(1, MAX_WHITENED_VALUES // len(whitening_matrix))

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        points = block[:, :num_dims].T
        squared_distances = []
        centred = np.vstack([points - centre[:, None], np.ones(len(block))])
        for start in range(0, len(block), chunk_size):
            whitened = (
                whitening_matrix @ centred[:, start : start + chunk_size]
            ).reshape(num_clusters, num_dims, -1)
            squared_distances.append(np.einsum("kdn,kdn->kn", whitened, whitened))
        totals = []
        for mean, resp in zip(
            means, _posterior(log_normalisers - np.hstack(squared_distances) / 2, pi)[0]
        ):
            member_indices = np.flatnonzero(resp > ROUNDOFF_THRESHOLD * resp.max())
            deviations = points.take(member_indices, axis=1) - mean[:, None]
            weights = resp[member_indices]
            totals.append(
                np.hstack(
                    [
                        resp.sum(),
                        deviations @ weights,
                        ((deviations * weights) @ deviations.T).ravel(),
                    ]
                )
            )
        return np.array(totals)

    return aggregate_block


def _maximisation(
    mixture: GaussianMixtureModel, sums: np.ndarray, n: int
) -> GaussianMixtureModel:
    """Run the M-step. A component with zero total responsibility keeps its mean and covariance."""
    num_dims = mixture.means.shape[1]
    total_resp = sums[:, 0]
    averages = sums / np.where(total_resp > 0, total_resp, 1.0)[:, None]
    shift = averages[:, 1 : num_dims + 1]
    second_moments = averages[:, num_dims + 1 :].reshape(mixture.covs.shape)
    covs = (second_moments + second_moments.transpose(0, 2, 1)) / 2 - shift[
        :, :, None
    ] * shift[:, None, :]
    covs += VARIANCE_FLOOR * np.eye(num_dims)
    return GaussianMixtureModel(
        total_resp / n,
        mixture.means + shift,
        np.where(total_resp[:, None, None] > 0, covs, mixture.covs),
    )
