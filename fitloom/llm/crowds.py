"""Dense clusters: large groups of near-duplicate vectors whose links can be inferred without pairwise comparison.

Vectors are linked if they are within a threshold angle. By the triangle inequality, all vectors within half that
angle of a centroid are linked to each other, and clusters with centroids over twice that angle apart share no links.

Centroids are estimated from a bounded sample, which affects only performance and never which vectors are linked.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from fitloom.llm.vectors import l2_normalize
from fitloom.operators.arrow import to_matrix

# A cluster is detected if it has this many members in a sample of about SAMPLE_ROWS, i.e. roughly 1% of rows or more.
MIN_SAMPLED_MEMBERS = 8
SAMPLE_ROWS = 1024

# Well above cosine rounding error, so that members are still linked when their similarity is computed directly.
ROUNDING_MARGIN = 1e-9

NO_CLUSTER = -1


class DenseClusters:
    """Well-separated centroids of the densest regions in a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, min_cosine: float):
        max_angle = math.acos(min_cosine)
        self.member_cosine = math.cos(max_angle / 2) + ROUNDING_MARGIN
        self.centres = sample[:0]
        separation_cosine = math.cos(min(2 * max_angle, math.pi)) - ROUNDING_MARGIN
        for neighbour_mask in sorted(
            sample @ sample.T >= max(min_cosine, 0), key=np.count_nonzero, reverse=True
        ):
            if neighbour_mask.sum() < MIN_SAMPLED_MEMBERS:
                break
            centroid = l2_normalize(sample[neighbour_mask].sum(axis=0))
            if (self.centres @ centroid < separation_cosine).all():
                self.centres = np.vstack([self.centres, centroid])

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or ``NO_CLUSTER`` if it is unassigned."""
        assignments = np.full(len(unit_vectors), NO_CLUSTER, np.int32)
        member_indices, cluster_ids = np.nonzero(
            unit_vectors @ self.centres.T >= self.member_cosine
        )
        assignments[member_indices] = cluster_ids
        return assignments


def find_dense_clusters(
    df: DataFrame, dim: int, num_rows: int, min_cosine: float
) -> DenseClusters:
    """Find dense clusters among ``num_rows`` rows. Each ``vector`` must be finite, nonzero and of length ``dim``."""
    is_sampled = pmod(xxhash64("vector"), max(1, num_rows // SAMPLE_ROWS)) == 0
    sample = (
        df.filter(is_sampled)
        .select("vector")
        .distinct()
        .limit(2 * SAMPLE_ROWS)
        .toArrow()["vector"]
    )
    return DenseClusters(
        (
            l2_normalize(to_matrix([sample.combine_chunks()]))
            if len(sample)
            else np.empty((0, dim))
        ),
        min_cosine,
    )


def count_intra_cluster_links(nodes: DataFrame) -> DataFrame:
    """Count each member's intra-cluster ``links`` from (node, copies, crowd). ``other`` is the cluster's min node."""
    members = nodes.filter(col("crowd") != NO_CLUSTER)
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    return members.join(broadcast(totals), "crowd").selectExpr(
        "node", "other", "total - copies AS links"
    )
