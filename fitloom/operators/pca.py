"""Principal component analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from fitloom.model import Model
from fitloom.operators.arrow import map_vectors
from fitloom.operators.moments import compute_moments


@dataclass(frozen=True, eq=False)
class Projection(Model):
    """Projects a vector to the component scores ``components @ (vector - mean)``, and back."""

    mean: np.ndarray
    components: np.ndarray

    SHAPES = {"mean": ("inputs",), "components": ("dimensions", "inputs")}

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        # Multiply row by row so equal rows give bit-identical results regardless of their position in a batch.
        return ((vectors - self.mean)[:, None, :] @ self.components.T)[:, 0]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        return (scores[:, None, :] @ self.components)[:, 0] + self.mean

    def code(self, vector_col: Column | str) -> Column:
        """Project an array column onto the components, returning null for incomplete vectors."""
        return map_vectors(vector_col, len(self.mean), self.encode, "array<double>")

    def inverse(self, scores_col: Column | str) -> Column:
        """Reconstruct vectors from a column of component scores."""
        return map_vectors(
            scores_col, len(self.components), self.decode, "array<double>"
        )

    def leading(self, num_components: int) -> Projection:
        return Projection(self.mean, self.components[:num_components])


@dataclass(frozen=True)
class PcaFit:
    """A PCA result. ``eigenvalues`` holds the sample variance of every component, retained or not, in descending order."""

    projection: Projection
    eigenvalues: np.ndarray
    rows: int

    def explained(self, num_components: int) -> float | None:
        """Return the cumulative explained variance ratio of the top components."""
        total_variance = self.eigenvalues.sum()
        return (
            float(self.eigenvalues[:num_components].sum() / total_variance)
            if total_variance
            else None
        )


def fit_pca(df: DataFrame, vector_col: str, num_components: int) -> PcaFit | None:
    """Fit the top principal components in one pass, or return None if there are no rows.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    moments = compute_moments(df, [vector_col])
    if moments is None:
        return None
    if not 1 <= num_components <= len(moments.mean):
        raise ValueError(
            f"can't reduce {len(moments.mean)} values to {num_components} dimensions"
        )
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance(sample=True))
    components = eigenvectors.T[::-1][:num_components]
    largest_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
    )
    projection = Projection(
        moments.mean, np.ascontiguousarray(components * np.sign(largest_loadings))
    )
    return PcaFit(projection, np.maximum(eigenvalues[::-1], 0.0), moments.n)
