"""Dimensionality reduction with principal component analysis (PCA)."""

import json
import posixpath
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from embedmill import storage
from embedmill.arrays import from_matrix, to_struct_array, to_matrix
from embedmill.functions.vectors import is_finite
from embedmill.learning.moments import compute_moments
from embedmill.tasks import arrow_column


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the mean and a matrix of orthonormal axes, one per row, by descending variance."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str, width: int, n_axes: int
    ) -> "Projection":
        """Compute the exact principal axes of the finite vectors in a single pass."""
        moments = compute_moments(
            df.filter(is_finite(vector_col, width)), vector_col, width
        )
        count = max(moments.weight, 1)
        mean = moments.total / count
        _, eigenvectors = np.linalg.eigh(
            moments.products / count - np.outer(mean, mean)
        )
        axes = eigenvectors.T[::-1][:n_axes]
        # Eigenvector signs are arbitrary. Make the largest-magnitude component positive so fits are comparable.
        largest_components = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(mean, axes * np.sign(largest_components))

    def save(self, path: str) -> None:
        uri = storage.qualify_path(path)
        if storage.exists(uri):
            raise FileExistsError(path)
        storage.make_folder(posixpath.dirname(uri))
        content = json.dumps({"mean": self.mean.tolist(), "axes": self.axes.tolist()})
        storage.write_bytes(uri, content.encode())

    @classmethod
    def load(cls, path: str) -> "Projection":
        content = json.loads(storage.read_bytes(storage.qualify_path(path)))
        return cls(np.array(content["mean"]), np.array(content["axes"]))

    def apply(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Filter to rows with a finite vector and add the projected coordinates as `reduced`.

        Also adds `centred_sq_norm`, the squared norm of the centred vector, and `sq_error`, the
        squared reconstruction error.
        """
        mean, axes = self.mean, self.axes

        def project(vectors: pa.Array) -> pa.Array:
            centred = to_matrix(vectors, len(mean)) - mean
            reduced = centred @ axes.T
            residuals = centred - reduced @ axes
            return to_struct_array(
                centred_sq_norm=np.vecdot(centred, centred),
                reduced=from_matrix(reduced.astype(np.float32)),
                sq_error=np.vecdot(residuals, residuals),
            )

        result_type = "centred_sq_norm double, reduced array<float>, sq_error double"
        return (
            df.filter(is_finite(vector_col, len(mean)))
            .withColumn("_projected", arrow_column(project, result_type, vector_col))
            .select(*df.columns, "_projected.*")
        )
