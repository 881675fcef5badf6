"""Vectors packed as single binary values for Spark, and exact nearest-neighbor search in a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tallymill.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# Maximum number of elements in one approximate distance matrix.
_MAX_PRODUCT_ELEMENTS = 2**21


def value_type(vector_type: ArrayType) -> np.dtype:
    """Return the NumPy dtype used to pack vectors of the given Spark array type."""
    return np.dtype("<f4" if vector_type.elementType == FloatType() else "<f8")


def pack_vector(vector: Column, dtype: np.dtype) -> Column:
    """Pack a vector column into binary. Vectors and their elements must be non-null."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        return pack_binary(np.asarray(vectors.flatten()).astype(dtype), offsets)

    return pack(vector)


@dataclass(frozen=True)
class VectorLayout:
    """The element dtype and maximum dimension of a set of packed vectors."""

    dtype: np.dtype
    dimensions: int

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Unpack vectors into a zero-padded float64 matrix with one row per vector."""
        values, offsets = unpack_binary(vectors, self.dtype)
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[np.arange(self.dimensions) < np.diff(offsets)[:, None]] = values
        return matrix


class VectorBlock:
    """An in-memory block of points, each with a packed ``vector`` and a ``first_id`` tiebreaker."""

    def __init__(self, points: pa.RecordBatch, layout: VectorLayout):
        self.points = points
        self._first_ids = points["first_id"].to_numpy()
        self._vectors = layout.matrix(points["vector"])
        self._norms = (self._vectors**2).sum(axis=1)

    def nearest(
        self, queries: np.ndarray, spans: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbors within its row span and search radius.

        Returns the query index, point index and Euclidean distance of every match.
        """
        neighbors, distances = [], []
        estimates = self._rough_squares(queries, spans)
        for query, (start, end), radius, approx in zip(
            queries, spans, radii, estimates
        ):
            # The matrix product is fast but loses precision, so re-rank candidates by exact distance.
            squared_norm = query @ query
            tolerance = 1e-9 * (self._norms[start:end] + squared_norm)
            candidates = np.flatnonzero(
                ~(approx - tolerance > radius**2 - squared_norm)
            )
            if len(candidates) > k:
                threshold = np.partition(
                    approx[candidates] + tolerance[candidates], k - 1
                )[k - 1]
                candidates = candidates[
                    ~(approx[candidates] - tolerance[candidates] > threshold)
                ]
            candidates += start
            exact_distances = np.sqrt(
                ((self._vectors[candidates] - query) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((self._first_ids[candidates], exact_distances))[:k]
            neighbors.append(candidates[top_k])
            distances.append(exact_distances[top_k])
        query_indices = np.arange(len(neighbors)).repeat(
            [len(indices) for indices in neighbors]
        )
        return query_indices, np.concatenate(neighbors), np.concatenate(distances)

    def _rough_squares(
        self, queries: np.ndarray, spans: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's approximate squared distances in its span, minus its squared norm.

        Queries are sorted by span, so each batch covers a short contiguous range of points.
        """
        batch_size = math.ceil(_MAX_PRODUCT_ELEMENTS / len(self._vectors))
        for batch_start in range(0, len(queries), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            point_range = slice(spans[batch].min(), spans[batch].max())
            estimates = (
                self._norms[point_range]
                - 2 * queries[batch] @ self._vectors[point_range].T
            )
            for row, (start, end) in zip(estimates, spans[batch] - point_range.start):
                yield row[start:end]
