"""Conversions between Arrow batches and NumPy arrays, for use on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a 1-D array. Null doubles become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null doubles become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = to_vector(column.flatten())
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array with the given list ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray],
    array_expr: str,
    result_type: str = "double",
) -> Column:
    """Apply ``func`` to an array expression as an Arrow UDF. It takes a matrix and returns a scalar or vector per row."""

    def apply(column: pa.Array) -> pa.Array:
        result = func(to_matrix(column))
        return pa.array(result) if result.ndim == 1 else from_matrix(result)

    return arrow_udf(apply, result_type)(expr(array_expr))


def row_slices(
    num_rows: int, cells_per_row: int, cells: int = 1 << 19
) -> Iterator[slice]:
    """Split a batch into row slices whose intermediate matrices have about ``cells`` elements and fit in CPU cache."""
    step = max(1, cells // max(cells_per_row, 1))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping the input to avoid overflow."""
    return 1.0 / (1.0 + np.exp(-np.maximum(log_odds, -700.0)))


def squared_distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two small sets of points with one matrix product."""
    return make_distance_fn(reference_points)(points)


def make_distance_fn(
    reference_points: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a ``squared_distances`` function with the ``reference_points`` terms precomputed for repeated calls."""
    scaled_transpose = -2.0 * reference_points.T
    squared_norms = np.einsum("ij,ij->i", reference_points, reference_points)

    def compute_distances(points: np.ndarray) -> np.ndarray:
        distances = points @ scaled_transpose
        distances += np.einsum("ij,ij->i", points, points)[:, None]
        distances += squared_norms
        return np.maximum(distances, 0.0, out=distances)

    return compute_distances
