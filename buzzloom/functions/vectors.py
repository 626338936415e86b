"""Conversions between Spark ARRAY columns and NumPy matrices, and row-wise vector math, for use on executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VectorUnpacker = Callable[[pa.Array], np.ndarray]
"""Decodes a column of stored vectors into a matrix with one row per vector."""


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Rows flagged in the `missing` mask become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(row_dot_products(matrix, matrix))


def row_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of two matrices, or NaN where either row is a zero vector."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return row_dot_products(left, right) / (row_norms(left) * row_norms(right))


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise dot product of two matrices."""
    return np.einsum("ij,ij->i", left, right)
