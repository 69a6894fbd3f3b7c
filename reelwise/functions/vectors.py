"""Helpers for factor vectors, represented as Spark array columns or as NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check whether a vector has exactly `dimension` elements, all finite."""
    return (F.size(vector) == dimension) & F.forall(vector, is_finite)


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether a vector has a nonzero element, which cosine similarity requires."""
    return F.exists(vector, lambda value: value != 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def mean_vector(column: str, dimension: int) -> Column:
    """Aggregate function: return the element-wise mean of vectors in double precision."""
    return F.expr(
        f"array({', '.join(f'avg({column}[{position}])' for position in range(dimension))})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def find_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in `sorted_ids`, or -1 if not found. `sorted_ids` must not be empty."""
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[indices] == ids, indices, -1)
