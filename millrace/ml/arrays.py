"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Every list must have ``width`` elements."""
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
