"""Moving between Arrow list columns and NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Lists of equal length as the rows of a matrix, with NaN for null."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
