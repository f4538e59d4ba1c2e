"""Convert between Arrow columns of equal-length lists and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with ``width`` columns."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow list array with one flattened list per entry along the first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * int(np.prod(rows.shape[1:])), rows.ravel()
    )
