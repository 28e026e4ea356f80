"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def list_array_to_matrix(lists: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def explode_list_array(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into ``(row_indices, values)``. Null lists are treated as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), np.asarray(pc.list_flatten(lists))


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to a list, or split ``values`` into lists of given ``lengths``."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[-1])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
