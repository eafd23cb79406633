"""Helpers for working with a task's Arrow array columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrayColumn = pa.Array | pa.ChunkedArray


def elements(column: ArrayColumn) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    return np.asarray(pc.list_flatten(column))


def stack_arrays(column: ArrayColumn) -> np.ndarray:
    """Stack equal-length arrays as the rows of a matrix."""
    return elements(column).reshape(len(column), -1)


def align_to_calendar(
    days: ArrayColumn, values: ArrayColumn, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day of a sorted ``calendar``."""
    matrix = np.full((len(days), len(calendar)), fill_value)
    row_indices = np.repeat(
        np.arange(len(days)), np.asarray(pc.list_value_length(days))
    )
    matrix[row_indices, np.searchsorted(calendar, elements(days))] = elements(values)
    return matrix


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` non-NaN scores, breaking ties by lowest column."""
    row_indices, col_indices = np.nonzero(~np.isnan(scores))
    sort_order = np.lexsort((-scores[row_indices, col_indices], row_indices))
    rank_in_row = np.arange(len(row_indices)) - np.searchsorted(
        row_indices, row_indices
    )
    top_k = sort_order[rank_in_row < k]
    return row_indices[top_k], col_indices[top_k]
