"""Exact Jaccard matching of two blocks of sets, using matrix products instead of a row per pair."""

from itertools import pairwise

import numpy as np

from barwright.llm.batches import concat_ranges, run_start_mask
from barwright.llm.words import Hashes

_BATCH_COLUMNS = 512


def count_intersections(sets: Hashes, split: int | None) -> np.ndarray:
    """Return the intersection size of each set before ``split`` with each remaining set.

    If ``split`` is None, all sets are compared pairwise and the diagonal should be ignored. Only
    elements that can appear in an intersection become columns of the incidence matrix. Columns
    from the same set are kept adjacent, so a batch of columns usually touches few rows.
    """
    num_sets = len(sets.lengths)
    left_end, right_start = (num_sets, 0) if split is None else (split, split)
    order = np.argsort(sets.values, kind="stable")
    set_indices = sets.owners[order]
    starts = np.flatnonzero(run_start_mask(sets.values[order]))
    sizes = np.diff(starts, append=len(order))
    first_set = set_indices[starts]
    last_set = set_indices[starts + sizes - 1]
    columns = np.flatnonzero(
        (sizes > 1) & (first_set < left_end) & (last_set >= right_start)
    )
    columns = columns[np.argsort(first_set[columns], kind="stable")]

    intersections = np.zeros((left_end, num_sets - right_start), np.int32)
    for begin, end in pairwise([*range(0, len(columns), _BATCH_COLUMNS), len(columns)]):
        batch = columns[begin:end]
        rows, row_indices = np.unique(
            set_indices[concat_ranges(starts[batch], sizes[batch])], return_inverse=True
        )
        incidence = np.zeros((len(rows), len(batch)), np.float32)
        incidence[row_indices, np.repeat(np.arange(len(batch)), sizes[batch])] = 1
        is_left = rows < left_end
        is_right = rows >= right_start
        product = incidence[is_left] @ incidence[is_right].T
        intersections[
            np.ix_(rows[is_left], rows[is_right] - right_start)
        ] += product.astype(np.int32)
    return intersections


def links(
    sets: Hashes, split: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs, smaller first, of non-empty sets that meet the Jaccard threshold."""
    intersections = count_intersections(sets, split)
    sizes = sets.lengths
    offset = split or 0
    is_similar = (
        intersections / (sizes[:split, None] + sizes[offset:] - intersections)
        >= threshold
    )
    left, right = np.nonzero(np.triu(is_similar, 1) if split is None else is_similar)
    return left, right + offset


def least_linked(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
