"""Nearest-neighbour search with early pruning to minimise the number of dimensions read.

After a random rotation, the squared distance over the first ``d`` of ``D`` dimensions is close to
``d / D`` of the full squared distance. After each block of dimensions, a candidate is pruned if a
hypothesis test rejects that it lies within the query's current radius (Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", 2023).
"""

from typing import NamedTuple

import numpy as np

# Number of elements in the working arrays of one batch.
_MAX_BATCH_CELLS = 1 << 21

# Tolerance for floating-point error in the rotation, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    """Original and rotated vectors, sorted by ID. ``blocks`` are the rotated column blocks."""

    ids: np.ndarray
    original: np.ndarray
    blocks: list[np.ndarray]

    def rows(self, row_slice: slice) -> "Vectors":
        """Return the vectors in the given slice."""
        return Vectors(
            self.ids[row_slice],
            self.original[row_slice],
            [block[row_slice] for block in self.blocks],
        )


class ScanResult(NamedTuple):
    """Query and candidate indices, their exact distances, and the total dimensions read."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray
    dimensions_read: int


def split_column_blocks(
    vectors: np.ndarray, rotation: np.ndarray, width: int
) -> list[np.ndarray]:
    """Rotate the vectors and split them into contiguous blocks of ``width`` dimensions."""
    return [
        vectors @ rotation[:, i : i + width] for i in range(0, len(rotation), width)
    ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of two matrices, up to rounding error."""
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * (left @ right.T)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _paired_squared_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
):
    """Return the squared distance for each pair of row indices."""
    batch_size = _MAX_BATCH_CELLS // left.shape[1] + 1
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx) + 1, batch_size)
    )
    return np.concatenate(
        [
            _squared_norms(left[left_idx[batch]] - right[right_idx[batch]])
            for batch in batches
        ]
    )


def scan(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, k: int, margin: float
) -> ScanResult:
    """Find each query's ``k`` nearest candidates within its radius, excluding self-matches.

    Ties are broken by lowest ID. A larger ``margin`` prunes later and gives fewer false negatives.
    """
    batch_size = _MAX_BATCH_CELLS // len(candidates.ids) + 1
    results = []
    for start in range(0, len(radii), batch_size):
        batch = slice(start, start + batch_size)
        result = _scan_batch(queries.rows(batch), radii[batch], candidates, k, margin)
        results.append(result._replace(queries=result.queries + start))
    *columns, dims_read = zip(*results)
    return ScanResult(*map(np.concatenate, columns), sum(dims_read))


def _scan_batch(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, k: int, margin: float
):
    num_dims = candidates.original.shape[1]
    prefix_dims = candidates.blocks[0].shape[1]
    partial_sq = squared_distances(queries.blocks[0], candidates.blocks[0])
    dims_read = partial_sq.size * prefix_dims

    # Tighten the radius using a shortlist of top candidates, which may include the query itself.
    # Shortlisted candidates within that radius are never pruned, so it still yields k results.
    if len(candidates.ids) > 4 * k:
        shortlist = np.argpartition(partial_sq, 4 * k, axis=1)[:, : 4 * k]
        rows = np.repeat(np.arange(len(radii)), 4 * k)
        exact_sq = _paired_squared_distances(
            queries.original, candidates.original, rows, shortlist.ravel()
        )
        radii = np.minimum(
            radii, np.sqrt(np.sort(exact_sq.reshape(shortlist.shape))[:, k])
        )
        within_radius = np.sqrt(exact_sq) <= radii[rows]
        partial_sq[rows[within_radius], shortlist.ravel()[within_radius]] = -np.inf
        dims_read += exact_sq.size * num_dims
    tolerance = _ROUNDING_TOLERANCE * (
        _squared_norms(queries.original) + _squared_norms(candidates.original).max()
    )

    def compute_thresholds(dims: int) -> np.ndarray:
        return (
            radii**2 * min(1, dims / num_dims * (1 + margin / np.sqrt(dims)) ** 2)
            + tolerance
        )

    is_not_self = queries.ids[:, None] != candidates.ids
    rows, columns = np.nonzero(
        is_not_self & ~(partial_sq > compute_thresholds(prefix_dims)[:, None])
    )
    partial_sq = partial_sq[rows, columns]
    for query_block, candidate_block in zip(queries.blocks[1:], candidates.blocks[1:]):
        partial_sq += _paired_squared_distances(
            query_block, candidate_block, rows, columns
        )
        prefix_dims = prefix_dims + candidate_block.shape[1]
        dims_read = dims_read + candidate_block.shape[1] * len(rows)
        keep_mask = ~(partial_sq > compute_thresholds(prefix_dims)[rows])
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        partial_sq = partial_sq[keep_mask]

    distances = np.sqrt(
        _paired_squared_distances(queries.original, candidates.original, rows, columns)
    )
    order = np.lexsort((distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    top_k = top_k[distances[top_k] ** 2 <= compute_thresholds(num_dims)[rows[top_k]]]
    return ScanResult(rows[top_k], columns[top_k], distances[top_k], dims_read)
