"""SimHash fingerprints of sliding windows, and an index for exact Hamming radius search.

The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): fingerprints that differ in
at most ``r`` bits differ in at most ``r // m`` bits in at least one of their ``m`` blocks.
"""

import numpy as np

from barwright.llm.batches import lengths_to_offsets, concat_ranges
from barwright.llm.words import mix64

FINGERPRINT_BITS = 128

_BLOCK_BITS = 8
_NUM_BLOCKS = FINGERPRINT_BITS // _BLOCK_BITS


def cumulative_bit_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted votes per bit. Row ``i`` covers ``shingles[:i]``."""
    hashes = np.column_stack([shingles, mix64(~shingles)])
    votes = np.unpackbits(hashes.view(np.uint8), axis=1).view(np.int8) * 2 - 1
    # The prefix sums may overflow and wrap, but the difference over a window is still exact.
    prefix_sums = np.zeros((len(shingles) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum(votes * weights.astype(np.int32)[:, None], axis=0, out=prefix_sums[1:])
    return prefix_sums


def compute_fingerprints(
    prefix_sums: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a packed fingerprint per window, setting each bit by its shingles' weighted majority."""
    return np.packbits(prefix_sums[stops] - prefix_sums[starts] > 0, axis=1)


class HammingIndex:
    """An inverted index of fingerprints, keyed by block position and value."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints = fingerprints.view(np.uint64)
        self._radius = radius
        buckets = (fingerprints + (np.arange(_NUM_BLOCKS) << _BLOCK_BITS)).ravel()
        self._entries = np.argsort(buckets, kind="stable") // _NUM_BLOCKS
        self._bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=_NUM_BLOCKS << _BLOCK_BITS)
        )

        # Pigeonhole principle: if the first blocks all exceed block_radius, a later one is below it.
        block_radius, remainder = divmod(radius, _NUM_BLOCKS)
        search_radii = np.where(
            np.arange(_NUM_BLOCKS) <= remainder, block_radius, block_radius - 1
        )
        popcounts = np.bitwise_count(np.arange(1 << _BLOCK_BITS))
        self._blocks, self._flips = np.nonzero(popcounts <= search_radii[:, None])

    @property
    def work_per_query(self) -> int:
        """The estimated number of probes and entries scanned per query."""
        return len(self._flips) * (1 + (len(self._prints) >> _BLOCK_BITS))

    def within_radius(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, entry index and Hamming distance of each pair within the radius."""
        buckets = (
            (fingerprints[:, self._blocks] ^ self._flips)
            + (self._blocks << _BLOCK_BITS)
        ).ravel()
        sizes = self._bounds[buckets + 1] - self._bounds[buckets]
        hits = np.flatnonzero(sizes)
        query_ids = np.repeat(hits // len(self._flips), sizes[hits])
        entry_ids = self._entries[
            concat_ranges(self._bounds[buckets[hits]], sizes[hits])
        ]
        diff_bits = fingerprints.view(np.uint64)[query_ids] ^ self._prints[entry_ids]
        distances = np.bitwise_count(diff_bits).sum(axis=1)
        matches = np.flatnonzero(distances <= self._radius)
        matches = matches[
            np.unique(query_ids[matches] << 32 | entry_ids[matches], return_index=True)[
                1
            ]
        ]
        return query_ids[matches], entry_ids[matches], distances[matches]
