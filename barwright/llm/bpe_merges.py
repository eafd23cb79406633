"""Applies BPE merges to words, lowest rank first, breaking ties by leftmost position."""

import heapq
from collections.abc import Mapping

import numpy as np

from barwright.llm.batches import lengths_to_offsets, places, concat_ranges

# Rescanning the ranks is quadratic in word length, so words longer than this use a heap.
SHORT_WORD_LENGTH = 64

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Maps each mergeable pair of token ids to its rank and merged token id."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        sorted_pairs = sorted(merges)
        self._pairs = np.array(
            [left << 32 | right for left, right in sorted_pairs], np.int64
        )
        self._ranks = np.array(
            [*(merges[pair][0] for pair in sorted_pairs), _NO_MERGE], np.int32
        )
        self._results = np.zeros(self._ranks[:-1].max(initial=0) + 1, np.int32)
        self._results[self._ranks[:-1]] = [merges[pair][1] for pair in sorted_pairs]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[places(self._pairs, left.astype(np.int64) << 32 | right)]

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word in a flat symbol array, returning the tokens and per-word token counts.

        Each short word is stored as a row of parts and a row of ranks, one per adjacent pair. Each
        step merges the lowest-ranked pair and recomputes the two neighbouring ranks. Steps are
        vectorised across all words with the same number of parts, which are then batched with the
        words that are one part shorter.
        """
        tokens = symbols.copy()
        counts = lengths.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        for i in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            merged = self._merge_long(symbols[starts[i] : starts[i] + lengths[i]])
            tokens[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)

        max_width = lengths[lengths <= SHORT_WORD_LENGTH].max(initial=1)
        word_indices = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])]
            )

            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            tokens[starts[word_indices[done], None] + np.arange(width)] = parts[done]
            counts[word_indices[done]] = width
            if width > 1:
                word_indices, (parts, ranks) = word_indices[~done], self._step(
                    parts[~done], ranks[~done]
                )
        return tokens[concat_ranges(starts, counts)], counts

    def _step(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words, width = parts.shape
        rows = np.arange(n_words)
        merge_pos = ranks.argmin(axis=1)
        parts[rows, merge_pos] = self._results[ranks[rows, merge_pos]]
        parts = parts[np.arange(width) != merge_pos[:, None] + 1].reshape(
            n_words, width - 1
        )
        ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
            n_words, width - 2
        )
        for adjacent_pos in (merge_pos - 1, merge_pos):
            in_bounds = (adjacent_pos >= 0) & (adjacent_pos < width - 2)
            row = rows[in_bounds]
            pos = adjacent_pos[in_bounds]
            ranks[row, pos] = self._rank(parts[row, pos], parts[row, pos + 1])
        return parts, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        parts, end = symbols.tolist(), len(symbols)
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            parts[pos], parts[removed_pos] = int(self._results[rank]), None
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = self._rank_of_one(parts[left], parts[next_pos[left]])
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [part for part in parts if part is not None]

    def _rank_of_one(self, left: int, right: int) -> int:
        pair = left << 32 | right
        pos = self._pairs.searchsorted(pair)
        found = pos < len(self._pairs) and self._pairs[pos] == pair
        return int(self._ranks[pos]) if found else _NO_MERGE
