"""Vectorized 64-bit hashing of words and shingles in text batches, with no per-word Python code."""

import sys
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_WIDTHS = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)


class Hashes(NamedTuple):
    """Flattened hashes for a text batch; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at ``text_index``."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_visible(character: str) -> bool:
    """Return whether the character is not whitespace."""
    return not character.isspace()


def is_wordlike(character: str) -> bool:
    """Return whether the character is a letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes whose character satisfies ``predicate``."""
    ascii_table = bytes(code < 128 and predicate(chr(code)) for code in range(256))
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = _UTF8_CHAR_WIDTHS[data[lead_offsets]]
    code_points = data[lead_offsets] & (0x7F >> widths)
    for step in (1, 2, 3):
        pending = np.flatnonzero(widths > step)
        code_points[pending] = (
            code_points[pending] << 6 | data[lead_offsets[pending] + step] & 0x3F
        )

    lookup = np.zeros(sys.maxunicode + 1, bool)
    lookup[code_points] = True
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [predicate(chr(code)) for code in distinct_codes]
    is_match = lookup[code_points]
    mask[concat_ranges(lead_offsets[is_match], widths[is_match])] = True
    return mask


def _word_spans(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, word start and end offsets, and each text's word bounds."""
    data, text_bounds = to_utf8_buffer(pc.utf8_lower(texts))
    word_mask = byte_mask(data, is_word_char)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return data, starts, ends, np.searchsorted(starts, text_bounds)


def _advance_offsets(
    data: np.ndarray, offsets: np.ndarray, num_chars: int
) -> np.ndarray:
    for _ in range(num_chars):
        offsets = offsets + _UTF8_CHAR_WIDTHS[data.take(offsets, mode="clip")]
    return offsets


def hash_words(
    texts: pa.Array,
    is_word_char: Callable[[str], bool] = is_wordlike,
    stem_len: int | None = None,
) -> Hashes:
    """Hash the lowercased words of non-null texts, optionally truncated to ``stem_len`` characters.

    A word is a run of characters that satisfy ``is_word_char``.
    """
    data, starts, ends, bounds = _word_spans(texts, is_word_char)
    if stem_len:
        ends = np.minimum(_advance_offsets(data, starts, stem_len), ends)
    return Hashes(_hash_spans(data, starts, ends - starts), bounds)


def hash_words_and_stems(texts: pa.Array, stem_len: int) -> tuple[Hashes, np.ndarray]:
    """Return the result of :func:`hash_words` and the hash of each word's stem.

    The stem is the first ``stem_len`` characters. Shorter words get a stem hash of 0.
    """
    data, starts, ends, bounds = _word_spans(texts, is_wordlike)
    stem_ends = _advance_offsets(data, starts, stem_len)
    stem_hashes = np.zeros(len(starts), np.uint64)
    stem_idx = np.flatnonzero(stem_ends <= ends)
    stem_hashes[stem_idx] = _hash_spans(
        data, starts[stem_idx], (stem_ends - starts)[stem_idx]
    )
    return Hashes(_hash_spans(data, starts, ends - starts), bounds), stem_hashes


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        chunks = uint64_view[positions] << (8 * (8 - np.minimum(remaining, 8)))
        return mix64(mix64(chunks) + remaining * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    num_extra = (sizes[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(num_extra), num_extra)
    span_idx = np.repeat(long_idx, num_extra)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(starts[span_idx] + offsets, sizes[span_idx] - offsets),
    )
    return hashes


def hash_shingles(words: Hashes, size: int, keep_short: bool = False) -> Hashes:
    """Hash every shingle of ``size`` words in each text, preserving order and duplicates.

    A text with fewer words has no shingles, or one of all its words if ``keep_short`` is set.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - size + 1, (lengths > 0) & keep_short)
    starts = words.bounds[:-1] + size * np.arange(len(lengths))
    # Pad with zeros between texts so that no shingle includes words from the next text.
    padded = np.zeros(len(words.values) + size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for step in range(size):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[step : step - size]
    return Hashes(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
