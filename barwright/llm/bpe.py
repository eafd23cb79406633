"""Encodes and decodes texts with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
Normalisation and pre-tokenization are delegated to that library, so both use the same Unicode
tables. Merging is implemented in :mod:`bpe_merges` and decoding in this module.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barwright.llm.batches import (
    lengths_to_offsets,
    broadcast_model,
    spans,
    unique_column_name,
    sanitize_text,
)
from barwright.llm.bpe_merges import MergeTable
from barwright.llm.words import byte_mask, is_visible, to_utf8_buffer

# Approximate memory limit for each task's chunk-to-tokens cache.
CACHE_BYTES = 80 << 20

_ENTRY_OVERHEAD = 120
_SLICE_BYTES = 4 << 20

# Printable bytes map to themselves in the vocabulary; the rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}

# Most chunks are a single Latin word, which can be normalised one character at a time.
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x130))))
_LATIN_WORD = re.compile(f" ?[{_LATIN}]+")
_STOPS = ".,!?"


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the chunks with each text's chunk offset.

    Splits occur where whitespace begins, and between a Latin letter and a punctuation mark.
    """
    data, text_offsets = to_utf8_buffer(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    for prev_predicate, delimiters in (
        (is_visible, " \n"),
        (_LATIN.__contains__, _STOPS),
    ):
        next_is_delimiter = reduce(
            np.logical_or, (data[1:] == ord(character) for character in delimiters)
        )
        split_mask[1:-1] |= byte_mask(data, prev_predicate)[:-1] & next_is_delimiter
    split_mask[text_offsets] = True
    chunk_offsets = np.flatnonzero(split_mask)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class ArrowTokenizer:
    """A tokenizer for Arrow arrays. Raises ``ValueError`` for unsupported settings."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._check(settings)
        self._letters = self._letter_spellings()
        model = settings["model"]
        vocabulary = settings["model"]["vocab"]

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            {
                (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
                for rank, (left, right) in enumerate(pairs)
            }
        )

        # Added tokens pass through merging as one-character placeholders outside the byte alphabet.
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._stand_ins = {text: chr(512 + i) for i, text in enumerate(added_tokens)}
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_ids, self._last_ids = np.zeros(
            (2, 512 + len(added_tokens)), np.int32
        )
        self._last_ids[512:] = list(added_tokens.values())
        for character in _BYTE_OF:
            end_of_word_token = character + (model.get("end_of_word_suffix") or "")
            self._inner_ids[ord(character)] = vocabulary[character]
            self._last_ids[ord(character)] = vocabulary[end_of_word_token]

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._restores_bytes = settings["decoder"] is not None
        self._spellings = pa.array(
            [
                self._spelling(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._cache: dict[str, bytes] = {}
        self._cache_bytes = 0

    def _check(self, settings: dict) -> None:
        model = settings["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        suffixes = ("", model.get("end_of_word_suffix") or "")
        if any(
            byte + suffix not in model["vocab"]
            for byte in _BYTE_OF
            for suffix in suffixes
        ):
            raise ValueError("the vocabulary must hold every byte")
        if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")
        for token in settings["added_tokens"]:
            unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
            if any(map(token.get, unsupported_options)) or re.search(
                rf"[\s{_STOPS}]", token["content"]
            ):
                raise ValueError(
                    "added tokens must be literal, without white space or stops"
                )
        probe = [
            "One",
            ",x",
            ".y",
            " two",
            "!",
            "  3.",
            "\n\nfour",
            "?",
            "\n \N{SNOWMAN}",
            " ",
        ]
        words = (
            [word for chunk in probe for word in self._split(chunk)]
            if self._splitter
            else []
        )
        if (
            not words
            or words != self._split("".join(probe))
            or set("".join(words)) - {*_BYTE_OF}
        ):
            raise ValueError(
                "the pre-tokenizer must be byte-level and split at spaces and stops"
            )

    def _letter_spellings(self) -> dict[int, str] | None:
        """Return a translation table for Latin words, or None if it disagrees with the tokenizer."""
        char_map = {ord(letter): "".join(self._split(letter)) for letter in _LATIN}
        char_map[ord(" ")] = "".join(self._split(" a"))[:-1]
        probes = (_LATIN, f" {_LATIN[::-1]}")
        is_consistent = all(
            self._split(probe) == [probe.translate(char_map)] for probe in probes
        )
        return char_map if is_consistent else None

    def _spelling(self, name: str | None) -> bytes | None:
        if name is not None and self._restores_bytes and set(name) <= _BYTE_OF.keys():
            return bytes(map(_BYTE_OF.get, name))
        return name and name.encode()

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _words(self, chunk: str) -> list[str]:
        if (
            self._letters
            and _LATIN_WORD.fullmatch(chunk)
            and not self._added.search(chunk)
        ):
            return [chunk.translate(self._letters)]
        words = []
        for part in self._added.split(chunk):
            words += (
                [self._stand_ins[part]]
                if part in self._stand_ins
                else self._split(part)
            )
        return words

    def _learn(self, chunks: list[str]) -> None:
        """Tokenize chunks and cache their token ids."""
        words_by_chunk = [self._words(chunk) for chunk in chunks]
        words = [word for chunk_words in words_by_chunk for word in chunk_words]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._last_ids[code_points[last_indices]]

        tokens, counts = self._merges.merge(symbols, lengths)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_by_chunk), np.int64, len(chunks))
        )
        packed = tokens.tobytes()
        byte_offsets = (4 * lengths_to_offsets(counts)[word_offsets]).tolist()
        self._cache.update(
            zip(
                chunks,
                (
                    packed[start:end]
                    for start, end in zip(byte_offsets, byte_offsets[1:])
                ),
            )
        )
        self._cache_bytes += (
            _ENTRY_OVERHEAD * len(chunks) + sum(map(len, chunks)) + len(packed)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct chunk is tokenized only once."""
        if self._cache_bytes > CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        chunks, text_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([chunk for chunk in distinct_chunks if chunk not in self._cache])

        packed = [self._cache[chunk] for chunk in distinct_chunks]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        token_lookup = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        chunk_tokens = token_lookup.take(chunks.indices)
        return pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(text_offsets), chunk_tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids to text, skipping unknown and null ids.

        If the tokenizer has no decoder, tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _broadcast_tokenizer(
    rows: DataFrame, tokenizer_path: str
) -> Callable[[], ArrowTokenizer]:
    """Load and broadcast a tokenizer, so only the driver needs access to the file."""
    return broadcast_model(
        rows.sparkSession,
        ArrowTokenizer(Path(tokenizer_path).read_text(encoding="utf-8")),
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * ids.offsets.to_numpy()
    values = ids.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, returning the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    Token ids are an array or, if ``packed``, little-endian 32-bit integers that data loaders can
    memory-map. ``round_trip`` adds the ``decoded`` text in the same pass. Null text is treated as
    empty and has no tokens. Each input row produces one output row, with no shuffle. Generated
    columns replace any ``keep`` columns with the same name.
    """
    load_tokenizer = _broadcast_tokenizer(docs, tokenizer_path)
    fields = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    token_schema = StructType.fromDDL(
        f"{fields}, decoded string" if round_trip else fields
    )
    keep = [name for name in keep if name.lower() not in token_schema.names]
    schema = StructType([*docs.select(*keep).schema, *token_schema])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer()
        for batch in batches:
            for span in spans(batch.columns[-1], _SLICE_BYTES):
                *columns, texts = batch[span].columns
                ids = tokenizer.encode(texts)
                columns += [
                    ids.value_lengths().cast(pa.int64()),
                    _pack_token_ids(ids) if packed else ids,
                ]
                if round_trip:
                    columns.append(tokenizer.decode(ids))
                yield pa.record_batch(columns, schema.names)

    text = sanitize_text().alias(unique_column_name(docs, "text"))
    return docs.select(*keep, text).mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``decoded``. Null decodes to an empty string."""
    load_tokenizer = _broadcast_tokenizer(rows, tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(load_tokenizer().decode, batches)

    return rows.withColumn("decoded", decode(coalesce("token_ids", array())))
