"""Detect exact and near-duplicate occurrences of benchmark items in documents.

For each distinct item length, a window of that length slides over the text one word at a time. The
window's SimHash is looked up among the fingerprints of those items, and each candidate within the
Hamming radius is verified by the exact weighted Jaccard similarity of the two shingle multisets.

Shingles are IDF-weighted, so a template shared by many questions contributes little. A lossless
prefilter skips fingerprinting a window when so much of its weight comes from shingles absent from
the benchmark that it cannot reach the similarity threshold for any item.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm import simhash
from barwright.llm.batches import (
    lengths_to_offsets,
    select_id_and_text,
    places,
    broadcast_model,
    split_batches,
    spans,
    sanitize_text,
)
from barwright.llm.words import Hashes, hash_shingles, hash_words
from barwright.sources.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# At a similarity of 0.8, the Hamming distance averages 19 bits and exceeds 35 for 1 pair in 8,000.
HAMMING_RADIUS = 35

# Maximum benchmark shingles per pass. Larger benchmarks need multiple passes over the documents.
SHINGLES_PER_PASS = 2_000_000

_WEIGHT_SCALE = 256
_FILTER_SLOTS_PER_SHINGLE = 16
_SCAN_CHUNK_SIZE = 8192
_PROBE_BATCH_SIZE = 1 << 20

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "start_word": pa.int64(),
        "n_words": pa.int64(),
        "hamming": pa.int32(),
        "similarity": pa.float64(),
    }
)


class MatchConfig(NamedTuple):
    """Match criteria. ``skip_foreign`` enables the prefilter and affects only performance."""

    shingle_words: int = SHINGLE_WORDS
    threshold: float = THRESHOLD
    radius: int = HAMMING_RADIUS
    skip_foreign: bool = True


def shingle_weight(item_frequencies: np.ndarray, item_count: int) -> np.ndarray:
    """Return IDF weights, scaled to integers so that sums are exact in any order."""
    return np.rint(
        _WEIGHT_SCALE * np.log1p(item_count / np.maximum(item_frequencies, 1))
    ).astype(np.int64)


class ItemIndex:
    """Index of benchmark items by length and SimHash fingerprint, with their shingle weights."""

    def __init__(
        self, items: pa.Table, shared: pa.Table, item_count: int, config: MatchConfig
    ):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        shingle_lists = items["shingles"].combine_chunks()
        lengths = shingle_lists.value_lengths().to_numpy()
        self._items = Hashes(
            shingle_lists.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(lengths),
        )

        shared_shingles = shared["shingle"].to_numpy().view(np.uint64)
        self._known = np.union1d(self._items.values, shared_shingles)
        frequencies = np.ones(len(self._known) + 1, np.int64)
        frequencies[places(self._known, shared_shingles)] = shared["count"].to_numpy()
        self._weights = shingle_weight(frequencies, item_count)
        slot_bits = (len(self._known) * _FILTER_SLOTS_PER_SHINGLE).bit_length()
        self._filter = np.zeros(1 << slot_bits, bool)
        self._filter[self._slots(self._known)] = True

        self._by_length = {}
        for length in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == length)
            fingerprints = np.vstack(
                [self._fingerprint(self._items.of(i)) for i in item_indices]
            )
            self._by_length[length] = item_indices, simhash.HammingIndex(
                fingerprints, config.radius
            )

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._filter) - 1)

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        return self._weights[places(self._known, shingles)]

    def _fingerprint(self, shingles: np.ndarray) -> np.ndarray:
        return simhash.compute_fingerprints(
            simhash.cumulative_bit_votes(shingles, self._weigh(shingles)), [0], [-1]
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield the text index and best-matching window for each item found in each text."""
        shingles = hash_shingles(hash_words(texts), self._matching.shingle_words)
        text_indices = np.flatnonzero(shingles.lengths)
        if self._matching.skip_foreign:
            text_indices = self._with_known(shingles)
        for text_idx in text_indices.tolist():
            yield from (
                (text_idx, match) for match in self._verified(shingles.of(text_idx))
            )

    def foreign_shingles(
        self, texts: pa.Array, min_weight: int
    ) -> Iterator[np.ndarray]:
        """Yield unindexed shingles from windows that could match if each weighed ``min_weight``."""
        shingles = hash_shingles(hash_words(texts), self._matching.shingle_words)
        for text_shingles in map(shingles.of, self._with_known(shingles)):
            positions = places(self._known, text_shingles)
            is_unknown = positions == len(self._known)
            weights = np.where(is_unknown, min_weight, self._weights[positions])
            cum_total = lengths_to_offsets(weights)
            cum_known = lengths_to_offsets(weights * ~is_unknown)
            coverage_deltas = np.zeros(len(text_shingles) + 1, np.int64)
            for width in {
                min(length, len(text_shingles)) for length in self._by_length
            }:
                upper_bound = (cum_known[width:] - cum_known[:-width]) / (
                    cum_total[width:] - cum_total[:-width]
                )
                starts = np.flatnonzero(upper_bound >= self._matching.threshold)
                coverage_deltas[starts] += 1
                coverage_deltas[starts + width] -= 1
            yield np.unique(
                text_shingles[is_unknown & (np.cumsum(coverage_deltas[:-1]) > 0)]
            )

    def _with_known(self, shingles: Hashes) -> np.ndarray:
        filter_hits = np.flatnonzero(self._filter[self._slots(shingles.values)])
        exact_hits = filter_hits[
            places(self._known, shingles.values[filter_hits]) < len(self._known)
        ]
        return np.unique(np.searchsorted(shingles.bounds, exact_hits, side="right") - 1)

    def _verified(self, shingles: np.ndarray) -> Iterable[dict]:
        best_matches = {}
        for item_idx, start, width, distance in self._candidates(shingles):
            best_similarity = (
                best_matches[item_idx]["similarity"] if item_idx in best_matches else 0
            )
            if best_similarity == 1:
                continue
            similarity = self._similarity(
                shingles[start : start + width], self._items.of(item_idx)
            )
            if similarity >= self._matching.threshold and similarity > best_similarity:
                best_matches[item_idx] = {
                    "item_id": self._ids[item_idx],
                    "start_word": start,
                    "n_words": width + self._matching.shingle_words - 1,
                    "hamming": distance,
                    "similarity": similarity,
                }
        return best_matches.values()

    def _candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item index, start, width, distance) for windows within the Hamming radius."""
        positions = places(self._known, shingles)
        weights = self._weights[positions]
        cum_total = lengths_to_offsets(weights)
        cum_known = lengths_to_offsets(weights * (positions < len(self._known)))
        for offset in range(0, len(shingles), _SCAN_CHUNK_SIZE):
            chunk = slice(
                offset, offset + _SCAN_CHUNK_SIZE + max(self._by_length, default=0)
            )
            votes = None
            for length, (item_indices, index) in self._by_length.items():
                width = min(length, len(shingles))
                starts = np.arange(
                    offset, min(offset + _SCAN_CHUNK_SIZE, len(shingles) - width + 1)
                )
                if self._matching.skip_foreign:
                    upper_bound = (cum_known[starts + width] - cum_known[starts]) / (
                        cum_total[starts + width] - cum_total[starts]
                    )
                    starts = starts[upper_bound >= self._matching.threshold]
                batch_size = _PROBE_BATCH_SIZE // index.work_per_query + 1
                for batch_starts in (
                    starts[i : i + batch_size]
                    for i in range(0, len(starts), batch_size)
                ):
                    if votes is None:
                        votes = simhash.cumulative_bit_votes(
                            shingles[chunk], weights[chunk]
                        )
                    fingerprints = simhash.compute_fingerprints(
                        votes, batch_starts - offset, batch_starts - offset + width
                    )
                    for window, entry, distance in zip(
                        *index.within_radius(fingerprints)
                    ):
                        yield int(item_indices[entry]), int(
                            batch_starts[window]
                        ), width, int(distance)

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        distinct, inverse = np.unique(
            np.concatenate([window, item]), return_inverse=True
        )
        sides = np.split(inverse, [len(window)])
        counts = [np.bincount(side, minlength=len(distinct)) for side in sides]
        weights = self._weigh(distinct)
        return float(weights @ np.minimum(*counts) / (weights @ np.maximum(*counts)))


def _shingle_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values, offsets = hash_shingles(hash_words(batch["text"]), shingle_words)
            shingle_lists = pa.ListArray.from_arrays(offsets, values.view(np.int64))
            yield pa.record_batch(
                {"item_id": batch["item_id"], "shingles": shingle_lists}
            )

    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    shingled = items.mapInArrow(shingle_batches, "item_id long, shingles array<long>")
    return checkpoint_to_parquet(shingled.where("size(shingles) > 0"), "benchmark")


def _find_foreign_shingles(
    docs: DataFrame, index: ItemIndex, min_weight: int
) -> DataFrame:
    load_index = broadcast_model(docs.sparkSession, index)

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_index = load_index()
        for batch in split_batches(batches):
            if shingles := list(item_index.foreign_shingles(batch["text"], min_weight)):
                yield pa.record_batch(
                    {"shingle": np.unique(np.concatenate(shingles)).view(np.int64)}
                )

    return docs.select(sanitize_text().alias("text")).mapInArrow(
        extract_shingles, "shingle long"
    )


def _build_broadcast_indexes(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, shingles_per_pass: int
) -> Iterator[Callable[[], ItemIndex]]:
    """Broadcast one index per pass and yield its loader. Weights reflect the full benchmark.

    A window may contain shingles shared only by items in other passes. Each pass therefore first
    extracts the unindexed shingles of its candidate windows in ``docs``, then joins to look up
    their frequencies.
    """
    items = _shingle_items(benchmark, config.shingle_words)
    item_count, shingle_count = items.agg(count("*"), F.sum(size("shingles"))).first()
    num_passes = (shingle_count or 0) // shingles_per_pass + 1
    items = items.withColumn("pass", pmod(xxhash64("item_id", "shingles"), num_passes))
    item_shingles = items.select(
        "pass", explode(array_distinct("shingles")).alias("shingle")
    )
    shared = item_shingles.groupBy("shingle").agg(
        count("*").alias("count"), collect_set("pass").alias("passes")
    )
    shared = shared.where("count > 1")
    if num_passes > 1:
        shared = checkpoint_to_parquet(shared, "shared")
    for pass_idx in range(num_passes):
        in_pass = expr(f"array_contains(passes, {pass_idx}L)")
        pass_items = items.where(col("pass") == pass_idx).toArrow()
        pass_counts = shared.where(in_pass).drop("passes")
        index = ItemIndex(pass_items, pass_counts.toArrow(), item_count, config)
        other_counts = shared.where(~in_pass).drop("passes")
        if num_passes > 1 and (
            max_frequency := other_counts.agg(F.max("count")).first()[0]
        ):
            unindexed = _find_foreign_shingles(
                docs, index, shingle_weight(max_frequency, item_count)
            )
            required_counts = pass_counts.union(
                other_counts.join(unindexed.distinct(), "shingle", "left_semi")
            )
            index = ItemIndex(pass_items, required_counts.toArrow(), item_count, config)
        yield broadcast_model(benchmark.sparkSession, index)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row describes the most similar window, taking the earliest on ties: its zero-based
    ``start_word``, ``n_words``, ``hamming`` distance and ``similarity``. Case and punctuation are
    ignored. A text shorter than an item is compared as a single window.

    Null texts, and texts or items shorter than one shingle, never match. Items are deduplicated,
    duplicate documents produce duplicate rows, null IDs are preserved, and other columns are
    ignored. The documents are never shuffled.
    """

    def run_pass(load_index: Callable[[], ItemIndex]) -> DataFrame:
        def match_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_index = load_index()
            for batch in split_batches(batches):
                matches = item_index.matches(batch["text"])
                if rows := [
                    {"doc_id": batch["doc_id"][i].as_py(), **match}
                    for i, match in matches
                ]:
                    yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)

        return select_id_and_text(docs).mapInArrow(
            match_batches, from_arrow_schema(_MATCH_SCHEMA)
        )

    index_loaders = _build_broadcast_indexes(docs, benchmark, config, shingles_per_pass)
    return reduce(DataFrame.union, map(run_pass, index_loaders))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and closest item for each input row."""
    best_match = F.min(struct((-col("similarity")).alias("order"), "item_id"))
    summary = matches.groupBy(col("doc_id").alias("matched_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        best_match["item_id"].alias("closest_item"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(summary, expr("doc_id <=> matched_id"), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest_item",
            "similarity",
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_matches` finds no match.

    Each row is filtered map-side on its text alone. No shuffle is needed however many rows are
    dropped, and a clean row is kept even if its ID is null or shared with a contaminated row.
    """
    first_filter, *remaining_filters = map(
        _is_clean, _build_broadcast_indexes(docs, benchmark, config, shingles_per_pass)
    )
    clean_docs = docs.where(first_filter)
    for is_clean in remaining_filters:
        # Checkpoint between passes so that a task does not load all indexes at once.
        clean_docs = checkpoint_to_parquet(clean_docs, "clean").where(is_clean)
    return clean_docs


def _is_clean(load_index: Callable[[], ItemIndex]) -> Column:
    @arrow_udf("boolean")
    def has_no_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_index = load_index()
        for texts in batches:
            is_clean = np.ones(len(texts), bool)
            for span in spans(texts):
                is_clean[span][[i for i, _ in item_index.matches(texts[span])]] = False
            yield pa.array(is_clean)

    return has_no_matches(sanitize_text())
