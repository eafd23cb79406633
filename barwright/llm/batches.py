"""Shared helpers for corpus operators: Arrow batch slicing, ragged arrays and model broadcasts."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

from barwright.operators.skew import broadcast_if_small

# Limit the text per slice so that intermediate arrays fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Small exclusion sets are broadcast to avoid shuffling the text."""
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias(join_key)).distinct()
    )
    return docs.join(excluded_ids, col("doc_id").eqNullSafe(col(join_key)), "left_anti")


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, *keys: str | Column
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of about ``total_rows``, ordered by key hash.

    Rows are pre-filtered so the final task does not receive ``max_rows`` from every partition.
    """
    hash_bucket = pmod(xxhash64(*keys), max(total_rows, 1))
    return (
        df.filter(hash_bucket < 1.25 * max_rows + 32)
        .orderBy(hash_bucket, *keys)
        .limit(max_rows)
    )


def spans(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column, using :func:`spans`."""
    return (
        batch[span] for batch in batches for span in spans(batch["text"], max_bytes)
    )


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model with its code. Returns a loader that tasks call to get their own copy."""
    payload = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(payload.value)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def places(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in ``sorted_values``, or ``len(sorted_values)`` if not found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, len(sorted_values))
