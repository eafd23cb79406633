"""Writes a corpus as shards in a reproducible random order using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
permutation, which is split into shards. All randomness derives from the seed and the data, so the
result is independent of input partitioning and task retries.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from barwright.llm.batches import run_start_mask

BUCKET_BYTES = 16 << 20

# Per-record memory overhead in bytes, so that empty texts also count towards the bucket size.
_RECORD_OVERHEAD = 128


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def fisher_yates(count: int, seed: int, bucket: int) -> np.ndarray:
    """Return a uniform permutation of ``range(count)`` that depends only on the arguments."""
    permutation = list(range(count))
    indices = np.arange(count - 1, 0, -1)
    swap_indices = np.random.default_rng([seed % 2**64, bucket]).integers(
        0, indices, endpoint=True
    )
    for i, j in zip(indices.tolist(), swap_indices.tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _shuffled_position(
    seed: int, bucket: Column, count: Column, position: Column
) -> Column:
    """Return a row's shuffled position in its bucket, without sending the record itself to Python."""

    @arrow_udf("long")
    def permute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_bucket, permutation = None, None
        for columns in batches:
            buckets, counts, positions = (
                np.array(column, np.int64) for column in columns
            )
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
            ):
                if buckets[start] != current_bucket:
                    current_bucket = int(buckets[start])
                    permutation = fisher_yates(int(counts[start]), seed, current_bucket)
                positions[start:stop] = permutation[positions[start:stop]]
            yield pa.array(positions)

    return permute_positions(bucket, count, position)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    key_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. Duplicate texts are distributed like any other rows.
    All rows are kept, including duplicates and rows with nulls. Rows equal on all ``key_cols``
    share a bucket, which spills if necessary, and their relative order is nondeterministic.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    total_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(record_size() + _RECORD_OVERHEAD)
    ).first()
    num_buckets = (total_bytes or 0) // bucket_bytes + 1

    key_hash = xxhash64(lit(seed).cast("long"), *key_cols)
    bucketed = docs.select(
        struct("*").alias("record"),
        key_hash.alias("draw"),
        pmod(key_hash, num_buckets).alias("bucket"),
    )
    bucket_ranges = bucketed.groupBy("bucket").count()
    bucket_ranges = bucket_ranges.withColumn(
        "first", expr("sum(count) OVER (ORDER BY bucket) - count")
    )

    bucket_window = Window.partitionBy("bucket").orderBy(
        "draw", *(col("record")[name] for name in key_cols)
    )
    numbered = bucketed.join(bucket_ranges.hint("shuffle_hash"), "bucket").withColumn(
        "place", row_number().over(bucket_window) - 1
    )
    position_in_bucket = _shuffled_position(
        seed, col("bucket"), col("count"), col("place")
    )
    return (
        numbered.select("record", (col("first") + position_in_bucket).alias("position"))
        .withColumn(
            "shard", expr(f"int(position * {num_shards} DIV {max(total_rows, 1)}L)")
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
        .select("record.*", "slot", "shard")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    Shard ``n`` consists of the Parquet files under ``shard=n``, each sorted by slot. Multiple tasks
    write each shard, so the shard count does not limit parallelism. Empty input produces a
    directory with no shards.
    """
    sharded = shuffle_into_shards(
        docs, num_shards, seed, bucket_bytes
    ).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
