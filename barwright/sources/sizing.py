"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes, and a streaming query keeps its initial partition count. A
bar takes about twenty times its on-disk size in each sort or hash table, so a task that looks small
to Spark can use gigabytes of memory.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barwright.sources.files import FileSystemClient

# Approximate maximum number of rows that a task sorts or aggregates.
TASK_ROWS = 400_000

# On-disk size of a well-compressed bar. Wider rows just result in fewer rows per task.
_STORED_ROW_BYTES = 12

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def get_bytes_per_task() -> int:
    """Return the approximate on-disk size of ``TASK_ROWS`` bars, in bytes."""
    return TASK_ROWS * _STORED_ROW_BYTES


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at :func:`get_bytes_per_task`."""
    original = spark.conf.get(_SPLIT_BYTES, None)
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    spark.conf.set(
        _SPLIT_BYTES, min(to_bytes(spark.conf.get(_SPLIT_BYTES)), get_bytes_per_task())
    )
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(_SPLIT_BYTES)
        else:
            spark.conf.set(_SPLIT_BYTES, original)


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the number of bars from the input file sizes, without triggering a Spark job."""
    paths = rows.inputFiles()
    path_by_fs = {tuple(path.split("/")[:3]): path for path in paths}
    clients = {
        fs: FileSystemClient(rows.sparkSession, path) for fs, path in path_by_fs.items()
    }
    total_bytes = sum(clients[tuple(path.split("/")[:3])].size(path) for path in paths)
    return total_bytes // _STORED_ROW_BYTES


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], count: int | None = None
) -> DataFrame:
    """Repartition by ``key`` into partitions of about ``TASK_ROWS`` rows.

    Later operations on the same key need no further shuffle. ``count`` is the row count, estimated
    from the input files if omitted. Spark chooses the number of partitions unless the data needs
    more partitions than there are cores.
    """
    num_partitions = math.ceil(
        (estimate_row_count(rows) if count is None else count) / TASK_ROWS
    )
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *key)
    return rows.repartition(*key)
