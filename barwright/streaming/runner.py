"""Helpers for running streaming queries against a store and replaying recorded data."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barwright.functions.times import timestamp_literal
from barwright.session import setting_unless_chosen
from barwright.sources.catalog import Table
from barwright.sources.files import FileSystemClient
from barwright.sources.store import Store

END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)

# Target number of rows per file in a rate-limited replay.
FILE_ROWS = 100_000


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive for windows that have already been finalized and written."""


def read_deliveries(
    spark: SparkSession, folder: str, schema: str | StructType, paced: bool = False
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream.

    Deliveries must land in order and atomically, as one file or a directory moved into place.
    ``paced`` limits each batch to one file per core, oldest first, so that a windowed job's state
    scales with its allowed lateness rather than the backlog. This can split a delivery across
    batches, which is only a problem for the two append-only loads.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if paced:
        reader = reader.option(
            "maxFilesPerTrigger", spark.sparkContext.defaultParallelism
        )
    return reader.parquet(folder)


def _start_query(
    writer: DataStreamWriter, store: Store, table: Table, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{store.root}/_streams/{table}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def append_stream(
    rows: DataFrame, store: Store, table: Table, every: str | None
) -> StreamingQuery:
    """Append a stream to a table using Spark's exactly-once file sink.

    ``every`` is a trigger interval such as ``"1 minute"``. If it is None, the query processes the
    available data and stops.
    """
    writer = rows.writeStream.format("parquet").option("path", store.path(table))
    return _start_query(writer, store, table, every)


def for_each_batch(
    rows: DataFrame,
    store: Store,
    table: Table,
    handler: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Write each batch to a table with ``handler``. The last batch is replayed after a failure."""
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: handler(batch)
    )
    return _start_query(writer, store, table, every)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    Spark silently drops rows that are behind the watermark; this is also treated as a failure.
    """
    try:
        terminated, last_checked = False, {}
        while not terminated:
            terminated = all([query.awaitTermination(1) for query in queries])
            for query in queries:
                progress = query.lastProgress
                if (
                    progress is not None
                    and last_checked.get(query) != progress.timestamp
                ):
                    last_checked[query] = progress.timestamp
                    _raise_on_dropped_rows(query)
    finally:
        for query in queries:
            query.stop()


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise OutOfOrderError(
                f"batch {progress.batchId} holds rows for windows that were closed by a later "
                f"delivery or heartbeat (watermark {progress.eventTime['watermark']}). They are "
                "still in the landing folder; run the job over it in order into a new store."
            )


def write_heartbeat(spark: SparkSession, folder: str, now: datetime) -> None:
    """Write a heartbeat row to advance the watermark, so windows close while the feed is idle."""
    heartbeat = spark.range(1, numPartitions=1).select(
        timestamp_literal(now).alias("received_at")
    )
    heartbeat.write.mode("append").parquet(folder)


def replay(
    df: DataFrame,
    arrival_col: str,
    folder: str,
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
    legs: int = 2,
    windowed: bool = False,
) -> None:
    """Replay recorded data through a streaming job in ``arrival_col`` order.

    Rows are written in up to ``legs`` chunks of similar size, without splitting deliveries. The job
    starts and stops for each chunk, resuming from its checkpoint as a scheduled run would.
    For a ``windowed`` job, reads are rate-limited and a final heartbeat closes all open windows.
    """
    spark = df.sparkSession
    chunks = _split_by_arrival(df, arrival_col, legs)
    for number, chunk in enumerate(chunks, 1):
        if windowed:
            _write_in_arrival_order(chunk, arrival_col, f"{folder}/leg-{number}")
        else:
            chunk.write.parquet(f"{folder}/leg-{number}")
        if windowed and number == len(chunks):
            write_heartbeat(spark, folder, END_OF_TIME)
        # AQE cannot repartition streaming state, so match shuffle partitions to the core count.
        cores = str(spark.sparkContext.defaultParallelism)
        with setting_unless_chosen(spark, "spark.sql.shuffle.partitions", cores):
            queries = start_job(
                read_deliveries(spark, folder, df.schema, paced=windowed)
            )
        await_queries(queries)


def _write_in_arrival_order(rows: DataFrame, arrival_col: str, folder: str) -> None:
    """Write evenly sized files with mtimes in arrival order, as the file source sorts by mtime."""
    num_files = rows.count() // FILE_ROWS + 1
    rows.repartitionByRange(
        num_files, arrival_col, xxhash64(*rows.columns)
    ).write.parquet(folder)
    fs = FileSystemClient(rows.sparkSession, folder)
    for name in sorted(fs.names(folder)):
        fs.touch(f"{folder}/{name}")


def _split_by_arrival(df: DataFrame, arrival_col: str, count: int) -> list[DataFrame]:
    quantiles = [number / count for number in range(1, count + 1)]
    cutoffs = df.select(
        percentile_approx(unix_micros(arrival_col), quantiles, 100)
    ).first()[0]
    chunks, remaining = [], df
    for cutoff in sorted(set((cutoffs or [])[:-1])):
        within_cutoff = col(arrival_col) <= timestamp_micros(lit(cutoff))
        chunks.append(remaining.filter(within_cutoff))
        remaining = df.filter(~within_cutoff)
    return [*chunks, remaining]
