"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because an hour of feed rows is too much streaming state for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred classes; streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barwright", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    config = {**SPARK_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def setting_unless_chosen(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already sets it.

    A stream started inside the context keeps the value because it uses a copy of the config.
    """
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)
