"""Shared query helpers: the default run time, input readers and isolated store setup."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.bars import deduplicate_daily_bars
from barwright.operators.payouts import get_effective_corporate_actions
from barwright.operators.returns import daily_returns
from barwright.operators.windows import repartition_by_ticker
from barwright.sources.catalog import Table
from barwright.sources.inputs import read_input
from barwright.sources.scratch import new_scratch_path
from barwright.sources.sizing import small_splits
from barwright.sources.store import Store

# A fixed run time keeps results reproducible. Queries that depend on it accept it as an argument.
RUN_TIME = datetime(2025, 3, 12, 23, tzinfo=UTC)
AS_OF = RUN_TIME.date()


def read_unpartitioned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated daily prices, for callers that handle their own partitioning."""
    return deduplicate_daily_bars(read_input(spark, data_dir, "prices"))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated daily prices, repartitioned by ticker."""
    return repartition_by_ticker(read_unpartitioned_bars(spark, data_dir))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily bars and add their returns."""
    return daily_returns(read_bars(spark, data_dir))


def read_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dividends and splits in effect after applying all corrections."""
    return get_effective_corporate_actions(
        read_input(spark, data_dir, "corporate_actions")
    )


def create_store(spark: SparkSession, data_dir: str, *seed_tables: Table) -> Store:
    """Create a store seeded with copies of the given input tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    # Use small input splits because each task sorts its entire input by table partition.
    with small_splits(spark):
        for table in seed_tables:
            store.replace(table, read_input(spark, data_dir, table.name))
    return store
