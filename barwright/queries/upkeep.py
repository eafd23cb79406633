"""Table maintenance queries: upserts, compaction, split adjustment and data quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import conform, quality, revisions
from barwright.operators.bars import deduplicate_daily_bars, intraday_bars
from barwright.plans import maintenance
from barwright.queries.common import AS_OF, RUN_TIME, create_store, read_bars
from barwright.schemas import DAILY_KEY
from barwright.sources.catalog import PRICES
from barwright.sources.inputs import read_input


def upsert_revised_bars(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert revised and missing bars and return the prices table with each bar's merge action."""
    store = create_store(spark, data_dir, PRICES)
    feed_df = read_input(spark, data_dir, "daily_feed")
    tickers_df = read_input(spark, data_dir, "tickers")
    classified_bars, _ = maintenance.upsert_revised_bars(
        store, feed_df, tickers_df, run_time
    )
    actions_df = classified_bars.rows.select(*DAILY_KEY, "merge_action")
    merged_df = deduplicate_daily_bars(store.read(PRICES)).join(
        actions_df, list(DAILY_KEY), "left"
    )
    return merged_df.fillna({"merge_action": "kept"})


def compact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the prices table without duplicate keys and return compaction statistics by year."""
    return maintenance.compact_prices(create_store(spark, data_dir, PRICES))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for subsequent stock splits reported in the feed."""
    valid_df = conform.get_valid_rows(
        conform.conform_daily_bars(read_input(spark, data_dir, "daily_feed"))
    )
    return revisions.adjust_prices_for_splits(
        read_bars(spark, data_dir), revisions.stock_splits(valid_df)
    )


def bar_quality_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report duplicates, nulls, invalid values, staleness and listing status for each ticker."""
    prices_df = read_input(spark, data_dir, "prices")
    tickers_df = read_input(spark, data_dir, "tickers")
    return maintenance.audit_prices(
        create_store(spark, data_dir), prices_df, tickers_df, as_of
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's history."""
    return quality.find_missing_sessions(read_input(spark, data_dir, "prices"))


def intraday_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's stored intraday bars with the stored daily bar."""
    intraday_df = intraday_bars(read_input(spark, data_dir, "intraday"))
    return quality.reconcile_intraday_with_daily(
        intraday_df, read_input(spark, data_dir, "prices")
    )
