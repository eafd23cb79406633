"""Queries that build the derived tables, individually or through the nightly refresh."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import CHART_MONTHS
from barwright.operators import payouts, returns, snapshots
from barwright.operators.indicators import (
    INDICATOR_COLUMNS,
    build_indicator_table,
    with_indicators,
)
from barwright.plans import derived, loads, serving
from barwright.plans.refresh import STEPS, refresh, build_refresh_report
from barwright.queries.common import (
    RUN_TIME,
    create_store,
    read_corporate_actions,
    read_bars,
    read_returns,
    read_unpartitioned_bars,
)
from barwright.sources import catalog
from barwright.sources.inputs import read_input, read_pages
from barwright.sources.store import Store


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of daily bars with their returns from the stored prices."""
    store = create_store(spark, data_dir, catalog.PRICES)
    return derived.rebuild(store, catalog.DAILY_RETURNS, RUN_TIME).rows


def indicators(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the table of 52-week ranges, average true ranges and Keltner bands."""
    indicators_df = build_indicator_table(
        with_indicators(read_bars(spark, data_dir)), run_time
    )
    return create_store(spark, data_dir).replace(catalog.INDICATORS, indicators_df).rows


def today_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the table of each ticker's latest bar, profile, indicators and range positions."""
    latest_metrics = snapshots.compute_latest_metrics(read_returns(spark, data_dir))
    tickers = read_input(spark, data_dir, "tickers", declared=False)
    snapshot_df = snapshots.build_snapshot(latest_metrics, tickers, run_time)
    return (
        create_store(spark, data_dir).replace(catalog.TODAY_SNAPSHOT, snapshot_df).rows
    )


def price_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of each ticker's closing prices for the trailing month and quarter."""
    tickers = read_input(spark, data_dir, "tickers")
    arrays_df = snapshots.price_arrays(read_bars(spark, data_dir), tickers)
    return create_store(spark, data_dir).replace(catalog.PRICE_ARRAYS, arrays_df).rows


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of each ticker's total, week, month, quarter and year returns."""
    tickers = read_input(spark, data_dir, "tickers")
    returns_df = returns.period_returns(read_returns(spark, data_dir), tickers)
    return (
        create_store(spark, data_dir).replace(catalog.PERIOD_RETURNS, returns_df).rows
    )


def period_returns_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period returns with unlisted tickers pooled into one row, to validate a migration."""
    tickers = read_input(spark, data_dir, "tickers")
    return returns.compute_pooled_period_returns(read_returns(spark, data_dir), tickers)


def dividend_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted period returns with cash dividends reinvested."""
    bars = read_unpartitioned_bars(spark, data_dir)
    actions = read_corporate_actions(spark, data_dir)
    adjusted = payouts.with_adjusted_returns(bars, actions)
    return returns.period_returns(adjusted, read_input(spark, data_dir, "tickers"))


def _create_refreshed_store(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> Store:
    store = create_store(spark, data_dir, catalog.PRICES)
    refresh(
        store,
        run_time,
        read_pages(spark, data_dir),
        read_input(spark, data_dir, "daily_feed"),
    )
    return store


def refresh_all(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly refresh and report on each of its seven tables."""
    return build_refresh_report(_create_refreshed_store(spark, data_dir, run_time))


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    as_of: date | None = None,
    months: int = CHART_MONTHS,
    ticker: str | None = None,
    sector: str | None = None,
) -> DataFrame:
    """Refresh a store, then read the dashboard's filter options, bars and indicators from it."""
    store = _create_refreshed_store(spark, data_dir, run_time)
    return serving.read_dashboard(
        store, as_of or run_time.date(), months, ticker, sector
    )


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    stop_after: str = "daily_returns",
) -> DataFrame:
    """Simulate an interrupted refresh, resume it from storage, and return the screener."""
    store = create_store(spark, data_dir, catalog.PRICES)
    pages = read_pages(spark, data_dir)
    feed = read_input(spark, data_dir, "daily_feed")
    refresh(store, run_time, pages, feed, steps=STEPS[: STEPS.index(stop_after) + 1])
    reopened_store = Store(spark, store.root)
    refresh(reopened_store, run_time, pages, feed, resume=True)
    return serving.read_screener(reopened_store)


def incremental_indicators(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally update returns and indicators for one daily load and return the new rows."""
    store = create_store(spark, data_dir, catalog.PRICES)
    for builder in derived.INCREMENTAL_BUILDERS.values():
        builder(store, run_time)
    feed = read_input(spark, data_dir, "daily_feed")
    loads.load_daily_prices(
        store, feed, read_input(spark, data_dir, "tickers"), run_time
    )
    new_returns = derived.extend_returns(store, run_time).rows
    new_indicators = derived.extend_indicators(store, run_time).rows
    return new_returns.join(new_indicators.drop("close"), ["ticker", "date"]).select(
        "ticker", "date", "close", "daily_return", *INDICATOR_COLUMNS
    )
