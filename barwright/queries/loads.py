"""Queries that load raw pages and feed rows into the company, daily and intraday tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import INTRADAY_INTERVAL, INTRADAY_PERIOD, POLL_LIMIT
from barwright.operators import companies, conform, marks
from barwright.plans import loads
from barwright.queries.common import AS_OF, RUN_TIME, create_store
from barwright.schemas import BAR_VALUES
from barwright.sources.catalog import INTRADAY, PRICES
from barwright.sources.inputs import read_input, read_pages


def load_tickers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the company table from the member-list pages and return the stored rows."""
    pages = read_pages(spark, data_dir)
    return loads.load_tickers(create_store(spark, data_dir), pages, run_time).rows


def load_daily_prices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append new daily bars for listed tickers to the prices table and return the appended rows."""
    feed = read_input(spark, data_dir, "daily_feed")
    tickers = read_input(spark, data_dir, "tickers")
    return loads.load_daily_prices(
        create_store(spark, data_dir, PRICES), feed, tickers, run_time
    ).rows


def load_intraday_prices(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    period: str = INTRADAY_PERIOD,
    limit: int | None = None,
) -> DataFrame:
    """Append new bars from the feed responses to the intraday table and return them.

    ``limit`` caps the number of tickers loaded from a rate-limited feed.
    """
    store = create_store(spark, data_dir, INTRADAY)
    responses = read_input(spark, data_dir, "intraday_responses")
    tickers = read_input(spark, data_dir, "tickers")
    polled_tickers = (
        companies.get_limited_universe(tickers, limit) if limit else tickers
    )
    return loads.load_intraday_prices(
        store, responses, polled_tickers, run_time, period
    ).rows


def poll_intraday_prices(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Run the intraday load with a one-day lookback for daily polling."""
    return load_intraday_prices(spark, data_dir, run_time, "1d", limit)


def load_intraday_rollup(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    interval: str = INTRADAY_INTERVAL,
    period: str = INTRADAY_PERIOD,
) -> DataFrame:
    """Resample the feed, append new completed buckets to the intraday table and return them."""
    store = create_store(spark, data_dir, INTRADAY)
    feed = read_input(spark, data_dir, "intraday_feed")
    tickers = read_input(spark, data_dir, "tickers")
    return loads.load_intraday_rollup(
        store, feed, tickers, run_time, interval, period
    ).rows


def conform_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily feed row with its typed values or the reason it was quarantined."""
    feed = read_input(spark, data_dir, "daily_feed")
    validated_rows = loads.validate_daily_rows(create_store(spark, data_dir), feed)
    return validated_rows.select(
        "row_id", "ticker", "date", *BAR_VALUES, "reject_reason"
    )


def flatten_intraday_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested feed responses into typed bars and quarantine unparseable records."""
    responses = read_input(spark, data_dir, "intraday_responses")
    return loads.validate_responses(create_store(spark, data_dir), responses).drop(
        "fetched_at"
    )


def fetch_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the start date for fetching each listed ticker's daily bars."""
    high_water_marks = marks.compute_high_water_marks(
        read_input(spark, data_dir, "prices"), "date"
    )
    return marks.build_fetch_plan(
        read_input(spark, data_dir, "tickers"), high_water_marks, as_of
    )


def delivery_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dry-run the daily load and count each delivery's rows by outcome (loaded or skip reason)."""
    conformed_rows = conform.conform_daily_bars(
        read_input(spark, data_dir, "daily_feed")
    )
    return marks.build_delivery_report(
        conformed_rows, fetch_plan(spark, data_dir, as_of)
    )


def limited_universe(
    spark: SparkSession, data_dir: str, limit: int = POLL_LIMIT
) -> DataFrame:
    """Return the tickers covered by a rate-limited intraday poll, with their high-water marks."""
    polled_tickers = companies.get_limited_universe(
        read_input(spark, data_dir, "tickers"), limit
    )
    high_water_marks = marks.compute_high_water_marks(
        read_input(spark, data_dir, "intraday"), "datetime"
    )
    return polled_tickers.join(high_water_marks, "ticker", "left")
