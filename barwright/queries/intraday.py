"""Intraday queries: rollups, running metrics and feed statistics."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import bars, intraday, traffic
from barwright.operators.companies import filter_by_tickers
from barwright.operators.indicators import with_indicators
from barwright.queries.common import read_bars
from barwright.sources.inputs import read_input


def interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the intraday feed to 5-minute, 15-minute, hourly and daily bars."""
    return bars.interval_bars(
        bars.feed_bars(read_input(spark, data_dir, "intraday_feed"))
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed bar with the day's running VWAP, volume, high and low."""
    feed = read_input(spark, data_dir, "intraday_feed")
    return intraday.compute_running_vwap(bars.feed_bars(feed))


def intraday_channel_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed bar's position in the Keltner channel and 52-week range.

    Uses only indicators available before the start of the bar's trading day.
    """
    feed = read_input(spark, data_dir, "intraday_feed")
    indicators = with_indicators(filter_by_tickers(read_bars(spark, data_dir), feed))
    return intraday.compute_channel_position(bars.feed_bars(feed), indicators)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume distribution over 30-minute buckets in exchange local time."""
    feed = read_input(spark, data_dir, "intraday_feed")
    return intraday.compute_volume_profile(bars.feed_bars(feed))


def fill_intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the stored intraday bars on a 5-minute grid by forward-filling the close."""
    stored_bars = read_input(spark, data_dir, "intraday")
    return intraday.fill_intraday_gaps(bars.intraday_bars(stored_bars))


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per ticker, for tuning streaming watermarks."""
    return traffic.feed_delay_quantiles(read_input(spark, data_dir, "intraday_feed"))


def active_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's approximate distinct ticker counts per hour, per day and overall."""
    return traffic.active_ticker_counts(read_input(spark, data_dir, "intraday_feed"))


def heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that account for at least 0.5% of a day's feed rows."""
    return traffic.find_heavy_hitters(read_input(spark, data_dir, "intraday_feed"))
