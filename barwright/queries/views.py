"""Screener, stock chart and sector chart queries, computed directly from the prices table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import CHART_MONTHS
from barwright.operators import views
from barwright.operators.bars import get_latest_records
from barwright.operators.indicators import with_bands, with_indicators
from barwright.operators.returns import period_returns
from barwright.operators.snapshots import compute_latest_metrics
from barwright.queries.common import AS_OF, read_bars, read_returns
from barwright.schemas import DAILY_KEY
from barwright.sources.inputs import read_input
from barwright.sources.scratch import checkpoint

# Default ticker for single-ticker queries.
FEATURED_TICKER = "ZYQVA"


def _build_screener_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = compute_latest_metrics(read_returns(spark, data_dir))
    return views.build_screener_from_metrics(
        metrics_df, read_input(spark, data_dir, "tickers")
    )


def _read_ticker_bars(spark: SparkSession, data_dir: str, ticker: str) -> DataFrame:
    prices_df = views.filter_ticker(read_input(spark, data_dir, "prices"), ticker)
    return get_latest_records(prices_df, DAILY_KEY, "updated")


def screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, returns, average true range and 52-week position, sorted by ticker."""
    # The sort samples its input first, so checkpoint to avoid processing every history twice.
    return checkpoint(_build_screener_rows(spark, data_dir)).orderBy("ticker")


def screener_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank screener rows for every combination of sector filter and sort column."""
    return views.build_screener_rankings(_build_screener_rows(spark, data_dir))


def ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's summary metrics with gain/loss labels and the 52-week gauge."""
    return views.build_ticker_metrics(
        compute_latest_metrics(read_returns(spark, data_dir))
    )


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector and ticker filter options with their display order."""
    prices_df = read_input(spark, data_dir, "prices")
    return views.get_filter_options(prices_df, read_input(spark, data_dir, "tickers"))


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted mean returns per sector, ranked by one-month return."""
    tickers_df = read_input(spark, data_dir, "tickers")
    return views.compute_sector_returns(
        period_returns(read_returns(spark, data_dir), tickers_df), tickers_df
    )


def sectors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by ascending return within each period."""
    return views.rank_sectors_by_period(sector_returns(spark, data_dir))


def stock_detail(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = CHART_MONTHS
) -> DataFrame:
    """Return chart data for each ticker: recent bars with their bands and direction."""
    return views.build_stock_detail(
        with_bands(read_bars(spark, data_dir)), as_of, months
    )


def history_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = CHART_MONTHS
) -> DataFrame:
    """Report whether each ticker has bars and bands within the chart's date range."""
    return views.compute_history_coverage(
        with_bands(read_bars(spark, data_dir)), as_of, months
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = FEATURED_TICKER,
    as_of: date = AS_OF,
    months: int = CHART_MONTHS,
) -> DataFrame:
    """Return one ticker's recent daily bars, oldest first."""
    return views.get_price_history(
        _read_ticker_bars(spark, data_dir, ticker), ticker, as_of, months
    )


def indicator_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = FEATURED_TICKER,
    as_of: date = AS_OF,
    months: int = CHART_MONTHS,
) -> DataFrame:
    """Return one ticker's recent indicators, oldest first. Lookback windows use older bars too."""
    indicators_df = with_indicators(_read_ticker_bars(spark, data_dir, ticker))
    return views.get_indicator_history(indicators_df, ticker, as_of, months)
