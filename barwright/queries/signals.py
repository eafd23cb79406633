"""Signals and risk measures computed from each ticker's daily history."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import bars, payouts, recurrences, signals, snapshots
from barwright.queries.common import (
    read_corporate_actions,
    read_bars,
    read_returns,
    read_unpartitioned_bars,
)


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars with period returns."""
    return bars.resample_daily_bars(read_bars(spark, data_dir))


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots of the screener metrics as of each month end."""
    return snapshots.build_month_end_snapshots(read_returns(spark, data_dir))


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closes outside the previous bar's Keltner channel or 52-week range."""
    return signals.detect_channel_breakouts(read_bars(spark, data_dir))


def channel_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the channel breakout strategy, reporting each trade's return including dividends."""
    daily_bars = read_unpartitioned_bars(spark, data_dir)
    corporate_actions = read_corporate_actions(spark, data_dir)
    return payouts.backtest_channel_strategy(daily_bars, corporate_actions)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date, if any."""
    return signals.max_drawdown(read_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility over the trailing month and quarter for each bar."""
    return signals.compute_rolling_volatility(read_returns(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers between each ticker's 50-bar and 200-bar moving averages of the close."""
    return signals.detect_moving_average_crossovers(read_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a ticker's volume exceeds three times its trailing median."""
    return signals.detect_volume_spikes(read_bars(spark, data_dir))


def smoothed_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard Keltner channel around an exponential moving average of the close."""
    return recurrences.compute_smoothed_channel(read_bars(spark, data_dir))


def atr_trailing_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trend direction and ATR trailing stop from the Keltner bands."""
    return recurrences.compute_atr_trailing_stop(read_bars(spark, data_dir))
