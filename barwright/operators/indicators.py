"""Computes the 52-week range, average true range (ATR) and Keltner bands for each bar."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from barwright.defaults import ATR_BARS, BAND_WIDTH, YEAR_BARS
from barwright.functions.prices import keltner_bands, true_range
from barwright.operators.bars import with_updated_timestamp
from barwright.operators.windows import (
    RollingAggregate,
    last_bars,
    previous,
    with_rolling_aggregates,
)

INDICATOR_COLUMNS = ("high_52w", "low_52w", "atr", "kc_upper", "kc_lower")


def with_true_range(bars: DataFrame) -> DataFrame:
    """Add ``true_range``, which is null on a ticker's first bar."""
    return (
        bars.withColumn("_previous", previous("close"))
        .withColumn("true_range", true_range("_previous"))
        .drop("_previous")
    )


def with_bands(
    bars: DataFrame, atr_bars: int = ATR_BARS, width: float = BAND_WIDTH
) -> DataFrame:
    """Add ``atr``, a simple moving average of true range, and Keltner bands around the close."""
    atr = avg("true_range").over(last_bars(atr_bars))
    return (
        with_true_range(bars)
        .withColumn("atr", atr)
        .withColumns(keltner_bands(width=width))
    )


def with_52_week_range(bars: DataFrame, year_bars: int = YEAR_BARS) -> DataFrame:
    """Add ``high_52w`` and ``low_52w``, computed from the close rather than the high and low."""
    return with_rolling_aggregates(
        bars,
        {
            "high_52w": RollingAggregate("max", "close", year_bars),
            "low_52w": RollingAggregate("min", "close", year_bars),
        },
    )


def with_indicators(
    bars: DataFrame,
    atr_bars: int = ATR_BARS,
    year_bars: int = YEAR_BARS,
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Add all indicators, allowing partial windows.

    Nulls count towards the window size but are ignored by the aggregates.
    """
    return with_bands(with_52_week_range(bars, year_bars), atr_bars, width)


def build_indicator_table(bars: DataFrame, run_time: datetime) -> DataFrame:
    """Project the output of :func:`with_indicators` to the indicator table's schema."""
    return with_updated_timestamp(
        bars.select("ticker", "date", "close", *INDICATOR_COLUMNS), run_time
    )
