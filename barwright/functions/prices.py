"""Row-level expressions for price bars and returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, nanvl, when

from barwright.defaults import BAND_WIDTH
from barwright.functions import ColumnOrName, as_column
from barwright.functions.numbers import clamp, percent_of_range


def true_range(previous_close: ColumnOrName) -> Column:
    """Return the high-low range extended to the previous close, or null if any input is null."""
    high = col("high")
    low = col("low")
    previous = as_column(previous_close)
    bar_range = high - low
    max_range = greatest(bar_range, F.abs(high - previous), F.abs(low - previous))
    return when(bar_range.isNotNull() & previous.isNotNull(), max_range)


def keltner_bands(
    middle: ColumnOrName = "close", atr: ColumnOrName = "atr", width: float = BAND_WIDTH
) -> dict[str, Column]:
    """Return the upper and lower Keltner bands, ``width`` ATRs above and below ``middle``."""
    middle = as_column(middle)
    band_offset = as_column(atr) * width
    return {"kc_upper": middle + band_offset, "kc_lower": middle - band_offset}


def range_position() -> Column:
    """Return the close's position in its 52-week range as a percentage."""
    return percent_of_range("close", "low_52w", "high_52w")


def channel_position() -> Column:
    """Return the close's position in the Keltner channel as a percentage (50 at the middle)."""
    return percent_of_range("close", "kc_lower", "kc_upper")


def to_log_return(simple_return: ColumnOrName) -> Column:
    """Compute the log return ``ln(1 + return)``, which can be summed in any order without overflow.

    A 100% loss maps to negative infinity and a larger loss to NaN. Both propagate through a sum,
    whereas the null that Spark's logarithm returns would be ignored and hide the loss.
    """
    value = as_column(simple_return)
    return (
        when(value > -1, log1p(value))
        .when(value == -1, -math.inf)
        .when(value < -1, math.nan)
    )


def to_simple_return(total_log_return: ColumnOrName) -> Column:
    """Convert a sum of :func:`to_log_return` to a simple return; null if any loss exceeded 100%."""
    return nanvl(expm1(total_log_return), lit(None))


def bar_direction() -> Column:
    """Return ``up`` if the bar closed at or above its open, otherwise ``down``; null if unknown."""
    is_up = col("close") >= col("open")
    return when(is_up, "up").when(~is_up, "down")


def return_direction(value: ColumnOrName, zero_is_gain: bool = False) -> Column:
    """Label a return as ``gain`` or ``loss``, preserving nulls."""
    value = as_column(value)
    is_gain = value >= 0 if zero_is_gain else value > 0
    return when(is_gain, "gain").when(~is_gain, "loss")


def range_gauge(position_pct: ColumnOrName) -> Column:
    """Clamp a percentage to 0-100 and cast it to an integer for display in a progress bar."""
    return clamp(position_pct, 0, 100).cast("int")
