"""Numeric expressions that return null instead of raising when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, try_divide, when

from barwright.defaults import TOLERANCE
from barwright.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null; Spark sorts NaN and +inf above every valid price."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``(new - old) / old``, or null if ``old`` is zero."""
    old = as_column(old)
    return try_divide(as_column(new) - old, old)


def percent_of_range(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Scale a value so that ``low`` maps to 0 and ``high`` to 100, without clamping."""
    low = as_column(low)
    return try_divide(as_column(value) - low, as_column(high) - low) * 100


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, treating values within floating-point tolerance as ties."""
    value = as_column(value)
    return F.round(value + signum(value) * TOLERANCE, decimals)


def to_percent(fraction: ColumnOrName) -> Column:
    """Convert a fraction to a percentage rounded to two decimal places."""
    return round_half_away(as_column(fraction) * 100, 2)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to a range. Preserves nulls, unlike ``least`` and ``greatest``."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
