"""Strict parsers for feed strings. Each returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    rpad,
    split,
    substring,
    substring_index,
    translate,
    when,
)

from barwright.functions.numbers import finite_or_null

# Valid feed formats. Spark's casts alone would also accept "inf", "1f", "0x1p3" or "2025-3".
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
_MISSING_NUMBER_PATTERN = r"\A(?i:nan)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_OPTIONAL_TIME_PATTERN = _DATE_PATTERN + r"(\z|[ T])"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

_BIGINT_LIMIT = 2.0**63


def is_missing_number(text: Column) -> Column:
    """Check for a missing value: null, an empty string or NaN (case-insensitive)."""
    return text.isNull() | text.rlike(_MISSING_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero. Returns null on overflow.

    Truncation is done on the string, because a double loses precision for large integers.
    """
    magnitude = F.abs(text.try_cast("double"))
    parts = split(lower(text), "e")
    mantissa = get(parts, 0)
    exponent = coalesce(get(parts, 1).try_cast("int"), lit(0))
    decimal_pos = length(substring_index(mantissa, ".", 1)) + exponent
    digits = concat(
        rpad(translate(mantissa, ".", ""), decimal_pos, lit("0")), lit(".0")
    )
    integer_part = digits.try_cast("decimal(20, 0)").try_cast("bigint")
    truncated = when(magnitude < 1, 0).when(magnitude <= _BIGINT_LIMIT, integer_part)
    return when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN), truncated
    )


def truncate_to_whole(value: Column) -> Column:
    """Truncate a double toward zero. Returns null if it is not finite or overflows a bigint."""
    return when(value < _BIGINT_LIMIT, value.try_cast("bigint"))


def parse_day(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` as the exchange-local date, with no time zone conversion."""
    return when(
        text.rlike(_DATE_OPTIONAL_TIME_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp. Values without a UTC offset are ambiguous and become null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def column_name(header: Column) -> Column:
    """Normalise a page header: replace hyphens and spaces with underscores, Symbol with Ticker."""
    return when(header == "Symbol", "Ticker").otherwise(translate(header, "- ", "__"))
