"""Date and time helpers that are independent of the session time zone."""

import re
from datetime import UTC, date, datetime, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from barwright.functions import ColumnOrName

SECONDS_PER_DAY = 86_400

# Unit suffixes that quote feeds use for bar intervals and lookback periods, e.g. "5m" or "1mo".
_FIXED_UNITS = {
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
    "wk": "weeks",
}
_CALENDAR_UNITS = {"mo": "months", "y": "years"}


def _parse_time_span(text: str, units: dict[str, str]) -> dict[str, int]:
    match = re.fullmatch(r"([1-9][0-9]*)([a-z]+)", text)
    if not match or match[2] not in units:
        raise ValueError(
            f"{text!r} is not a positive number followed by one of {list(units)}"
        )
    return {units[match[2]]: int(match[1])}


def parse_duration(text: str) -> timedelta:
    """Parse a duration string such as ``"5m"``, ``"1h"`` or ``"1d"``."""
    return timedelta(**_parse_time_span(text, _FIXED_UNITS))


def seconds_in(text: str) -> int:
    """Convert a duration string to whole seconds."""
    return int(parse_duration(text).total_seconds())


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def period_start(end: datetime, period: str) -> datetime:
    """Return the start of a lookback period such as ``"7d"`` or ``"1mo"``."""
    return to_utc(end) - relativedelta(
        **_parse_time_span(period, _FIXED_UNITS | _CALENDAR_UNITS)
    )


def subtract_months(base_date: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of a shorter month."""
    return base_date - relativedelta(months=months)


def timestamp_literal(value: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return lit(to_utc(value))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def bucket_start(timestamp: ColumnOrName, interval: str) -> Column:
    """Floor a timestamp to the start of its bucket, aligned to the Unix epoch (midnight UTC)."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(seconds_in(interval))))
