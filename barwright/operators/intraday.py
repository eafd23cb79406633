"""Intraday metrics.

Rows per ticker are not bounded by the calendar here: one ticker-day can hold a large share of the
feed. To handle this skew, each day is either pre-aggregated or distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    struct,
    unix_micros,
    unix_seconds,
)

from barwright.defaults import INTRADAY_INTERVAL
from barwright.functions.prices import channel_position, range_position
from barwright.functions.times import (
    SECONDS_PER_DAY,
    bucket_start,
    seconds_in,
    utc_date,
)
from barwright.operators.skew import (
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)
from barwright.schemas import DAILY_KEY

EXCHANGE_ZONE = "America/New_York"


def compute_running_vwap(bars: DataFrame) -> DataFrame:
    """Compute each bar's running volume, VWAP, high and low within its UTC day.

    Only bars with a non-null close and a positive volume contribute to the volume and VWAP.
    """
    weight = "if(close IS NOT NULL AND volume > 0, volume, 0)"
    aggregates = {
        "day_volume": RunningAggregate("sum", weight),
        "day_value": RunningAggregate("sum", f"close * {weight}"),
        "day_high": RunningAggregate("max", "high"),
        "day_low": RunningAggregate("min", "low"),
    }
    with_date = bars.withColumn("date", utc_date("datetime"))
    return with_running_aggregates(
        with_date, DAILY_KEY, "datetime", aggregates
    ).selectExpr(
        "ticker",
        "datetime",
        "day_volume",
        "try_divide(day_value, day_volume) AS vwap",
        "day_high",
        "day_low",
    )


def lookup_prior_daily_rows(lookup_keys: DataFrame, daily: DataFrame) -> DataFrame:
    """As-of join each ticker and date in ``lookup_keys`` to the last ``daily`` row before it.

    ``basis_date`` is the matched row's date. The keys are unioned with the ticker's history and
    forward-filled, so the cost is linear however stale the matched row is.
    """
    value_columns = [name for name in daily.columns if name not in DAILY_KEY]
    basis = struct(col("date").alias("basis_date"), *value_columns)
    timeline = daily.select(*DAILY_KEY, basis.alias("basis")).unionByName(
        lookup_keys.select(*DAILY_KEY).distinct(), allowMissingColumns=True
    )
    prior_row = expr(
        """last(basis, true) OVER (PARTITION BY ticker ORDER BY date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    )
    lookup_rows = timeline.withColumn("known", prior_row).filter("basis IS NULL")
    return lookup_rows.select(*DAILY_KEY, "known.*")


def with_prior_day(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Add each intraday row's UTC ``date`` and join the last daily row before that date."""
    with_date = intraday.withColumn("date", utc_date("datetime"))
    return join_lookup(
        with_date,
        lookup_prior_daily_rows(with_date, daily),
        DAILY_KEY,
        "left",
        spread_by="datetime",
    )


def compute_channel_position(bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute each bar's position in the last Keltner channel and 52-week range before its day."""
    levels = indicators.select(
        *DAILY_KEY, "kc_upper", "kc_lower", "high_52w", "low_52w"
    )
    return with_prior_day(bars.select("ticker", "datetime", "close"), levels).select(
        "ticker",
        "datetime",
        "close",
        "basis_date",
        channel_position().alias("kc_pos"),
        range_position().alias("c52w_range"),
    )


def compute_volume_profile(
    bars: DataFrame, timezone: str = EXCHANGE_ZONE, interval: str = "30m"
) -> DataFrame:
    """Compute each ticker's volume distribution by time of day in the exchange's time zone."""
    local_time = from_utc_timestamp("datetime", timezone)
    second_of_day = pmod(
        unix_seconds(bucket_start(local_time, interval)), lit(SECONDS_PER_DAY)
    )
    slot_volumes = (
        bars.filter("volume > 0")
        .groupBy("ticker", second_of_day.alias("second"))
        .agg(
            F.sum("volume").alias("volume"),
            count_distinct(utc_date(local_time)).alias("day_count"),
        )
    )
    return slot_volumes.selectExpr(
        "ticker",
        "format_string('%02d:%02d', second DIV 3600, second % 3600 DIV 60) AS slot",
        "volume",
        "day_count",
        "volume / sum(volume) OVER (PARTITION BY ticker) AS volume_share",
    )


def fill_intraday_gaps(bars: DataFrame, interval: str = INTRADAY_INTERVAL) -> DataFrame:
    """Resample each ticker's UTC day to a regular grid from its first bar, forward-filling closes.

    A bar between two grid points only supplies a close to the later one. Bars are first aggregated
    to one row per grid point, so a window partition never exceeds one day's grid.
    """
    step_micros = seconds_in(interval) * 1_000_000
    with_date = bars.select(
        "ticker",
        utc_date("datetime").alias("date"),
        unix_micros("datetime").alias("time"),
        "close",
        "volume",
    )
    start_times = with_date.groupBy(*DAILY_KEY).agg(F.min("time").alias("start"))
    grid_points = (
        join_lookup(with_date, start_times, DAILY_KEY, "inner", spread_by="time")
        .withColumn("point", expr(f"time + pmod(start - time, {step_micros})"))
        .groupBy(*DAILY_KEY, "point")
        .agg(
            expr("max_by(close, time) FILTER (WHERE close IS NOT NULL) AS close"),
            expr("max(volume) FILTER (WHERE time = point) AS volume"),
            expr("bool_or(time = point) AS has_bar"),
        )
    )
    day_window = "PARTITION BY ticker, date ORDER BY point"
    forward_filled = grid_points.withColumns(
        {
            "close": expr(f"last(close, true) OVER ({day_window})"),
            "until": expr(f"lead(point) OVER ({day_window}) - {step_micros}"),
        }
    )
    # Drop the final grid point if no bar falls exactly on it, as it is past the day's last bar.
    grid = forward_filled.filter("has_bar OR until IS NOT NULL").withColumn(
        "time",
        expr(f"explode(sequence(point, coalesce(until, point), {step_micros}L))"),
    )
    return grid.selectExpr(
        "ticker",
        "timestamp_micros(time) AS datetime",
        "close",
        "if(has_bar AND time = point, volume, 0) AS volume",
        "NOT (has_bar AND time = point) AS is_filled",
    )
