"""Deduplicates price rows into bars and resamples bars to coarser intervals."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, trunc

from barwright.functions.numbers import finite_or_null, relative_change
from barwright.functions.times import bucket_start, timestamp_literal, seconds_in
from barwright.schemas import BAR_VALUES, DAILY_KEY, INTRADAY_KEY, PRICE_COLUMNS
from barwright.sources.sizing import repartition_by_key


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], agg_func: str, version: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(
        *(
            expr(f"{agg_func}(`{name}`, {version}) AS `{name}`")
            for name in value_columns
        )
    )


def get_latest_records(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` (a SQL expression) per key, preserving nulls.

    This is an aggregation, so duplicates are combined map-side before the shuffle.
    """
    return _deduplicate_by_key(df, key, "max_by", version)


def get_earliest_records(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the row with the lowest ``version`` per key; see :func:`get_latest_records`."""
    return _deduplicate_by_key(df, key, "min_by", version)


def deduplicate_daily_bars(prices: DataFrame) -> DataFrame:
    """Return the most recently updated row for each ticker and date.

    Only duplicates can skew a ticker, so they are removed before any partitioning by ticker.
    Nearly all keys are distinct, so the rows are repartitioned first; otherwise the partial
    aggregation in each scan task would buffer its entire input.
    """
    return get_latest_records(
        repartition_by_key(prices, DAILY_KEY), DAILY_KEY, "updated"
    )


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null without dropping rows."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def intraday_bars(intraday: DataFrame) -> DataFrame:
    """Return the most recently updated stored row for each ticker and timestamp."""
    return nullify_non_finite_prices(
        get_latest_records(intraday, INTRADAY_KEY, "updated")
    )


def drop_null_keys(feed: DataFrame) -> DataFrame:
    """Drop feed rows with a null ticker or timestamp."""
    return feed.filter("ticker IS NOT NULL AND datetime IS NOT NULL")


def feed_bars(feed: DataFrame) -> DataFrame:
    """Return the last ingested feed row per ticker and timestamp, so corrections take effect."""
    valid_rows = drop_null_keys(feed).select(*INTRADAY_KEY, *BAR_VALUES, "row_id")
    return nullify_non_finite_prices(
        get_latest_records(valid_rows, INTRADAY_KEY, "row_id").drop("row_id")
    )


def with_updated_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the ``updated`` audit column to the run's timestamp."""
    return df.withColumn("updated", timestamp_literal(run_time))


def ohlcv_aggregates(order_by: str) -> list[Column]:
    """Build OHLCV aggregate expressions for bars ordered by ``order_by``, ignoring nulls."""
    return [
        expr(f"min_by(open, if(open IS NULL, NULL, {order_by})) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr(f"max_by(close, if(close IS NULL, NULL, {order_by})) AS close"),
        expr("sum(volume) AS volume"),
    ]


def roll_up(bars: DataFrame, interval: str) -> DataFrame:
    """Aggregate to one bar per ticker and clock-aligned bucket, labelled by ``bucket_start``."""
    bucket = bucket_start("datetime", interval).alias("bucket_start")
    return bars.groupBy("ticker", bucket).agg(
        *ohlcv_aggregates("datetime"), expr("count(*) AS bar_count")
    )


def interval_bars(
    bars: DataFrame, intervals: Sequence[str] = ("5m", "15m", "1h", "1d")
) -> DataFrame:
    """Resample bars to several intervals from one shared roll-up, so the input is read once."""
    base_bars = roll_up(bars, f"{math.gcd(*map(seconds_in, intervals))}s")
    buckets = [
        struct(
            lit(interval).alias("bar_interval"),
            bucket_start("bucket_start", interval).alias("bucket_start"),
        )
        for interval in intervals
    ]
    exploded = base_bars.select(
        "ticker",
        inline(array(*buckets)),
        col("bucket_start").alias("part_start"),
        *BAR_VALUES,
        "bar_count",
    )
    return exploded.groupBy("ticker", "bar_interval", "bucket_start").agg(
        *ohlcv_aggregates("part_start"), expr("sum(bar_count) AS bar_count")
    )


def resample_daily_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to calendar periods and add the period-over-period return."""
    buckets = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in periods
    ]
    resampled = (
        repartition_by_key(bars, ["ticker"])
        .select("*", inline(array(*buckets)))
        .groupBy("ticker", "period", "period_start")
        .agg(*ohlcv_aggregates("date"), expr("count(*) AS bar_count"))
    )
    previous_close = expr(
        "lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start)"
    )
    return resampled.withColumn(
        "period_return", relative_change("close", previous_close)
    )
