"""Feed statistics for sizing and tuning downstream jobs.

Every row with a ticker and a timestamp is counted, including duplicates. All aggregates are
mergeable, so high-volume tickers are partially aggregated within each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from barwright.defaults import MAX_DELAY, QUANTILE_ACCURACY
from barwright.functions.times import bucket_start, seconds_in, utc_date
from barwright.operators.bars import drop_null_keys

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def feed_delay_quantiles(feed: DataFrame, late_threshold: str = MAX_DELAY) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of arrival delay (seconds) per ticker."""
    delays = drop_null_keys(feed).selectExpr(
        "ticker", "(unix_micros(received_at) - unix_micros(datetime)) / 1e6 AS delay"
    )
    summary = delays.groupBy("ticker").agg(
        expr("count(*) AS row_count"),
        expr(f"count_if(delay > {seconds_in(late_threshold)}) AS late_count"),
        percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        expr("max(delay) AS max_delay"),
    )
    return summary.selectExpr(
        "ticker",
        "row_count",
        "late_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p95",
        "quantiles[2] AS p99",
        "max_delay",
    )


def active_ticker_counts(feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct tickers per UTC hour, per day and overall.

    HyperLogLog sketches are built once per hour, then merged for the daily and overall counts.
    """
    sketch = hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS)
    hourly_sketches = (
        drop_null_keys(feed)
        .groupBy(bucket_start("datetime", "1h").alias("hour"))
        .agg(expr("count(*) AS row_count"), sketch.alias("sketch"))
    )
    period_sketches = hourly_sketches.withColumn(
        "day", bucket_start("hour", "1d")
    ).selectExpr(
        "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (period, period_start)",
        "row_count",
        "sketch",
    )
    return period_sketches.groupBy("period", "period_start").agg(
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS ticker_estimate"),
    )


def find_heavy_hitters(feed: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the tickers that account for at least ``1 / one_in`` of a UTC day's rows.

    Aggregating by day and ticker reduces the data enough to use exact counts.
    """
    ticker_counts = (
        drop_null_keys(feed)
        .groupBy(utc_date("datetime").alias("date"), "ticker")
        .agg(expr("count(*) AS row_estimate"))
    )
    # Safe to broadcast: one row per calendar day.
    daily_totals = broadcast(
        ticker_counts.groupBy("date").agg(expr("sum(row_estimate) AS day_rows"))
    )
    heavy_hitters = ticker_counts.join(daily_totals, "date").filter(
        f"row_estimate * {one_in} >= day_rows"
    )
    return heavy_hitters.select("date", "ticker", "day_rows", "row_estimate")
