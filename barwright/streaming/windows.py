"""Event-time window aggregations over the live feed: bars, sector turnover and sessions.

A row is on time if it arrives within ``max_delay`` of its event time. This depends only on the
row, so results are independent of batch boundaries. Each window is written once, when the
watermark shows that no on-time row can still change it.

State is first keyed by ticker and event time, then aggregated in stages. This avoids skew by
spreading a hot ticker across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    session_window,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from barwright.defaults import INTRADAY_INTERVAL, MAX_DELAY
from barwright.functions.numbers import finite_or_null
from barwright.functions.times import seconds_in
from barwright.operators.bars import (
    get_latest_records,
    ohlcv_aggregates,
    nullify_non_finite_prices,
)
from barwright.operators.companies import sectors
from barwright.schemas import BAR_VALUES
from barwright.session import setting_unless_chosen
from barwright.sources import catalog
from barwright.sources.store import Store
from barwright.streaming.runner import append_stream

# Merges sessions within each partition before the shuffle by ticker.
_MERGE_SESSIONS_EARLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_IS_HEARTBEAT = (
    "row_id IS NULL AND ticker IS NULL AND datetime IS NULL AND close IS NULL"
)


def _to_spark_interval(duration: str) -> str:
    return f"{seconds_in(duration)} seconds"


def _reject_reason(max_delay: str) -> Column:
    delay_micros = "unix_micros(received_at) - unix_micros(datetime)"
    return expr(
        f"""CASE WHEN ticker IS NULL THEN 'ticker'
                 WHEN datetime IS NULL THEN 'datetime'
                 WHEN {delay_micros} > {seconds_in(max_delay) * 1_000_000} THEN 'late' END"""
    )


def filter_on_time_rows(feed: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Return on-time rows with non-null keys, watermarked by arrival time.

    With an event-time watermark, one future-dated row could close every open window. The watermark
    is instead derived from ``received_at``, on a branch that emits no rows. Only heartbeats and
    accepted rows advance it, excluding accepted rows whose arrival time is in the future. The
    extra second keeps rows that arrive exactly at the limit.
    """
    is_accepted = _reject_reason(max_delay).isNull()
    advances_watermark = expr(_IS_HEARTBEAT) | is_accepted & (
        col("received_at") <= current_timestamp()
    )
    arrivals = feed.filter(advances_watermark).selectExpr("received_at AS datetime")
    watermarked = arrivals.withWatermark(
        "datetime", f"{seconds_in(max_delay) + 1} seconds"
    )
    # Spark pushes filters below the watermark unless they reference the event-time column, which
    # would stall it here. Derive both the filter that empties this branch and its ticker from
    # that column to prevent the pushdown.
    empty_branch = watermarked.filter("datetime IS NULL").selectExpr(
        "datetime", "string(datetime) AS ticker"
    )
    return empty_branch.unionByName(feed.filter(is_accepted), allowMissingColumns=True)


def _deduplicate_in_window(rows: DataFrame, width: str, *values: str) -> DataFrame:
    """Keep the last row received per ticker and event time, emitted when its ``window`` closes."""
    windowed = rows.select(
        "ticker",
        window("datetime", _to_spark_interval(width)),
        unix_micros("datetime").alias("time"),
        "row_id",
        *values,
    )
    return get_latest_records(windowed, ["ticker", "window", "time"], "row_id")


def stream_interval_bars(
    store: Store,
    feed: DataFrame,
    interval: str = INTRADAY_INTERVAL,
    max_delay: str = MAX_DELAY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write final bars with on-time corrections applied, and quarantine late and null-key rows."""
    deduplicated = nullify_non_finite_prices(
        _deduplicate_in_window(
            filter_on_time_rows(feed, max_delay), interval, *BAR_VALUES
        )
    )
    bars = (
        deduplicated.groupBy("ticker", "window")
        .agg(*ohlcv_aggregates("time"), expr("count(*) AS bar_count"))
        .selectExpr("ticker", "window.start AS bucket_start", *BAR_VALUES, "bar_count")
    )
    rejected = feed.withColumn("reject_reason", _reject_reason(max_delay)).filter(
        f"reject_reason IS NOT NULL AND NOT ({_IS_HEARTBEAT})"
    )
    return [
        append_stream(bars, store, catalog.LIVE_BARS, every),
        append_stream(rejected, store, catalog.LATE_FEED_ROWS, every),
    ]


def stream_sector_turnover(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    length: str = "1h",
    slide: str = "15m",
    max_delay: str = MAX_DELAY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write each sector's traded value over sliding windows.

    Rows are pre-aggregated per ticker and slide interval, so only the partial sums are joined to
    the company table and expanded into overlapping windows.
    """
    if seconds_in(length) % seconds_in(slide):
        raise ValueError("the window length must be a multiple of the slide")
    deduplicated = _deduplicate_in_window(
        filter_on_time_rows(feed, max_delay), slide, "close", "volume"
    )
    partial_sums = (
        deduplicated.filter(finite_or_null("close").isNotNull() & (col("volume") > 0))
        .groupBy("ticker", "window")
        .agg(
            expr("count(*) AS bar_count"),
            expr("sum(volume) AS volume"),
            expr("sum(close * volume) AS turnover"),
        )
    )
    measures = ("bar_count", "volume", "turnover")
    sector_turnover = (
        partial_sums.join(sectors(tickers), "ticker")
        .groupBy(
            "sector",
            window("window", _to_spark_interval(length), _to_spark_interval(slide)),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .selectExpr("sector", "window.start AS window_start", *measures)
    )
    return [append_stream(sector_turnover, store, catalog.SECTOR_TURNOVER, every)]


def stream_feed_sessions(
    store: Store,
    feed: DataFrame,
    gap: str = "15m",
    max_delay: str = MAX_DELAY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write each ticker's session windows. Inactivity longer than ``gap`` ends a session."""
    sessions = (
        filter_on_time_rows(feed, max_delay)
        .select("ticker", "datetime")
        .dropDuplicates()
        .groupBy("ticker", session_window("datetime", _to_spark_interval(gap)))
        .agg(
            expr("min(datetime) AS first_at"),
            expr("max(datetime) AS last_at"),
            expr("count(*) AS bar_count"),
        )
        .drop("session_window")
    )
    with setting_unless_chosen(feed.sparkSession, _MERGE_SESSIONS_EARLY, "true"):
        return [append_stream(sessions, store, catalog.FEED_SESSIONS, every)]
