"""Data quality checks on stored bars: invalid values, gaps, and intraday/daily reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, datediff, expr, lit

from barwright.defaults import TOLERANCE
from barwright.functions.numbers import finite_or_null
from barwright.functions.times import utc_date
from barwright.operators.bars import (
    deduplicate_daily_bars,
    get_latest_records,
    ohlcv_aggregates,
)
from barwright.operators.companies import get_ticker_universe
from barwright.operators.skew import join_lookup
from barwright.operators.windows import previous
from barwright.schemas import BAR_VALUES, DAILY_KEY

# SQL predicates that flag a stored row as invalid. A comparison with null is not a violation.
RULES = {
    "null": " OR ".join(f"{name} IS NULL" for name in BAR_VALUES),
    "non_positive": "least(open, high, low, close) <= 0",
    "inverted": "high < low",
    "outside": "greatest(open, close) > high OR least(open, close) < low",
}

# Tolerance for matching intraday and daily closes, relative to the daily close.
CLOSE_TOLERANCE = 0.005


def audit_bar_quality(prices: DataFrame, tickers: DataFrame, as_of: date) -> DataFrame:
    """Report duplicate and invalid row counts and staleness for every stored or listed ticker."""
    violation_counts = [
        count_if(expr(rule)).alias(f"{name}_rows") for name, rule in RULES.items()
    ]
    # The set of distinct dates is bounded by the calendar, so one partial aggregation is enough.
    counts = prices.groupBy("ticker").agg(
        expr("count(*) AS row_count"),
        expr("count(*) - size(collect_set(date)) AS surplus_rows"),
        *violation_counts,
        datediff(lit(as_of), F.max("date")).alias("days_stale"),
    )
    listed_tickers = get_ticker_universe(tickers).withColumn("is_listed", lit(True))
    count_cols = ["row_count", "surplus_rows", *(f"{name}_rows" for name in RULES)]
    return listed_tickers.join(counts, "ticker", "full").fillna(
        {"is_listed": False, **dict.fromkeys(count_cols, 0)}
    )


def faulty_bars(prices: DataFrame) -> DataFrame:
    """Return each distinct row that violates a rule, with its ``copies`` and ``broken_rules``.

    In addition to ``RULES``, a row is ``repeated`` if it has exact duplicates and ``superseded``
    if its ticker and date were reloaded later.
    """
    distinct_rows = prices.groupBy(*prices.columns).agg(expr("count(*) AS copies"))
    load_times = prices.groupBy(*DAILY_KEY).agg(
        expr("max(updated) AS last_load"), expr("min(updated) AS first_load")
    )
    reloaded_keys = load_times.filter("first_load < last_load").drop("first_load")
    distinct_rows = join_lookup(
        distinct_rows, reloaded_keys, DAILY_KEY, "left", spread_by="updated"
    )
    rules = RULES | {"repeated": "copies > 1", "superseded": "updated < last_load"}
    violation_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in rules.items()
    )
    return distinct_rows.filter(" OR ".join(rules.values())).selectExpr(
        *prices.columns,
        "copies",
        f"array_compact(array({violation_exprs})) AS broken_rules",
    )


def find_missing_sessions(prices: DataFrame) -> DataFrame:
    """Find gaps of consecutive missing sessions within each ticker's history.

    A session is a date on which any ticker has a row. The session table has at most one row
    per calendar day, so it is numbered in one task and broadcast.
    """
    sessions = (
        prices.select("date")
        .distinct()
        .selectExpr(
            "date",
            "row_number() OVER (ORDER BY date) AS session",
            "lag(date) OVER (ORDER BY date) AS session_before",
            "lead(date) OVER (ORDER BY date) AS session_after",
        )
    )
    ticker_sessions = (
        deduplicate_daily_bars(prices)
        .select(*DAILY_KEY)
        .join(broadcast(sessions), "date")
    )
    gaps = ticker_sessions.select(
        "ticker",
        previous("session_after").alias("gap_start"),
        col("session_before").alias("gap_end"),
        (col("session") - previous("session") - 1)
        .cast("bigint")
        .alias("session_count"),
    )
    return gaps.filter("session_count > 0")


def reconcile_intraday_with_daily(
    intraday_bars: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare each UTC day's intraday bars with the stored daily bar."""
    intraday_rollup = (
        intraday_bars.groupBy("ticker", utc_date("datetime").alias("date"))
        .agg(expr("count(*) AS bar_count"), *ohlcv_aggregates("datetime"))
        .selectExpr(
            *DAILY_KEY,
            "bar_count",
            "close AS intraday_close",
            "volume AS intraday_volume",
        )
    )
    # The daily store holds years of history, so filter to dates with intraday bars before shuffling.
    overlapping_prices = prices.join(
        broadcast(intraday_rollup.select("date").distinct()), "date", "left_semi"
    )
    daily_bars = get_latest_records(overlapping_prices, DAILY_KEY, "updated").select(
        *DAILY_KEY,
        finite_or_null("close").alias("daily_close"),
        col("volume").alias("daily_volume"),
        "updated",
    )
    status_expr = f"""CASE
        WHEN updated IS NULL THEN 'no_daily'
        WHEN intraday_close IS NULL OR daily_close IS NULL THEN 'unknown'
        WHEN abs(intraday_close - daily_close) <= {CLOSE_TOLERANCE} * abs(daily_close) + {TOLERANCE}
        THEN 'match' ELSE 'mismatch' END"""
    joined = intraday_rollup.join(daily_bars, list(DAILY_KEY), "left")
    return joined.withColumn("status", expr(status_expr)).drop("updated")
