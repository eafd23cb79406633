"""Total returns adjusted for dividends and splits, and a strategy backtest based on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, product, when

from barwright.defaults import TOLERANCE
from barwright.functions.numbers import finite_or_null, relative_change
from barwright.operators.bars import get_latest_records
from barwright.operators.indicators import with_bands
from barwright.operators.windows import (
    full_history_window,
    expanding_window,
    repartition_by_ticker,
    next_bar_value,
    previous,
)


def get_effective_corporate_actions(announcements: DataFrame) -> DataFrame:
    """Return the latest announced ``dividend`` or ``split`` for each ticker and ex-``date``.

    An action is treated as cancelled if its latest announcement has no positive amount.
    """
    valid = announcements.filter("kind IN ('dividend', 'split')").dropna(
        subset=["ticker", "ex_date"]
    )
    latest = get_latest_records(
        valid, ["ticker", "ex_date", "kind"], "action_id"
    ).filter(finite_or_null("amount") > 0)
    amount_exprs = (
        f"if(kind = '{kind}', amount, NULL) AS {kind}" for kind in ("dividend", "split")
    )
    return latest.selectExpr("ticker", "ex_date AS date", *amount_exprs)


def with_holding_value(
    bars: DataFrame, actions: DataFrame, counted: str = "true"
) -> DataFrame:
    """Add ``worth``, the value of one share held since the previous bar, including dividends.

    An action applies to the first bar on or after its date that satisfies ``counted``; other bars
    get a null ``worth``. Actions are unioned into each ticker's history to avoid a range join.
    """
    flagged_bars = bars.selectExpr("*", f"coalesce({counted}, false) AS _counted")
    timeline = repartition_by_ticker(
        flagged_bars.unionByName(actions, allowMissingColumns=True)
    )
    preceding_frame = "ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # The frame includes all rows with the same date, so a split applies before a same-day dividend.
    holding_window = Window.partitionBy("ticker", "_bar").orderBy("date")
    dividend_cash = coalesce(
        F.sum(expr("dividend * _shares")).over(holding_window), lit(0)
    )
    return (
        timeline.selectExpr(
            "*",
            f"count_if(_counted) OVER (PARTITION BY ticker {preceding_frame}) AS _bar",
        )
        .withColumn("_shares", coalesce(product("split").over(holding_window), lit(1)))
        .withColumn(
            "worth", when(col("_counted"), expr("close * _shares") + dividend_cash)
        )
        .filter("_counted IS NOT NULL")
        .select(*bars.columns, "worth")
    )


def with_adjusted_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add a ``daily_return`` adjusted for dividends and splits."""
    adjusted_return = relative_change("worth", previous("close"))
    return (
        with_holding_value(bars, actions)
        .withColumn("daily_return", adjusted_return)
        .drop("worth")
    )


def backtest_channel_strategy(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Backtest buying after a close above the Keltner channel and selling after one below it.

    A signal is filled at the next positive close. ``trade_return`` reinvests dividends, and open
    trades are marked to the last positive close. All steps share one shuffle by ticker.
    """
    side_expr = f"""CASE WHEN close - upper > {TOLERANCE} THEN 'buy'
                    WHEN lower - close > {TOLERANCE} THEN 'sell' END"""
    window_clause = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
    log_return_expr = f"ln(worth / lag(if(close > 0, close, NULL)) {window_clause})"
    fill_expr = f"lead(if(close > 0, struct(date, close, grown), NULL)) {window_clause}"
    signals = (
        with_bands(with_holding_value(bars, actions, counted="close > 0"))
        .withColumns({"upper": previous("kc_upper"), "lower": previous("kc_lower")})
        .withColumns(
            {"side": expr(side_expr), "growth": coalesce(expr(log_return_expr), lit(0))}
        )
        .withColumn("grown", F.sum("growth").over(expanding_window()))
        .withColumns(
            {
                "fill": expr(fill_expr),
                "grown_at_end": last("grown").over(full_history_window()),
            }
        )
        .filter("side IS NOT NULL")
    )
    # Drop consecutive duplicate signals so that orders alternate between buy and sell.
    orders = signals.withColumn("before", previous("side")).filter(
        "NOT side <=> before"
    )
    trades = orders.withColumn("exit", next_bar_value("fill")).filter(
        "side = 'buy' AND fill IS NOT NULL"
    )
    return trades.selectExpr(
        "ticker",
        "date AS signal_date",
        "fill.date AS entry_date",
        "fill.close AS entry_price",
        "exit.date AS exit_date",
        "exit.close AS exit_price",
        "expm1(coalesce(exit.grown, grown_at_end) - fill.grown) AS trade_return",
    )
