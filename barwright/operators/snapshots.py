"""Per-ticker metrics as of the latest bar or each month end."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct, trunc

from barwright.defaults import ARRAY_LENGTHS, ATR_BARS, HORIZONS, YEAR_BARS
from barwright.functions.prices import (
    channel_position,
    to_simple_return,
    keltner_bands,
    to_log_return,
    range_position,
)
from barwright.operators.bars import get_latest_records, with_updated_timestamp
from barwright.operators.companies import (
    get_attribute_names,
    profiles,
    with_company_attributes,
)
from barwright.operators.indicators import (
    INDICATOR_COLUMNS,
    with_indicators,
    with_true_range,
)
from barwright.operators.returns import (
    log_return_aggregates,
    period_return_columns,
    with_log_returns,
)
from barwright.operators.windows import (
    expanding_window,
    next_bar_value,
    get_last_n_bars,
    recency,
)
from barwright.schemas import BAR_VALUES

_LATEST_BAR_COLUMNS = ("date", *BAR_VALUES, "daily_return")


def get_latest_bar(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker, even if it is stale or its close is null."""
    return get_latest_records(bars, ["ticker"], "date")


def join_latest_indicators(latest_bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join each ticker's latest bar to the stored indicators for the same date.

    The indicators are reduced to one row per ticker first to avoid shuffling the full history.
    """
    latest_indicators = get_latest_bar(
        indicators.select("ticker", "date", *INDICATOR_COLUMNS)
    )
    return latest_bars.join(latest_indicators, ["ticker", "date"], "left")


def compute_latest_metrics(returns: DataFrame) -> DataFrame:
    """Compute each ticker's latest bar, indicators and period returns in one pass.

    Use this when no indicator table is stored. Only the latest bar's windows are evaluated.
    """
    ranked = with_log_returns(with_true_range(returns)).withColumn(
        "age", recency("date")
    )
    metrics = ranked.groupBy("ticker").agg(
        *(
            expr(f"max({name}) FILTER (WHERE age = 1) AS {name}")
            for name in _LATEST_BAR_COLUMNS
        ),
        expr(f"max(close) FILTER (WHERE age <= {YEAR_BARS}) AS high_52w"),
        expr(f"min(close) FILTER (WHERE age <= {YEAR_BARS}) AS low_52w"),
        expr(f"avg(true_range) FILTER (WHERE age <= {ATR_BARS}) AS atr"),
        *log_return_aggregates(),
    )
    return metrics.withColumns(keltner_bands()).select(
        "ticker", *_LATEST_BAR_COLUMNS, *INDICATOR_COLUMNS, *period_return_columns()
    )


def ticker_figures(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute each ticker's profile, latest bar, trailing closes and log return sums in one pass."""
    ranked = with_log_returns(returns).withColumn("age", recency("date"))
    max_length = max(ARRAY_LENGTHS.values())
    trailing_closes = (
        f"collect_list(struct(age, close)) FILTER (WHERE age <= {max_length})"
    )
    metrics = ranked.groupBy("ticker").agg(
        *(
            expr(f"max({name}) FILTER (WHERE age = 1) AS {name}")
            for name in _LATEST_BAR_COLUMNS
        ),
        expr(f"sort_array({trailing_closes}).close AS closes"),
        *log_return_aggregates(),
    )
    return _with_profile_struct(metrics, tickers).withColumn(
        "security", col("profile.security")
    )


def _with_profile_struct(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add all company attributes, nested in a struct to avoid column name collisions."""
    attribute_names = get_attribute_names(tickers)
    profile = struct(*(f"`{name}`" for name in attribute_names)).alias("profile")
    return df.join(
        profiles(tickers, *attribute_names).select("ticker", profile), "ticker", "left"
    )


def select_period_returns(metrics: DataFrame) -> DataFrame:
    """Select the period return table from the output of :func:`ticker_figures`."""
    with_returns = metrics.filter("total_growth IS NOT NULL")
    return with_returns.select("ticker", "security", *period_return_columns())


def select_price_arrays(
    metrics: DataFrame, lengths: Mapping[str, int] = ARRAY_LENGTHS
) -> DataFrame:
    """Select the price array table from each ticker's security name and trailing ``closes``."""
    arrays = [
        F.slice("closes", 1, size).alias(f"{name}_prices")
        for name, size in lengths.items()
    ]
    return metrics.select("ticker", "security", *arrays)


def build_snapshot(
    latest_bars: DataFrame, tickers: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the snapshot table: latest bar, company attributes, indicators and price positions."""
    return select_snapshot_columns(_with_profile_struct(latest_bars, tickers), run_time)


def select_snapshot_columns(enriched_bars: DataFrame, run_time: datetime) -> DataFrame:
    """Select the snapshot columns from latest bars enriched with ``profile`` and indicators."""
    snapshot = enriched_bars.select(
        "ticker",
        *_LATEST_BAR_COLUMNS,
        "profile.*",
        *INDICATOR_COLUMNS,
        range_position().alias("c52w_range"),
        channel_position().alias("kc_pos"),
    )
    return with_updated_timestamp(snapshot, run_time)


def collect_trailing_closes(bars: DataFrame, num_bars: int) -> DataFrame:
    """Collect each ticker's last ``num_bars`` closes, newest first, preserving nulls."""
    # collect_list drops nulls, so wrap each close in a struct to preserve them.
    closes = expr(
        "sort_array(collect_list(struct(date, close)), false).close AS closes"
    )
    return (
        get_last_n_bars(bars.select("ticker", "date", "close"), num_bars)
        .groupBy("ticker")
        .agg(closes)
    )


def price_arrays(
    bars: DataFrame, tickers: DataFrame, lengths: Mapping[str, int] = ARRAY_LENGTHS
) -> DataFrame:
    """Build the price array table: each ticker's name and its trailing closes for each length."""
    closes = collect_trailing_closes(bars, max(lengths.values()))
    return select_price_arrays(
        with_company_attributes(closes, tickers, "security"), lengths
    )


def build_month_end_snapshots(
    returns: DataFrame, horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Compute the screener metrics as of each ticker's last bar of every month.

    Horizons count non-null returns, which a window frame cannot express. Instead, each ticker's
    returns are collected into an array (at most one per day) and a slice is summed at month ends.
    """
    bars = with_indicators(returns).withColumns(
        {
            "growth": to_log_return("daily_return"),
            "c52w_range": range_position(),
            "known": count("daily_return").over(expanding_window()),
            "next_date": next_bar_value("date"),
        }
    )
    histories = bars.groupBy("ticker").agg(
        expr(
            "array_compact(sort_array(collect_list(struct(date, growth))).growth) AS growths"
        ),
        expr(
            """collect_list(struct(date, close, atr, c52w_range, int(known) AS known))
               FILTER (WHERE next_date IS NULL OR next_date > last_day(date)) AS month_ends"""
        ),
    )
    return histories.select("ticker", "growths", inline("month_ends")).select(
        "ticker",
        trunc("date", "month").alias("month_start"),
        "date",
        "close",
        "atr",
        "c52w_range",
        *(
            _compound_trailing_returns(horizon).alias(f"{name}_return")
            for name, horizon in horizons.items()
        ),
    )


def _compound_trailing_returns(horizon: int) -> Column:
    slice_expr = (
        f"slice(growths, greatest(known - {horizon}, 0) + 1, least(known, {horizon}))"
    )
    return to_simple_return(
        expr(f"if(known > 0, aggregate({slice_expr}, 0D, (sum, x) -> sum + x), NULL)")
    )
