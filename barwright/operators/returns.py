"""Daily returns, and returns compounded over trailing periods."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barwright.defaults import HORIZONS
from barwright.functions.numbers import relative_change
from barwright.functions.prices import to_simple_return, to_log_return
from barwright.operators.companies import profiles, with_company_attributes
from barwright.operators.windows import previous, recency


def daily_returns(bars: DataFrame) -> DataFrame:
    """Add each bar's ``daily_return`` relative to the previous bar's close.

    The return is null on a ticker's first bar, after a zero close, or if either close is missing.
    """
    return (
        bars.withColumn("_previous", previous("close"))
        .withColumn("daily_return", relative_change("close", "_previous"))
        .drop("_previous")
    )


def get_non_null_returns(returns: DataFrame) -> DataFrame:
    """Select ticker, date and daily return from the bars with a non-null return."""
    return returns.filter("daily_return IS NOT NULL").select(
        "ticker", "date", "daily_return"
    )


def collect_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect each ticker's non-null ``returns`` and their ``days`` into arrays, oldest first.

    Tickers with fewer than ``min_returns`` returns, or with constant returns, are excluded. Array
    length is bounded by the number of calendar days.
    """
    sorted_returns = expr(
        "sort_array(collect_list(struct(unix_date(date) AS day, daily_return)))"
    )
    series = (
        get_non_null_returns(returns)
        .groupBy("ticker")
        .agg(sorted_returns.alias("dated"))
    )
    return series.selectExpr(
        "ticker", "dated.day AS days", "dated.daily_return AS returns"
    ).filter(
        f"size(returns) >= {min_returns} AND array_min(returns) < array_max(returns)"
    )


def with_log_returns(returns: DataFrame) -> DataFrame:
    """Add the log return (``growth``) and its ``recency`` among the ticker's non-null returns."""
    return returns.withColumns(
        {"growth": to_log_return("daily_return"), "recency": recency("daily_return")}
    )


def log_return_aggregates(horizons: Mapping[str, int] = HORIZONS) -> list[Column]:
    """Build aggregates over :func:`with_log_returns`: ``total_growth`` and one sum per horizon."""
    horizon_sums = [
        expr(f"sum(growth) FILTER (WHERE recency <= {lookback}) AS {name}_growth")
        for name, lookback in horizons.items()
    ]
    return [expr("sum(growth) AS total_growth"), *horizon_sums]


def period_return_columns(horizons: Mapping[str, int] = HORIZONS) -> list[Column]:
    """Build columns that convert the sums from :func:`log_return_aggregates` to simple returns."""
    return [
        to_simple_return(f"{name}_growth").alias(f"{name}_return")
        for name in ("total", *horizons)
    ]


def _sum_log_returns_by_ticker(
    returns: DataFrame, horizons: Mapping[str, int]
) -> DataFrame:
    return (
        with_log_returns(get_non_null_returns(returns))
        .groupBy("ticker")
        .agg(*log_return_aggregates(horizons))
    )


def period_returns(
    returns: DataFrame, tickers: DataFrame, horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Compute each ticker's total return and its compounded trailing return for every horizon.

    A history shorter than the horizon uses all available returns; tickers with no returns are
    omitted. The result differs from the ratio of the end and start closes if any close is missing.
    """
    enriched = with_company_attributes(
        _sum_log_returns_by_ticker(returns, horizons), tickers, "security"
    )
    return enriched.select("ticker", "security", *period_return_columns(horizons))


def compute_pooled_period_returns(
    returns: DataFrame, tickers: DataFrame, horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Compute period returns, compounding all unlisted tickers into one row with a null ticker.

    This matches tables that were grouped by the company table's key, so that they can be
    compared during a migration.
    """
    listed_tickers = profiles(tickers, "security").withColumn(
        "listed_as", col("ticker")
    )
    log_return_sums = [
        expr(f"sum({name}_growth) AS {name}_growth") for name in ("total", *horizons)
    ]
    return (
        _sum_log_returns_by_ticker(returns, horizons)
        .join(listed_tickers, "ticker", "left")
        .groupBy(col("listed_as").alias("ticker"), "security")
        .agg(expr("count(*) AS ticker_count"), *log_return_sums)
        .select("ticker", "security", "ticker_count", *period_return_columns(horizons))
    )
