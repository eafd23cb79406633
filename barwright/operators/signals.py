"""Trading signals and risk metrics computed with per-ticker window functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    expr,
    get,
    lag,
    row_number,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from barwright.defaults import TOLERANCE
from barwright.functions.prices import bar_direction
from barwright.operators.indicators import with_indicators
from barwright.operators.windows import (
    RollingAggregate,
    full_history_window,
    expanding_window,
    ticker_window,
    last_bars,
    previous,
    with_rolling_aggregates,
)

SESSIONS_PER_YEAR = 252

# Maps each signal to the indicator it crosses and the direction (1 for up, -1 for down).
_BREAKOUTS = {
    "above_channel": ("kc_upper", 1),
    "below_channel": ("kc_lower", -1),
    "new_high": ("high_52w", 1),
    "new_low": ("low_52w", -1),
}

# Drawdowns within this tolerance are treated as ties, and the earliest is used as the trough.
_DRAWDOWN_TOLERANCE = 1e-12


def detect_channel_breakouts(bars: DataFrame) -> DataFrame:
    """Return closes outside the previous bar's bands or 52-week range, with the level crossed."""
    previous_levels = with_indicators(bars).withColumns(
        {level: previous(level) for level, _ in _BREAKOUTS.values()}
    )
    stack_args = ", ".join(
        f"'{name}', {level}, {sign}" for name, (level, sign) in _BREAKOUTS.items()
    )
    stack_expr = f"stack({len(_BREAKOUTS)}, {stack_args}) AS (signal, threshold, sign)"
    candidates = previous_levels.selectExpr("ticker", "date", "close", stack_expr)
    breakouts = candidates.filter(f"sign * (close - threshold) > {TOLERANCE}")
    return breakouts.select("ticker", "date", "signal", "close", "threshold")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum and current drawdown, with peak, trough and recovery dates."""
    drawdowns = (
        bars.filter("close > 0")
        .withColumn("peak", F.max("close").over(expanding_window()))
        .withColumn("drawdown", expr("(close - peak) / peak"))
        .withColumn("deepest", F.min("drawdown").over(full_history_window()))
    )
    trough_date = expr(
        f"if(deepest < 0 AND drawdown <= deepest + {_DRAWDOWN_TOLERANCE}, date, NULL)"
    )
    # Of the bars at the running maximum, the last before the trough is the peak and the first
    # after it is the recovery.
    return (
        drawdowns.withColumn("trough", F.min(trough_date).over(full_history_window()))
        .groupBy("ticker")
        .agg(
            expr("min(drawdown) AS max_drawdown"),
            expr(
                "max(date) FILTER (WHERE close = peak AND date < trough) AS peak_date"
            ),
            expr("min(trough) AS trough_date"),
            expr(
                "min(date) FILTER (WHERE close = peak AND date > trough) AS recovery_date"
            ),
            expr("max_by(drawdown, date) AS current_drawdown"),
        )
    )


def compute_rolling_volatility(
    returns: DataFrame, windows: Sequence[int] = (21, 63)
) -> DataFrame:
    """Compute the annualized standard deviation of returns over each bar's trailing windows.

    Spark rescans a sliding frame for every row, so moments are computed over one block whose size
    is the GCD of the windows, and longer windows pool lagged blocks. Nothing is subtracted from a
    running total, so an outlier causes no residual rounding error after it leaves the window.
    """
    block_size = math.gcd(*windows)
    moments = struct(
        F.count("daily_return").over(last_bars(block_size)).alias("n"),
        avg("daily_return").over(last_bars(block_size)).alias("mean"),
        var_pop("daily_return").over(last_bars(block_size)).alias("variance"),
    )
    block_cols = {
        f"tile_{offset}": lag("moments", offset).over(ticker_window())
        for offset in range(0, max(windows), block_size)
    }
    volatilities = []
    for size in windows:
        variance = _pooled_variance(list(block_cols)[: size // block_size])
        volatilities.append(
            sqrt(variance * SESSIONS_PER_YEAR).alias(f"volatility_{size}")
        )
    with_moments = returns.withColumn("moments", moments).withColumns(block_cols)
    return with_moments.select("ticker", "date", *volatilities)


def _pooled_variance(block_cols: Sequence[str]) -> Column:
    """Combine within-block and between-block variance into the overall sample variance."""

    def sum_over_blocks(template: str) -> str:
        return (
            "("
            + " + ".join(
                f"coalesce({template.format(t=block)}, 0)" for block in block_cols
            )
            + ")"
        )

    count = sum_over_blocks("{t}.n")
    mean = f"{sum_over_blocks('{t}.n * {t}.mean')} / {count}"
    sum_of_squares = sum_over_blocks(
        "{t}.n * ({t}.variance + pow({t}.mean - " + mean + ", 2))"
    )
    return expr(f"if({count} > 1, {sum_of_squares} / ({count} - 1), NULL)")


def detect_moving_average_crossovers(
    bars: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Return the days when the fast and slow moving averages cross, once both windows are full."""
    rolling_sums = with_rolling_aggregates(
        bars.filter("close IS NOT NULL").withColumn(
            "closes_seen", row_number().over(ticker_window())
        ),
        {
            "fast_sum": RollingAggregate("sum", "close", fast),
            "slow_sum": RollingAggregate("sum", "close", slow),
        },
    )
    moving_averages = rolling_sums.filter(f"closes_seen >= {slow}").selectExpr(
        "ticker",
        "date",
        f"fast_sum / {fast} AS fast_mean",
        f"slow_sum / {slow} AS slow_mean",
        f"if(fast_mean - slow_mean > {TOLERANCE}, 'up', 'down') AS direction",
    )
    crossovers = moving_averages.withColumn("before", previous("direction")).filter(
        "direction != before"
    )
    return crossovers.select("ticker", "date", "direction", "fast_mean", "slow_mean")


def detect_volume_spikes(
    bars: DataFrame, lookback: int = 21, multiplier: int = 3
) -> DataFrame:
    """Return bars whose volume exceeds ``multiplier`` times the median of the preceding bars."""
    if lookback % 2 == 0:
        raise ValueError(
            "lookback must be odd, so that the median is one of the volumes"
        )
    previous_volumes = collect_list("volume").over(
        ticker_window().rowsBetween(-lookback, -1)
    )
    with_median = (
        bars.filter("volume IS NOT NULL")
        .withColumn("earlier", previous_volumes)
        .filter(f"size(earlier) = {lookback}")
        .withColumn("usual_volume", get(sort_array("earlier"), lookback // 2))
    )
    spikes = with_median.filter(
        f"volume > try_multiply(usual_volume, {multiplier}) AND usual_volume > 0"
    )
    return spikes.select(
        "ticker",
        "date",
        "volume",
        "usual_volume",
        expr("volume / usual_volume AS volume_ratio"),
        bar_direction().alias("direction"),
    )
