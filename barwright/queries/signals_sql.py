"""DuckDB SQL for the signals and risk measures on each ticker's history."""

from barwright.queries.common_sql import (
    DAILY_CTES,
    TICKER_WINDOW,
    HORIZONS,
    build_adjusted_return_ctes,
    compound_return_sql,
    ohlcv_aggregates,
    build_cte_query,
)
from barwright.queries.views_sql import DIRECTION

_MONTH_END_RETURNS = ", ".join(
    f"{compound_return_sql(f'age <= {count}')} AS {name}_return"
    for name, count in HORIZONS.items()
)

MONTH_END_CTES = f"""
last_bars AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month_start, date, close, atr,
           c52w_range
    FROM levels
    QUALIFY row_number() OVER (PARTITION BY ticker, month_start ORDER BY date DESC) = 1),
earlier AS (
    SELECT m.ticker, m.date, k.daily_return,
           row_number() OVER (PARTITION BY m.ticker, m.date ORDER BY k.date DESC) AS age
    FROM last_bars m JOIN known k ON k.ticker = m.ticker AND k.date <= m.date),
month_ends AS (
    SELECT * FROM last_bars
    LEFT JOIN (SELECT ticker, date, {_MONTH_END_RETURNS} FROM earlier GROUP BY ticker, date)
    USING (ticker, date))"""

CALENDAR_BARS = build_cte_query(
    DAILY_CTES,
    f"""rolled AS (
        SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start,
               {ohlcv_aggregates("date")}, count(*) AS bar_count
        FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY 1, 2, 3)""",
    """SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS period_return
       FROM rolled WINDOW w AS (PARTITION BY ticker, period ORDER BY period_start)""",
)

MONTH_END_SNAPSHOTS = build_cte_query(
    DAILY_CTES, MONTH_END_CTES, "SELECT * FROM month_ends"
)

CHANNEL_BREAKOUTS = build_cte_query(
    DAILY_CTES,
    " UNION ALL ".join(
        f"""(SELECT ticker, date, '{signal}' AS signal, close,
                    lag({level}) OVER ({TICKER_WINDOW}) AS threshold
             FROM levels QUALIFY {breakout_distance} > 1e-9)"""
        for signal, level, breakout_distance in (
            ("above_channel", "kc_upper", "close - threshold"),
            ("below_channel", "kc_lower", "threshold - close"),
            ("new_high", "high_52w", "close - threshold"),
            ("new_low", "low_52w", "threshold - close"),
        )
    ),
)

CHANNEL_BACKTEST = build_cte_query(
    DAILY_CTES,
    build_adjusted_return_ctes("close > 0"),
    f"signals AS (SELECT * FROM ({CHANNEL_BREAKOUTS}) WHERE signal LIKE '%channel')",
    "priced AS (SELECT * FROM bars WHERE close > 0)",
    f"""buys AS (SELECT ticker, date FROM signals QUALIFY signal = 'above_channel'
                 AND lag(signal) OVER ({TICKER_WINDOW}) IS DISTINCT FROM signal)""",
    "sells AS (SELECT ticker, date FROM signals WHERE signal = 'below_channel')",
    """trades AS (
        SELECT b.ticker, b.date AS signal_date, i.date AS entry_date, i.close AS entry_price,
               o.date AS exit_date, o.close AS exit_price
        FROM buys b
        ASOF JOIN priced i ON i.ticker = b.ticker AND b.date < i.date
        ASOF LEFT JOIN sells s ON s.ticker = b.ticker AND b.date < s.date
        ASOF LEFT JOIN priced o ON o.ticker = s.ticker AND s.date < o.date)""",
    """SELECT *, (SELECT coalesce(product(1 + daily_return), 1) - 1 FROM adjusted a
                  WHERE a.ticker = t.ticker AND a.date > entry_date
                        AND a.date <= coalesce(exit_date, DATE '9999-12-31')) AS trade_return
       FROM trades t""",
)

MAX_DRAWDOWN = build_cte_query(
    DAILY_CTES,
    f"""falls AS (
        SELECT *, (close - peak) / peak AS drawdown
        FROM (SELECT *, max(close) OVER ({TICKER_WINDOW}) AS peak FROM bars WHERE close > 0))""",
    """depths AS (
        SELECT ticker, min(drawdown) AS max_drawdown, arg_max(drawdown, date) AS current_drawdown
        FROM falls GROUP BY ticker)""",
    """troughs AS (
        SELECT ticker, min(date) AS trough_date, arg_min(peak, date) AS top
        FROM falls JOIN depths USING (ticker)
        WHERE max_drawdown < 0 AND drawdown <= max_drawdown + 1e-12 GROUP BY ticker)""",
    """SELECT ticker, max_drawdown,
              max(date) FILTER (WHERE date < trough_date AND close = top) AS peak_date, trough_date,
              min(date) FILTER (WHERE date > trough_date AND close >= top) AS recovery_date,
              current_drawdown
       FROM falls JOIN depths USING (ticker) LEFT JOIN troughs USING (ticker) GROUP BY ALL""",
)

ROLLING_VOLATILITY = build_cte_query(
    DAILY_CTES,
    f"""SELECT ticker, date,
               stddev_samp(daily_return) OVER (w ROWS 20 PRECEDING) * sqrt(252) AS volatility_21,
               stddev_samp(daily_return) OVER (w ROWS 62 PRECEDING) * sqrt(252) AS volatility_63
        FROM returns WINDOW w AS ({TICKER_WINDOW})""",
)

MOVING_AVERAGE_CROSSOVERS = build_cte_query(
    DAILY_CTES,
    f"""means AS (
        SELECT ticker, date, avg(close) OVER ({TICKER_WINDOW} ROWS 49 PRECEDING) AS fast_mean,
               avg(close) OVER ({TICKER_WINDOW} ROWS 199 PRECEDING) AS slow_mean
        FROM bars WHERE close IS NOT NULL QUALIFY row_number() OVER ({TICKER_WINDOW}) >= 200)""",
    f"""SELECT ticker, date, if(fast_mean - slow_mean > 1e-9, 'up', 'down') AS direction,
               fast_mean, slow_mean
        FROM means QUALIFY direction != lag(direction) OVER ({TICKER_WINDOW})""",
)

VOLUME_SPIKES = build_cte_query(
    DAILY_CTES,
    f"""usual AS (
        SELECT *, quantile_disc(volume, 0.5) OVER w AS usual_volume, count(*) OVER w AS seen
        FROM bars WHERE volume IS NOT NULL
        WINDOW w AS ({TICKER_WINDOW} ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))""",
    f"""SELECT ticker, date, volume, usual_volume, volume / usual_volume AS volume_ratio,
               {DIRECTION}
        FROM usual WHERE seen = 21 AND usual_volume > 0 AND volume > 3 * usual_volume::HUGEINT""",
)

SMOOTHED_CHANNEL = build_cte_query(
    DAILY_CTES,
    f"numbered AS MATERIALIZED (SELECT *, row_number() OVER ({TICKER_WINDOW}) AS n FROM returns)",
    """walk(ticker, date, n, ema, smoothed_atr) AS (
        SELECT ticker, date, n, close, true_range FROM numbered WHERE n = 1
        UNION ALL
        SELECT b.ticker, b.date, b.n, coalesce(ema + (close - ema) * 2 / 22, ema, close),
               coalesce(smoothed_atr + (true_range - smoothed_atr) / 21, smoothed_atr, true_range)
        FROM walk w JOIN numbered b ON b.ticker = w.ticker AND b.n = w.n + 1)""",
    """SELECT ticker, date, ema, smoothed_atr, ema + 2 * smoothed_atr AS upper_band,
              ema - 2 * smoothed_atr AS lower_band
       FROM walk""",
)

ATR_TRAILING_STOP = build_cte_query(
    DAILY_CTES,
    f"""numbered AS MATERIALIZED (
        SELECT *, row_number() OVER ({TICKER_WINDOW}) AS n FROM levels WHERE kc_upper IS NOT NULL)""",
    """walk(ticker, date, n, close, flipped, rising, stop_level) AS (
        SELECT ticker, date, n, close, false, true, kc_lower FROM numbered WHERE n = 1
        UNION ALL
        SELECT b.ticker, b.date, b.n, b.close,
               if(rising, stop_level - b.close, b.close - stop_level) > 1e-9 AS crossed,
               rising != crossed,
               CASE WHEN crossed THEN if(rising, kc_upper, kc_lower)
                    WHEN rising THEN greatest(stop_level, kc_lower)
                    ELSE least(stop_level, kc_upper) END
        FROM walk w JOIN numbered b ON b.ticker = w.ticker AND b.n = w.n + 1)""",
    "SELECT ticker, date, close, if(rising, 'up', 'down') AS trend, stop_level, flipped FROM walk",
)
