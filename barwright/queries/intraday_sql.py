"""DuckDB SQL for the intraday queries with exact, deterministic results."""

from barwright.queries.common_sql import (
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    STORED_INTRADAY_CTES,
    bucket,
    ohlcv_aggregates,
    build_cte_query,
    utc_date,
)

INTERVAL_BARS = build_cte_query(
    INTRADAY_FEED_CTES,
    " UNION ALL ".join(
        f"""SELECT ticker, '{name}' AS bar_interval, {bucket("datetime", seconds)} AS bucket_start,
                   {ohlcv_aggregates("datetime")}, count(*) AS bar_count
            FROM feed_bars GROUP BY 1, 2, 3"""
        for name, seconds in (("5m", 300), ("15m", 900), ("1h", 3600), ("1d", 86400))
    ),
)

RUNNING_VWAP = build_cte_query(
    INTRADAY_FEED_CTES,
    f"""SELECT ticker, datetime, CAST(sum(weight) OVER w AS BIGINT) AS day_volume,
               sum(close * weight) OVER w / nullif(sum(weight) OVER w, 0) AS vwap,
               max(high) OVER w AS day_high, min(low) OVER w AS day_low
        FROM (SELECT *, if(close IS NOT NULL AND volume > 0, volume, 0) AS weight FROM feed_bars)
        WINDOW w AS (PARTITION BY ticker, {utc_date("datetime")} ORDER BY datetime)""",
)

INTRADAY_CHANNEL_POSITION = build_cte_query(
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    f"""SELECT f.ticker, datetime, f.close, l.date AS basis_date,
               (f.close - kc_lower) / nullif(kc_upper - kc_lower, 0) * 100 AS kc_pos,
               (f.close - low_52w) / nullif(high_52w - low_52w, 0) * 100 AS c52w_range
        FROM feed_bars f
        ASOF LEFT JOIN levels l ON f.ticker = l.ticker AND {utc_date("datetime")} > l.date""",
)

INTRADAY_VOLUME_PROFILE = build_cte_query(
    INTRADAY_FEED_CTES,
    """slots AS (
        SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, wall_clock), '%H:%M') AS slot,
               CAST(sum(volume) AS BIGINT) AS volume,
               count(DISTINCT CAST(wall_clock AS DATE)) AS day_count
        FROM (SELECT *, timezone('America/New_York', datetime) AS wall_clock FROM feed_bars)
        WHERE volume > 0 GROUP BY 1, 2)""",
    "SELECT *, volume / sum(volume) OVER (PARTITION BY ticker) AS volume_share FROM slots",
)

FILL_INTRADAY_GAPS = build_cte_query(
    STORED_INTRADAY_CTES,
    """grid AS (
        SELECT ticker, date,
               unnest(generate_series(min(datetime), max(datetime), INTERVAL 5 MINUTE)) AS point
        FROM intraday_bars GROUP BY ticker, date)""",
    """SELECT g.ticker, point AS datetime, c.close, if(b.ticker IS NULL, 0, b.volume) AS volume,
              b.ticker IS NULL AS is_filled
       FROM grid g LEFT JOIN intraday_bars b ON b.ticker = g.ticker AND b.datetime = point
       ASOF LEFT JOIN (SELECT * FROM intraday_bars WHERE close IS NOT NULL) c
            ON c.ticker = g.ticker AND c.date = g.date AND point >= c.datetime""",
)

HEAVY_TICKERS = build_cte_query(
    INTRADAY_FEED_CTES,
    f"""SELECT date, ticker, CAST(sum(n) OVER (PARTITION BY date) AS BIGINT) AS day_rows,
               n AS row_estimate
        FROM (SELECT {utc_date("datetime")} AS date, ticker, count(*) AS n FROM keyed GROUP BY 1, 2)
        QUALIFY n * 200 >= day_rows""",
)
