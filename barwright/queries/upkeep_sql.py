"""DuckDB SQL for upserts, compaction, split adjustment and data quality checks."""

from barwright.queries.common_sql import (
    DAILY_CTES,
    RUN_TIME,
    STORED_INTRADAY_CTES,
    OHLCV_COLUMNS,
    ohlcv_aggregates,
    build_cte_query,
)
from barwright.queries.loads_sql import DAILY_FEED_CTES, number

UPSERT_REVISED_BARS = build_cte_query(
    DAILY_CTES,
    DAILY_FEED_CTES,
    f"""incoming AS (
        SELECT ticker, date, {OHLCV_COLUMNS} FROM accepted WHERE ticker IN (SELECT ticker FROM tickers)
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id DESC) = 1)""",
    f"""changed AS (
        SELECT * FROM (SELECT * FROM incoming EXCEPT SELECT ticker, date, {OHLCV_COLUMNS} FROM bars))""",
    f"""SELECT changed.*, {RUN_TIME} AS updated,
               if(bars.updated IS NULL, 'inserted', 'revised') AS merge_action
        FROM changed LEFT JOIN bars USING (ticker, date)
        UNION ALL
        SELECT *, 'kept' FROM bars ANTI JOIN changed USING (ticker, date)""",
)

COMPACT_PRICES = build_cte_query(
    DAILY_CTES,
    f"""keys AS (
        SELECT ticker, date, count(*) AS copies, count(DISTINCT ({OHLCV_COLUMNS})) AS variants
        FROM prices GROUP BY ticker, date)""",
    """SELECT CAST(year(date) AS INTEGER) AS bar_year, CAST(sum(copies) AS BIGINT) AS rows_before,
              count(*) AS rows_after, count(DISTINCT ticker) AS ticker_count,
              count(*) FILTER (WHERE variants > 1) AS conflicting_keys, sum(close) AS close_total
       FROM keys JOIN bars USING (ticker, date) GROUP BY 1""",
)

SPLIT_ADJUSTED_PRICES = build_cte_query(
    DAILY_CTES,
    DAILY_FEED_CTES,
    f"""splits AS (
        SELECT ticker, date, arg_max(ratio, row_id) AS ratio
        FROM (SELECT *, {number("stock_splits")} AS ratio FROM accepted)
        WHERE ratio > 0 GROUP BY ticker, date)""",
    """factored AS (
        SELECT *, coalesce((SELECT product(ratio) FROM splits s
                            WHERE s.ticker = b.ticker AND s.date > b.date), 1) AS f
        FROM bars b)""",
    """SELECT ticker, date, open / f AS open, high / f AS high, low / f AS low, close / f AS close,
              volume * f AS volume, f AS split_factor
       FROM factored""",
)

BAR_QUALITY_AUDIT = build_cte_query(
    DAILY_CTES,
    """SELECT coalesce(p.ticker, c.ticker) AS ticker, count(c.ticker) > 0 AS is_listed,
              count(date) AS row_count, count(date) - count(DISTINCT date) AS surplus_rows,
              count(date) FILTER (WHERE open + high + low + close + volume IS NULL) AS null_rows,
              count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
                  AS non_positive_rows,
              count(*) FILTER (WHERE high < low) AS inverted_rows,
              count(*) FILTER (WHERE open > high OR open < low OR close > high OR close < low)
                  AS outside_rows,
              CAST(DATE '2025-03-12' - max(date) AS INTEGER) AS days_stale
       FROM prices p FULL JOIN profiles c ON p.ticker = c.ticker GROUP BY 1""",
)

MISSING_SESSIONS = build_cte_query(
    """sessions AS (
        SELECT date, row_number() OVER (ORDER BY date) AS session FROM prices GROUP BY date)""",
    "spans AS (SELECT ticker, min(date) AS since, max(date) AS until FROM prices GROUP BY ticker)",
    """missed AS (
        SELECT ticker, date, session - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM spans JOIN sessions ON date BETWEEN since AND until
        ANTI JOIN prices USING (ticker, date))""",
    """SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS session_count
       FROM missed GROUP BY ticker, run""",
)

INTRADAY_DAILY_RECONCILIATION = build_cte_query(
    DAILY_CTES,
    STORED_INTRADAY_CTES,
    f"""days AS (
        SELECT ticker, date, count(*) AS bar_count, {ohlcv_aggregates("datetime")}
        FROM intraday_bars GROUP BY ticker, date)""",
    """SELECT ticker, date, bar_count, d.close AS intraday_close, d.volume AS intraday_volume,
              b.close AS daily_close, b.volume AS daily_volume,
              CASE WHEN b.updated IS NULL THEN 'no_daily'
                   WHEN d.close - b.close IS NULL THEN 'unknown'
                   WHEN abs(d.close - b.close) <= 0.005 * abs(b.close) + 1e-9 THEN 'match'
                   ELSE 'mismatch' END AS status
       FROM days d LEFT JOIN bars b USING (ticker, date)""",
)
