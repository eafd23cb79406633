"""DuckDB SQL for the screener, the stock chart and the sector chart."""

from barwright.queries.common_sql import (
    CHART_START,
    DAILY_CTES,
    HORIZONS,
    OHLCV_COLUMNS,
    round_half_away_sql,
    build_cte_query,
)

DIRECTION = (
    "CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction"
)

_PERIOD_COLUMNS = ", ".join(f"{horizon}_pct" for horizon in HORIZONS)
_AVG_RETURN_EXPRS = ", ".join(
    f"{round_half_away_sql(f'avg({horizon}_return) * 100', 2)} AS {horizon}_pct"
    for horizon in HORIZONS
)
_SECTORS_CTE = f"""sectors AS (
    SELECT gics_sector AS sector, {_AVG_RETURN_EXPRS} FROM periods JOIN profiles USING (ticker)
    WHERE gics_sector IS NOT NULL GROUP BY gics_sector)"""
_LABEL_EXPRS = ", ".join(
    f"CASE WHEN {column} > 0 THEN 'gain' WHEN {column} <= 0 THEN 'loss' END AS {period}_label"
    for period, column in (
        ("day", "day_return_pct"),
        ("week", "one_week_pct"),
        ("month", "one_month_pct"),
        ("quarter", "one_quarter_pct"),
        ("year", "one_year_pct"),
    )
)

SCREENER = build_cte_query(DAILY_CTES, "SELECT * FROM screener ORDER BY ticker")

SCREENER_RANKINGS = build_cte_query(
    DAILY_CTES,
    f"""choices AS (
        SELECT * FROM (SELECT 'All' AS sector_filter, * FROM screener
                       UNION ALL SELECT gics_sector, * FROM screener WHERE gics_sector != 'All')
        UNPIVOT INCLUDE NULLS (sort_value FOR sort_by IN ({_PERIOD_COLUMNS}, price, atr)))""",
    """SELECT sector_filter, sort_by, ticker, sort_value,
              row_number() OVER (PARTITION BY sector_filter, sort_by
                                 ORDER BY sort_value DESC NULLS LAST, ticker) AS position
       FROM choices""",
)

TICKER_METRICS = build_cte_query(
    DAILY_CTES,
    f"""SELECT ticker, price, day_return_pct, position_52w_pct, {_LABEL_EXPRS},
               if(position_52w_pct IS NULL, NULL,
                  CAST(trunc(least(greatest(position_52w_pct, 0), 100)) AS INTEGER)) AS gauge
        FROM screener""",
)

FILTER_CHOICES = build_cte_query(
    DAILY_CTES,
    """SELECT *, row_number() OVER (PARTITION BY kind ORDER BY choice) AS position
       FROM (SELECT 'ticker' AS kind, ticker AS choice FROM latest
             UNION SELECT 'sector', gics_sector FROM latest WHERE gics_sector IS NOT NULL)""",
)

SECTOR_RETURNS = build_cte_query(
    DAILY_CTES,
    _SECTORS_CTE,
    """SELECT *, row_number() OVER (ORDER BY one_month_pct DESC NULLS LAST, sector) AS position
       FROM sectors""",
)

SECTORS_BY_PERIOD = build_cte_query(
    DAILY_CTES,
    _SECTORS_CTE,
    f"""SELECT period, sector, return_pct,
               row_number() OVER (PARTITION BY period
                                  ORDER BY return_pct NULLS LAST, sector) AS position,
               CASE WHEN return_pct >= 0 THEN 'gain' WHEN return_pct < 0 THEN 'loss'
               END AS direction
        FROM sectors UNPIVOT INCLUDE NULLS (return_pct FOR period IN ({_PERIOD_COLUMNS}))""",
)

STOCK_DETAIL = build_cte_query(
    DAILY_CTES,
    f"""SELECT ticker, date, {OHLCV_COLUMNS}, kc_upper, kc_lower, {DIRECTION}
        FROM levels WHERE date >= {CHART_START}""",
)

HISTORY_COVERAGE = build_cte_query(
    DAILY_CTES,
    f"""SELECT ticker, max(date) AS last_date,
               count(*) FILTER (WHERE date >= {CHART_START}) AS bar_count,
               count(kc_upper) FILTER (WHERE date >= {CHART_START}) AS band_count,
               bar_count > 0 AS has_bars, band_count > 0 AS has_bands
        FROM levels GROUP BY ticker""",
)

PRICE_HISTORY = build_cte_query(
    DAILY_CTES,
    f"""SELECT date, {OHLCV_COLUMNS}, row_number() OVER (ORDER BY date) AS position
        FROM bars WHERE ticker = 'ZYQVA' AND date >= {CHART_START}""",
)

INDICATOR_HISTORY = build_cte_query(
    DAILY_CTES,
    f"""SELECT date, close, kc_upper, kc_lower, atr, high_52w, low_52w,
               row_number() OVER (ORDER BY date) AS position
        FROM levels WHERE ticker = 'ZYQVA' AND date >= {CHART_START}""",
)
