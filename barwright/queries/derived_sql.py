"""DuckDB SQL for the derived tables and the nightly refresh."""

from barwright.queries.common_sql import (
    CHART_START,
    DAILY_CTES,
    TICKER_WINDOW,
    HORIZONS,
    RUN_TIME,
    OHLCV_COLUMNS,
    build_adjusted_return_ctes,
    compound_return_sql,
    build_daily_ctes,
    build_cte_query,
)
from barwright.queries.lists_sql import PAGE_CTES
from barwright.queries.loads_sql import DAILY_FEED_CTES, build_daily_load_ctes

INDICATOR_COLUMNS = "high_52w, low_52w, atr, kc_upper, kc_lower"

_REFRESH_CTES = (
    PAGE_CTES,
    DAILY_FEED_CTES,
    build_daily_load_ctes("companies"),
    build_daily_ctes("loaded", "companies"),
)

DAILY_RETURNS = build_cte_query(
    DAILY_CTES,
    f"SELECT ticker, date, {OHLCV_COLUMNS}, updated, daily_return FROM returns",
)

INDICATORS = build_cte_query(
    DAILY_CTES,
    f"SELECT ticker, date, close, {INDICATOR_COLUMNS}, {RUN_TIME} AS updated FROM levels",
)

TODAY_SNAPSHOT = build_cte_query(
    DAILY_CTES,
    f"""SELECT ticker, date, {OHLCV_COLUMNS}, daily_return, security, gics_sector, gics_sub_industry,
               company_code, founded, {INDICATOR_COLUMNS}, c52w_range,
               (close - kc_lower) / nullif(kc_upper - kc_lower, 0) * 100 AS kc_pos,
               {RUN_TIME} AS updated
        FROM latest""",
)

PRICE_ARRAYS = build_cte_query(
    DAILY_CTES,
    """SELECT ticker, security, one_month_prices, one_quarter_prices
       FROM arrays LEFT JOIN profiles USING (ticker)""",
)

PERIOD_RETURNS = build_cte_query(
    DAILY_CTES,
    """SELECT ticker, security, periods.* EXCLUDE (ticker)
       FROM periods LEFT JOIN profiles USING (ticker)""",
)

_HORIZON_RETURNS = ", ".join(
    f"{compound_return_sql(f'recency <= {count}')} AS {name}_return"
    for name, count in HORIZONS.items()
)

PERIOD_RETURNS_POOLED = build_cte_query(
    DAILY_CTES,
    f"""SELECT p.ticker, p.security, count(DISTINCT known.ticker) AS ticker_count,
               {compound_return_sql("true")} AS total_return, {_HORIZON_RETURNS}
        FROM known LEFT JOIN profiles p ON p.ticker = known.ticker GROUP BY p.ticker, p.security""",
)

REFRESH_ALL = build_cte_query(
    *_REFRESH_CTES,
    " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, count(*) AS row_count,
                   count(DISTINCT ticker) AS ticker_count, CAST(max({date_expr}) AS DATE) AS last_date,
                   sum(abs(CAST({control_expr} AS DOUBLE))) AS control_total
            FROM {source_cte}"""
        for table_name, source_cte, date_expr, control_expr in (
            ("tickers", "companies", "NULL", "NULL"),
            ("prices", "loaded", "date", "close"),
            ("daily_returns", "returns", "date", "daily_return"),
            ("indicators", "levels", "date", "atr"),
            ("today_snapshot", "latest", "date", "c52w_range"),
            (
                "price_arrays",
                "arrays",
                "NULL",
                "list_sum([abs(x) FOR x IN one_month_prices])",
            ),
            ("period_returns", "periods", "NULL", "one_month_return"),
        )
    ),
)

REFRESH_RESTART = build_cte_query(
    *_REFRESH_CTES, "SELECT * FROM screener ORDER BY ticker"
)

INCREMENTAL_INDICATORS = build_cte_query(
    DAILY_FEED_CTES,
    build_daily_load_ctes(),
    build_daily_ctes("loaded"),
    f"""SELECT ticker, date, close, daily_return, {INDICATOR_COLUMNS}
        FROM levels SEMI JOIN appended USING (ticker, date)""",
)

DIVIDEND_ADJUSTED_RETURNS = build_cte_query(
    DAILY_CTES,
    build_adjusted_return_ctes(),
    f"""SELECT ticker, security, {compound_return_sql("true")} AS total_return, {_HORIZON_RETURNS}
        FROM (SELECT *, row_number() OVER ({TICKER_WINDOW} DESC) AS recency FROM adjusted)
        LEFT JOIN profiles USING (ticker) GROUP BY ticker, security""",
)

SERVE_DASHBOARD = build_cte_query(
    *_REFRESH_CTES,
    f"""SELECT ticker, ticker_position, gics_sector, sector_position, date, {OHLCV_COLUMNS},
               atr, kc_upper, kc_lower, high_52w, low_52w
        FROM (SELECT ticker, row_number() OVER (ORDER BY ticker) AS ticker_position, gics_sector,
                     if(gics_sector IS NULL, NULL, dense_rank() OVER (ORDER BY gics_sector))
                     AS sector_position
              FROM latest)
        LEFT JOIN (SELECT * FROM levels WHERE date >= {CHART_START}) USING (ticker)""",
)
