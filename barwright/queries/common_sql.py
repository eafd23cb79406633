"""Shared DuckDB CTEs used to build the reference SQL queries.

They are written for clarity rather than performance.
"""

RUN_TIME = "TIMESTAMPTZ '2025-03-12 23:00:00+00'"
CHART_START = "DATE '2024-09-12'"
BACKFILL_START = "DATE '2020-03-12'"

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
HORIZONS = {"one_week": 3, "one_month": 19, "one_quarter": 61, "one_year": 250}
OHLCV_COLUMNS = "open, high, low, close, volume"
FINITE_PRICES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}"
    for name in ("open", "high", "low", "close")
)


def build_cte_query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTEs followed by the final ``SELECT``."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + final_select


def utc_date(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def bucket(timestamp: str, seconds: int | str) -> str:
    """Return SQL that truncates a timestamp to the start of its epoch-aligned bucket."""
    return f"({timestamp} - to_microseconds(epoch_us({timestamp}) % ({seconds} * 1000000::BIGINT)))"


def round_half_away_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero, with a 1e-9 tolerance for ties."""
    return f"(sign({value}) * floor((abs({value}) + 1e-9) * 1e{decimals} + 0.5) / 1e{decimals} + 0)"


def compound_return_sql(condition: str) -> str:
    """Build a SQL aggregate that compounds the returns of rows matching ``condition``."""
    filter_clause = f"FILTER (WHERE {condition})"
    return f"""CASE WHEN min(daily_return) {filter_clause} = -1 THEN -1
                    WHEN min(daily_return) {filter_clause} > -1 THEN product(1 + daily_return) {filter_clause} - 1
               END"""


def ohlcv_aggregates(order_by: str) -> str:
    """Build SQL aggregates that roll up multiple bars into one OHLCV bar."""
    return f"""arg_min(open, {order_by}) FILTER (WHERE open IS NOT NULL) AS open,
               max(high) AS high, min(low) AS low,
               arg_max(close, {order_by}) FILTER (WHERE close IS NOT NULL) AS close,
               CAST(sum(volume) AS BIGINT) AS volume"""


def build_daily_ctes(prices: str = "prices", tickers: str = "tickers") -> str:
    """Build CTEs for all datasets derived from the given price and company tables."""
    horizon_exprs = ", ".join(
        f"{compound_return_sql(f'recency <= {count}')} AS {name}_return"
        for name, count in HORIZONS.items()
    )
    percent_exprs = ", ".join(
        f"{round_half_away_sql(f'{name}_return * 100', 2)} AS {name}_pct"
        for name in HORIZONS
    )
    return f"""
profiles AS (
    SELECT ticker, min(security) AS security, min(gics_sector) AS gics_sector,
           min(gics_sub_industry) AS gics_sub_industry, min(company_code) AS company_code,
           min(founded) AS founded
    FROM {tickers} WHERE ticker IS NOT NULL GROUP BY ticker),
bars AS (
    SELECT * FROM {prices}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY updated DESC) = 1),
returns AS (
    SELECT *, (close - previous) / nullif(previous, 0) AS daily_return,
           if(high + low + previous IS NULL, NULL,
              greatest(high - low, abs(high - previous), abs(low - previous))) AS true_range
    FROM (SELECT *, lag(close) OVER ({TICKER_WINDOW}) AS previous FROM bars)),
known AS (
    SELECT *, row_number() OVER ({TICKER_WINDOW} DESC) AS recency
    FROM returns WHERE daily_return IS NOT NULL),
levels AS (
    SELECT *, close + 2 * atr AS kc_upper, close - 2 * atr AS kc_lower,
           (close - low_52w) / nullif(high_52w - low_52w, 0) * 100 AS c52w_range
    FROM (SELECT *, max(close) OVER ({TICKER_WINDOW} ROWS 250 PRECEDING) AS high_52w,
                 min(close) OVER ({TICKER_WINDOW} ROWS 250 PRECEDING) AS low_52w,
                 avg(true_range) OVER ({TICKER_WINDOW} ROWS 20 PRECEDING) AS atr
          FROM returns)),
latest AS (
    SELECT * FROM levels LEFT JOIN profiles USING (ticker)
    QUALIFY row_number() OVER ({TICKER_WINDOW} DESC) = 1),
periods AS (
    SELECT ticker, {compound_return_sql("true")} AS total_return, {horizon_exprs} FROM known GROUP BY ticker),
arrays AS (
    SELECT ticker, list(close ORDER BY date DESC)[:21] AS one_month_prices,
           list(close ORDER BY date DESC)[:63] AS one_quarter_prices
    FROM bars GROUP BY ticker),
screener AS (
    SELECT ticker, security, gics_sector, {round_half_away_sql("close", 2)} AS price,
           {round_half_away_sql("daily_return * 100", 2)} AS day_return_pct, {percent_exprs},
           {round_half_away_sql("atr", 2)} AS atr, {round_half_away_sql("c52w_range", 1)} AS position_52w_pct
    FROM latest LEFT JOIN periods USING (ticker))"""


DAILY_CTES = build_daily_ctes()

INTRADAY_FEED_CTES = f"""
keyed AS (SELECT * FROM intraday_feed WHERE ticker IS NOT NULL AND datetime IS NOT NULL),
feed_bars AS (
    SELECT ticker, datetime, {FINITE_PRICES}, volume FROM keyed
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY row_id DESC) = 1)"""

STORED_INTRADAY_CTES = f"""
intraday_bars AS (
    SELECT ticker, datetime, {utc_date("datetime")} AS date, {FINITE_PRICES}, volume FROM intraday
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY updated DESC) = 1)"""


def build_adjusted_return_ctes(condition: str = "true") -> str:
    """Build CTEs for dividend- and split-adjusted returns between bars matching ``condition``."""
    since_previous_bar = "ticker = b.ticker AND ex_date > b.previous_date"
    return f"""
actions AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1
            AND isfinite(amount) AND amount > 0),
steps AS (
    SELECT ticker, date, close, lag(date) OVER ({TICKER_WINDOW}) AS previous_date,
           lag(close) OVER ({TICKER_WINDOW}) AS previous
    FROM bars WHERE {condition}),
holdings AS (
    SELECT ticker, date, previous_date, previous, close AS value, date AS valued_on FROM steps
    UNION ALL
    SELECT ticker, date, previous_date, previous, amount, ex_date
    FROM steps JOIN actions USING (ticker)
    WHERE kind = 'dividend' AND ex_date > previous_date AND ex_date <= date),
adjusted AS (
    SELECT ticker, date, (sum(value * shares) - previous) / previous AS daily_return
    FROM (SELECT *, (SELECT coalesce(product(amount), 1) FROM actions
                     WHERE kind = 'split' AND {since_previous_bar} AND ex_date <= b.valued_on
                    ) AS shares
          FROM holdings b)
    WHERE previous != 0 GROUP BY ticker, date, previous HAVING count(value) = count(*))"""
