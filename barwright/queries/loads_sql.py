"""DuckDB SQL for the loading queries."""

from barwright.queries.common_sql import (
    BACKFILL_START,
    INTRADAY_FEED_CTES,
    FINITE_PRICES,
    RUN_TIME,
    OHLCV_COLUMNS,
    bucket,
    ohlcv_aggregates,
    build_cte_query,
)
from barwright.queries.lists_sql import PAGE_CTES
from barwright.schemas import BAR_VALUES, PRICE_COLUMNS


def number(column: str) -> str:
    """Return SQL that parses a text column as a finite double, yielding null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({column} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match(trim({column}, ' '), '{pattern}') AND isfinite({value})"
    )
    return f"if({is_valid}, {value}, NULL)"


_PARSE_ERROR_CASES = " ".join(
    f"WHEN typed_{name} IS NULL AND lower(trim({name}, ' ')) NOT IN ('', 'nan') THEN '{name}'"
    for name in BAR_VALUES
)

DAILY_FEED_CTES = rf"""
typed AS (
    SELECT *, {", ".join(f"{number(name)} AS typed_{name}" for name in PRICE_COLUMNS)},
           if(regexp_full_match(trim(date, ' '), '(?s)\d{{4}}-\d\d-\d\d([ T].*)?')
              AND trim(date, ' ') >= '0001',
              TRY_CAST(trim(date, ' ')[:10] AS DATE), NULL) AS typed_date,
           if(regexp_full_match(volume, ' *[+-]?\d+(\.\d*)? *'),
              TRY_CAST(split_part(volume, '.', 1) AS BIGINT),
              TRY_CAST(trunc({number("volume")}) AS BIGINT)) AS typed_volume
    FROM daily_feed),
judged AS (
    SELECT *, CASE WHEN coalesce(trim(ticker, ' '), '') = '' THEN 'ticker'
                   WHEN typed_date IS NULL THEN 'date' {_PARSE_ERROR_CASES} END AS reject_reason
    FROM typed),
accepted AS (
    SELECT row_id, ticker, typed_date AS date,
           {", ".join(f"typed_{name} AS {name}" for name in BAR_VALUES)}, stock_splits, received_at
    FROM judged WHERE reject_reason IS NULL)"""

_CELLS = ", ".join(
    f"bar.cells[list_position(fields, '{name.title()}')] AS {name}"
    for name in BAR_VALUES
)

RESPONSE_CTES = rf"""
elements AS (
    SELECT response_id, ticker, fetched_at, list_transform(headers, lambda h: h.field) AS fields,
           unnest(bars) AS bar, CAST(generate_subscripts(bars, 1) AS INTEGER) AS position
    FROM intraday_responses WHERE error_text IS NULL),
flat AS (
    SELECT response_id, position, ticker, datetime, {FINITE_PRICES},
           TRY_CAST(trunc(volume) AS BIGINT) AS volume, fetched_at
    FROM (SELECT *, TRY_CAST(bar.datetime AS TIMESTAMPTZ) AS datetime, {_CELLS} FROM elements
          WHERE regexp_full_match(bar.datetime,
              '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-][01]\d:[0-5]\d)'))
    WHERE datetime IS NOT NULL)"""

# Matches bars of listed tickers after their high-water mark. Expects the table alias b.
NEW_INTRADAY_BAR_PREDICATE = """b.ticker IN (SELECT ticker FROM tickers) AND coalesce(
    b.datetime > (SELECT max(datetime) FROM intraday i WHERE i.ticker = b.ticker), true)"""


def build_daily_load_ctes(tickers_table: str = "tickers") -> str:
    """Build the ``appended`` (new rows) and ``loaded`` (post-load prices) CTEs for a daily load."""
    return f"""
appended AS (
    SELECT ticker, date, {OHLCV_COLUMNS}, {RUN_TIME} AS updated FROM accepted a
    WHERE ticker IN (SELECT ticker FROM {tickers_table})
      AND date >= coalesce((SELECT max(date) + 1 FROM prices p WHERE p.ticker = a.ticker),
                           {BACKFILL_START})
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id DESC) = 1),
loaded AS (SELECT * FROM (SELECT * FROM prices UNION ALL SELECT * FROM appended))"""


def _trailing_period_predicate(hours: int) -> str:
    return f"datetime >= {RUN_TIME} - INTERVAL {hours} HOUR AND datetime < {RUN_TIME}"


def _latest_responses_sql(hours: int) -> str:
    return f"""SELECT ticker, datetime, {OHLCV_COLUMNS}, {RUN_TIME} AS updated FROM flat b
        WHERE {_trailing_period_predicate(hours)} AND {NEW_INTRADAY_BAR_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY ticker, datetime
                                   ORDER BY response_id DESC, position DESC) = 1"""


LOAD_TICKERS = build_cte_query(
    PAGE_CTES, f"SELECT *, {RUN_TIME} AS updated FROM companies"
)

LOAD_DAILY_PRICES = build_cte_query(
    DAILY_FEED_CTES, build_daily_load_ctes(), "SELECT * FROM appended"
)

LOAD_INTRADAY_PRICES = build_cte_query(RESPONSE_CTES, _latest_responses_sql(7 * 24))

POLL_INTRADAY_PRICES = build_cte_query(RESPONSE_CTES, _latest_responses_sql(24))

LOAD_INTRADAY_ROLLUP = build_cte_query(
    INTRADAY_FEED_CTES,
    f"""buckets AS (
        SELECT ticker, {bucket("datetime", 300)} AS datetime, {ohlcv_aggregates("datetime")}
        FROM feed_bars WHERE {_trailing_period_predicate(7 * 24)} GROUP BY 1, 2)""",
    f"SELECT *, {RUN_TIME} AS updated FROM buckets b WHERE {NEW_INTRADAY_BAR_PREDICATE}",
)

CONFORM_DAILY_BARS = build_cte_query(
    DAILY_FEED_CTES,
    f"""SELECT row_id, ticker, date, {OHLCV_COLUMNS}, reject_reason
        FROM (SELECT row_id, ticker, reject_reason FROM judged)
        LEFT JOIN accepted USING (row_id, ticker)""",
)

FLATTEN_INTRADAY_RESPONSES = build_cte_query(
    RESPONSE_CTES, "SELECT * EXCLUDE (fetched_at) FROM flat"
)

FETCH_PLAN = f"""
SELECT ticker, max(date) AS max_date, coalesce(max(date) + 1, {BACKFILL_START}) AS start_date,
       max(date) IS NULL AS is_backfill
FROM tickers LEFT JOIN prices USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker"""

DELIVERY_REPORT = build_cte_query(
    DAILY_FEED_CTES,
    f"plan AS ({FETCH_PLAN})",
    "winners AS (SELECT max(row_id) AS winner FROM accepted GROUP BY ticker, date)",
    """SELECT received_at,
              CASE WHEN reject_reason IS NOT NULL THEN 'bad_' || reject_reason
                   WHEN start_date IS NULL THEN 'unlisted'
                   WHEN typed_date <= max_date THEN 'not_new'
                   WHEN typed_date < start_date THEN 'too_old'
                   WHEN winner IS NULL THEN 'superseded' ELSE 'loaded' END AS outcome,
              count(*) AS row_count
       FROM judged LEFT JOIN plan USING (ticker) LEFT JOIN winners ON winner = row_id
       GROUP BY 1, 2""",
)

LIMITED_UNIVERSE = build_cte_query(
    """polled AS (
        SELECT DISTINCT ticker FROM tickers WHERE ticker IS NOT NULL ORDER BY ticker LIMIT 50)""",
    """SELECT ticker, row_number() OVER (ORDER BY ticker) AS position, max(datetime) AS max_datetime
       FROM polled LEFT JOIN intraday USING (ticker) GROUP BY ticker""",
)
