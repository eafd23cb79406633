"""DuckDB SQL for the expected output of each streaming job after it processes its full input."""

from barwright.queries.common_sql import (
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    FINITE_PRICES,
    OHLCV_COLUMNS,
    bucket,
    ohlcv_aggregates,
    build_cte_query,
    utc_date,
)
from barwright.queries.derived_sql import INDICATOR_COLUMNS
from barwright.queries.loads_sql import (
    NEW_INTRADAY_BAR_PREDICATE,
    DAILY_FEED_CTES,
    FETCH_PLAN,
    RESPONSE_CTES,
)

_ON_TIME = f"""on_time AS (
    SELECT ticker, datetime, {FINITE_PRICES}, volume FROM keyed
    WHERE received_at <= datetime + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY row_id DESC) = 1)"""


def _sequential_appends_sql(
    event_time: str, delivery: str, version: str, arrival_time: str
) -> str:
    """Build SQL for ``wanted`` rows past each ticker's high-water mark from earlier deliveries."""
    return f"""
        SELECT ticker, {event_time}, {OHLCV_COLUMNS}, {arrival_time} AS updated FROM wanted
        JOIN (SELECT ticker, {delivery},
                     max(max({event_time})) OVER (PARTITION BY ticker ORDER BY {delivery}
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
              FROM wanted GROUP BY ticker, {delivery}) USING (ticker, {delivery})
        WHERE mark IS NULL OR {event_time} > mark
        QUALIFY row_number() OVER (PARTITION BY ticker, {event_time} ORDER BY {version} DESC) = 1"""


STREAM_DAILY_PRICES = build_cte_query(
    DAILY_FEED_CTES,
    f"""wanted AS (
        SELECT * FROM accepted JOIN ({FETCH_PLAN}) USING (ticker) WHERE date >= start_date)""",
    _sequential_appends_sql("date", "received_at", "row_id", "received_at"),
)

STREAM_INTRADAY_PRICES = build_cte_query(
    RESPONSE_CTES,
    f"""wanted AS (
        SELECT * FROM flat b
        WHERE datetime + INTERVAL 5 MINUTE <= fetched_at AND {NEW_INTRADAY_BAR_PREDICATE})""",
    _sequential_appends_sql(
        "datetime", "fetched_at, response_id", "position", "fetched_at"
    ),
)

STREAM_INTERVAL_BARS = build_cte_query(
    INTRADAY_FEED_CTES,
    _ON_TIME,
    f"""SELECT ticker, {bucket("datetime", 300)} AS bucket_start, {ohlcv_aggregates("datetime")},
               count(*) AS bar_count
        FROM on_time GROUP BY 1, 2""",
)

STREAM_SECTOR_TURNOVER = build_cte_query(
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    _ON_TIME,
    f"""SELECT gics_sector AS sector, {bucket("datetime", 900)} - to_minutes(back) AS window_start,
               count(*) AS bar_count, CAST(sum(volume) AS BIGINT) AS volume,
               sum(close * volume) AS turnover
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM on_time) JOIN profiles USING (ticker)
        WHERE close IS NOT NULL AND volume > 0 AND gics_sector IS NOT NULL GROUP BY 1, 2""",
)

STREAM_FEED_SESSIONS = build_cte_query(
    INTRADAY_FEED_CTES,
    _ON_TIME,
    """starts AS (
        SELECT *, datetime > lag(datetime) OVER w + INTERVAL 15 MINUTE AS after_silence
        FROM on_time WINDOW w AS (PARTITION BY ticker ORDER BY datetime))""",
    """numbered AS (
        SELECT *, count(*) FILTER (WHERE after_silence) OVER w AS session
        FROM starts WINDOW w AS (PARTITION BY ticker ORDER BY datetime))""",
    """SELECT ticker, min(datetime) AS first_at, max(datetime) AS last_at, count(*) AS bar_count
       FROM numbered GROUP BY ticker, session""",
)

STREAM_LIVE_SNAPSHOT = build_cte_query(
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    """quotes AS (
        SELECT * FROM keyed WHERE isfinite(close)
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC, row_id DESC) = 1)""",
    f"""SELECT q.ticker, datetime, q.close, b.close AS previous_close,
               (q.close - b.close) / nullif(b.close, 0) AS day_return
        FROM quotes q ASOF LEFT JOIN (SELECT * FROM bars WHERE close IS NOT NULL) b
             ON q.ticker = b.ticker AND {utc_date("datetime")} > b.date""",
)

STREAM_BAND_ALERTS = build_cte_query(
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    f"""breaches AS (
        SELECT k.ticker, {utc_date("datetime")} AS date,
               CASE WHEN k.close - kc_upper > 1e-9 THEN 'above'
                    WHEN kc_lower - k.close > 1e-9 THEN 'below' END AS side,
               datetime AS first_at, k.close, if(side = 'above', kc_upper, kc_lower) AS band, row_id
        FROM keyed k ASOF JOIN levels l ON k.ticker = l.ticker AND {utc_date("datetime")} > l.date
        WHERE isfinite(k.close))""",
    """SELECT * EXCLUDE (row_id) FROM breaches WHERE side IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY ticker, date, side ORDER BY first_at, row_id) = 1""",
)

STREAM_INDICATORS = build_cte_query(
    DAILY_CTES,
    f"SELECT ticker, date, close, daily_return, {INDICATOR_COLUMNS} FROM levels",
)
