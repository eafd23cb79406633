"""Explicit schemas for the raw inputs and for tables that start empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
COMPANY_COLUMNS = (
    "security",
    "gics_sector",
    "gics_sub_industry",
    "company_code",
    "founded",
)

DAILY_KEY = ("ticker", "date")
INTRADAY_KEY = ("ticker", "datetime")

_OHLCV_DDL = "open double, high double, low double, close double, volume bigint"

CONSTITUENT_PAGES = "page_id bigint, list_name string, fetched_at timestamp, http_status int, html string"
TICKERS = (
    "ticker string, security string, gics_sector string, gics_sub_industry string, "
    "company_code string, founded string, updated timestamp"
)
PRICES = f"ticker string, date date, {_OHLCV_DDL}, updated timestamp"
INTRADAY = f"ticker string, datetime timestamp, {_OHLCV_DDL}, updated timestamp"
DAILY_FEED = (
    "row_id bigint, ticker string, date string, open string, high string, low string, "
    "close string, volume string, dividends string, stock_splits string, received_at timestamp"
)
INTRADAY_RESPONSES = (
    "response_id bigint, ticker string, fetched_at timestamp, "
    "headers array<struct<field: string, symbol: string>>, "
    "bars array<struct<datetime: string, cells: array<double>>>, error_text string"
)
INTRADAY_FEED = f"row_id bigint, ticker string, datetime timestamp, {_OHLCV_DDL}, received_at timestamp"
CORPORATE_ACTIONS = (
    "action_id bigint, ticker string, ex_date date, kind string, amount double, "
    "received_at timestamp"
)

CONSTITUENT_HISTORY = (
    "list_name string, ticker string, from_page_id bigint, gics_sector string, "
    "valid_from timestamp, valid_to timestamp, to_page_id bigint"
)
LIVE_INDICATORS = (
    "ticker string, date date, high double, low double, close double, updated timestamp, "
    "daily_return double, high_52w double, low_52w double, atr double, kc_upper double, "
    "kc_lower double"
)
LIVE_QUOTES = "ticker string, datetime timestamp, close double, previous_close double, day_return double"
BAND_ALERTS = (
    "ticker string, date date, side string, first_at timestamp, close double, band double, "
    "row_id bigint"
)
LIVE_BARS = f"ticker string, bucket_start timestamp, {_OHLCV_DDL}, bar_count bigint"
SECTOR_TURNOVER = "sector string, window_start timestamp, bar_count bigint, volume bigint, turnover double"
FEED_SESSIONS = "ticker string, first_at timestamp, last_at timestamp, bar_count bigint"
LATE_FEED_ROWS = f"{INTRADAY_FEED}, reject_reason string"

# Source file and raw text of a landing zone record that could not be parsed.
MALFORMED = "struct<file: string, text: string>"
REJECTED_DAILY_ROWS = f"{DAILY_FEED}, malformed {MALFORMED}, reject_reason string"

INPUT_SCHEMAS = {
    "constituent_pages": CONSTITUENT_PAGES,
    "tickers": TICKERS,
    "prices": PRICES,
    "daily_feed": DAILY_FEED,
    "intraday": INTRADAY,
    "intraday_responses": INTRADAY_RESPONSES,
    "intraday_feed": INTRADAY_FEED,
    "corporate_actions": CORPORATE_ACTIONS,
}


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from the query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
