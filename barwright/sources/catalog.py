"""Catalog of the store's table definitions, grouped by layer."""

from dataclasses import dataclass

from barwright import schemas


@dataclass(frozen=True)
class Table:
    """A table's location and storage layout.

    A table with a ``schema`` is always read with that schema and is empty until written. ``key``
    is required for upserts and deduplicated appends. ``partition`` holds the partition column and
    its SQL expression. A ``streamed`` table is written by Spark's streaming file sink instead of
    by the store.
    """

    layer: str
    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partition: tuple[str, str] | None = None
    streamed: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


_TABLE_REGISTRY: dict[tuple[str, str], Table] = {}


def _register_table(
    layer: str, name: str, schema: str | None = None, **options
) -> Table:
    return _TABLE_REGISTRY.setdefault(
        (layer, name), Table(layer, name, schema, **options)
    )


def find_table(layer: str, name: str) -> Table:
    """Look up a registered table by layer and name, falling back to a default definition."""
    return _TABLE_REGISTRY.get((layer, name), Table(layer, name))


_BY_YEAR = ("bar_year", "year(date)")
_BY_DAY = ("bar_date", "date")
_BY_UTC_DAY = (
    "bar_date",
    "date_from_unix_date(int(floor(unix_seconds(datetime) / 86400)))",
)

PAGE_TABLES = _register_table("raw", "page_tables")
TICKERS = _register_table("raw", "tickers")
COMPANY_ATTRIBUTES = _register_table("raw", "company_attributes")
PRICES = _register_table("raw", "prices", schemas.PRICES, partition=_BY_YEAR)
PRICE_WATERMARKS = _register_table("raw", "price_marks")
PRICE_REVISIONS = _register_table("raw", "price_revisions")
INTRADAY = _register_table("raw", "intraday", schemas.INTRADAY, partition=_BY_UTC_DAY)
INTRADAY_WATERMARKS = _register_table("raw", "intraday_marks")
DAILY_RETURNS = _register_table("raw", "daily_returns", partition=_BY_YEAR)
INDICATORS = _register_table("raw", "indicators", partition=_BY_YEAR)
RECENT_BARS = _register_table("raw", "recent_bars")
CONSTITUENT_HISTORY = _register_table(
    "raw", "constituent_history", schemas.CONSTITUENT_HISTORY
)

TICKER_FIGURES = _register_table("analytics", "ticker_figures")
TODAY_SNAPSHOT = _register_table("analytics", "today_snapshot")
PRICE_ARRAYS = _register_table("analytics", "price_arrays")
PERIOD_RETURNS = _register_table("analytics", "period_returns")
MODEL_QUALITY = _register_table("analytics", "model_quality")

LIVE_QUOTES = _register_table("live", "quotes", schemas.LIVE_QUOTES, key=("ticker",))
LIVE_INDICATORS = _register_table(
    "live",
    "indicators",
    schemas.LIVE_INDICATORS,
    key=("ticker", "date"),
    partition=_BY_YEAR,
)
LIVE_RECENT_BARS = _register_table("live", "recent_bars")
BAND_ALERTS = _register_table(
    "live",
    "band_alerts",
    schemas.BAND_ALERTS,
    key=("ticker", "date", "side"),
    partition=_BY_DAY,
)
LIVE_BARS = _register_table("live", "interval_bars", schemas.LIVE_BARS, streamed=True)
SECTOR_TURNOVER = _register_table(
    "live", "sector_turnover", schemas.SECTOR_TURNOVER, streamed=True
)
FEED_SESSIONS = _register_table(
    "live", "feed_sessions", schemas.FEED_SESSIONS, streamed=True
)

REJECTED_PAGES = _register_table("quarantine", "pages", key=("page_id",))
REJECTED_DAILY_ROWS = _register_table(
    "quarantine",
    "daily_rows",
    schemas.REJECTED_DAILY_ROWS,
    key=("row_id", *schemas.DAILY_KEY, *schemas.BAR_VALUES, "received_at", "malformed"),
)
REJECTED_RESPONSES = _register_table(
    "quarantine", "responses", key=("response_id", "position")
)
KEYLESS_FEED_ROWS = _register_table("quarantine", "keyless_feed_rows", key=("row_id",))
LATE_FEED_ROWS = _register_table(
    "quarantine", "late_feed_rows", schemas.LATE_FEED_ROWS, streamed=True
)
FAULTY_BARS = _register_table("quarantine", "faulty_bars")
