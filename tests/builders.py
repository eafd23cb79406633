"""Helpers that build small test tables and collect results as Python values."""

from datetime import UTC, date, datetime, timedelta
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright import schemas

FIRST_DAY = date(2024, 1, 1)
LOADED_AT = datetime(2025, 3, 7, 23, tzinfo=UTC)
RUN_AT = datetime(2025, 3, 12, 23, tzinfo=UTC)


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2025-03-10 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-10 {text}"
    ).replace(tzinfo=UTC)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_arrow_table(ddl: str, records) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def make_df(ddl: str, records) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def collect_ordered(df: DataFrame, column: str, by: str = "date") -> list:
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [value for _, value in rows(df, by, column)]


def only(df: DataFrame) -> dict:
    (record,) = df.toArrow().to_pylist()
    return record


def make_price_records(ticker: str, closes, first: int = 0) -> list[tuple]:
    """Build bars for consecutive days, with open equal to close and high/low at close +/- 0.5."""
    records = []
    for offset, close in enumerate(closes, first):
        high, low = (None, None) if close is None else (close + 0.5, close - 0.5)
        records.append((ticker, day(offset), close, high, low, close, 100, LOADED_AT))
    return records


def prices(**closes) -> DataFrame:
    return make_df(
        schemas.PRICES, [r for t, c in closes.items() for r in make_price_records(t, c)]
    )


def make_returns_df(returns_by_ticker: dict) -> DataFrame:
    """Build daily returns for consecutive days, converting NaN to null."""
    records = [
        (ticker, day(offset), None if value != value else float(value))
        for ticker, values in returns_by_ticker.items()
        for offset, value in enumerate(values)
    ]
    return make_df("ticker string, date date, daily_return double", records)


def companies(*unclassified: str, **sectors) -> DataFrame:
    """Build a company table, using each ticker's sector as its sub-industry."""
    ticker_sectors = dict.fromkeys(unclassified) | sectors
    records = [
        (t, f"{t} Inc.", s, s, None, None, LOADED_AT) for t, s in ticker_sectors.items()
    ]
    return make_df(schemas.TICKERS, records)


def make_daily_row(
    row_id: int, ticker, bar_date, close="10", received: datetime = RUN_AT, **text
) -> tuple:
    """Build a raw daily feed row. Override other fields with keyword arguments."""
    fields = {"open": "10", "high": "11", "low": "9", "close": close, "volume": "100"}
    fields |= {"dividends": "0.0", "stock_splits": "0.0"} | text
    return (row_id, ticker, bar_date and str(bar_date), *fields.values(), received)


def make_intraday_row(
    row_id: int, ticker, event_time, close=10.0, received=None, volume=1
) -> tuple:
    """Build an intraday feed row with equal OHLC prices. ``received`` defaults to event time."""
    return (
        row_id,
        ticker,
        event_time and at(event_time),
        *[close] * 4,
        volume,
        at(received or event_time),
    )


def make_intraday_response(
    response_id: int, ticker: str, fetched_at: datetime, closes, error=None
) -> tuple:
    """Build an intraday response from (timestamp string, close) pairs."""
    bars = [(timestamp, [close, 100.0]) for timestamp, close in closes]
    return (
        response_id,
        ticker,
        fetched_at,
        [("Close", ticker), ("Volume", ticker)],
        bars,
        error,
    )


def make_constituent_page(
    *members, headers=("Symbol", "GICS Sector", "Company Code")
) -> str:
    """Build an HTML page of index constituents. Each member is a symbol or a tuple of cells."""
    table = [
        headers,
        *((member,) if isinstance(member, str) else member for member in members),
    ]
    markup = (
        "".join(f"<td>{escape(cell or '')}</td>" for cell in row) for row in table
    )
    return (
        "<html><table>"
        + "".join(f"<tr>{cells}</tr>" for cells in markup)
        + "</table></html>"
    )
