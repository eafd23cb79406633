"""Serving layer: filtered and sorted dashboard views over the stored tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.defaults import CHART_MONTHS
from barwright.functions.times import subtract_months
from barwright.operators import views
from barwright.operators.skew import join_lookup
from barwright.operators.windows import repartition_by_ticker
from barwright.schemas import BAR_VALUES, DAILY_KEY
from barwright.sources import catalog
from barwright.sources.catalog import Table
from barwright.sources.sizing import repartition_by_key
from barwright.sources.store import Store

_INDICATOR_COLUMNS = ("atr", "kc_upper", "kc_lower", "high_52w", "low_52w")


def read_screener(
    store: Store, sector: str = views.ALL_SECTORS, sort_by: str | None = None
) -> DataFrame:
    """Return the screener for one or all sectors, sorted best first by ``sort_by`` or by ticker."""
    screener = views.build_screener(
        store.read(catalog.TODAY_SNAPSHOT), store.read(catalog.PERIOD_RETURNS)
    )
    screener = views.filter_sector(screener, sector)
    return (
        views.sort_screener(screener, sort_by)
        if sort_by
        else screener.orderBy("ticker")
    )


def read_ticker_summary(store: Store, ticker: str) -> DataFrame:
    """Return the screener row for a ticker's chart header, or no rows for an unknown ticker."""
    return views.filter_ticker(read_screener(store), ticker)


def _read_chart_rows(store: Store, table: Table, as_of: date, months: int) -> DataFrame:
    """Read the rows in the chart's date range, pruning earlier year partitions."""
    partition_filter = col("bar_year") >= subtract_months(as_of, months).year
    return views.filter_chart_range(
        store.read(table, partitions=partition_filter), as_of, months
    )


def read_stock_chart(
    store: Store, ticker: str, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Return a ticker's recent bars with their bands, oldest first."""
    bars = views.filter_ticker(
        _read_chart_rows(store, catalog.DAILY_RETURNS, as_of, months), ticker
    )
    bars_with_bands = views.with_stored_bands(
        bars, _read_chart_rows(store, catalog.INDICATORS, as_of, months)
    )
    return views.build_stock_detail(bars_with_bands, as_of, months).orderBy("date")


def read_indicator_history(
    store: Store, ticker: str, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Return a ticker's recent indicators, oldest first."""
    indicators = _read_chart_rows(store, catalog.INDICATORS, as_of, months)
    return views.get_indicator_history(indicators, ticker, as_of, months).orderBy(
        "date"
    )


def choices(store: Store) -> DataFrame:
    """Return the snapshot's sector and ticker filter options, numbered and sorted per kind."""
    ticker_sectors = store.read(catalog.TODAY_SNAPSHOT).selectExpr(
        "ticker", "gics_sector AS sector"
    )
    return views.enumerate_filter_options(ticker_sectors).orderBy("kind", "position")


def read_dashboard(
    store: Store,
    as_of: date | None = None,
    months: int = CHART_MONTHS,
    ticker: str | None = None,
    sector: str | None = None,
) -> DataFrame:
    """Return recent bars and indicators for the snapshot's tickers; ``as_of`` defaults to today.

    Each row includes its ticker and sector positions from :func:`choices`, which filtering does
    not renumber. A ticker with no recent bars gets one row with a null date.
    """
    as_of = as_of or datetime.now(UTC).date()
    filter_options = choices(store)
    selected = store.read(catalog.TODAY_SNAPSHOT).select("ticker", "gics_sector")
    bars = _read_chart_rows(store, catalog.DAILY_RETURNS, as_of, months).select(
        *DAILY_KEY, *BAR_VALUES
    )
    indicators = _read_chart_rows(store, catalog.INDICATORS, as_of, months).select(
        *DAILY_KEY, *_INDICATOR_COLUMNS
    )
    if ticker is not None:
        selected, bars, indicators = (
            views.filter_ticker(df, ticker) for df in (selected, bars, indicators)
        )
    if sector is not None:
        selected = selected.filter(col("gics_sector") == sector)

    def get_positions(kind: str, column: str) -> DataFrame:
        options = filter_options.filter(col("kind") == kind)
        return options.selectExpr(f"choice AS {column}", f"position AS {kind}_position")

    sector_positions = get_positions("sector", "gics_sector")
    selected = join_lookup(
        selected, sector_positions, ["gics_sector"], "left", spread_by="ticker"
    )
    ticker_metadata = selected.join(get_positions("ticker", "ticker"), "ticker")
    ticker_metadata = ticker_metadata.select(
        "ticker", "ticker_position", "gics_sector", "sector_position"
    )

    # The files contain the full history, so count the filtered bars instead of estimating. Use the
    # same partition count on both sides of each join, or Spark would reduce one to match the other.
    row_count = bars.count()
    bars, indicators = (
        repartition_by_key(df, DAILY_KEY, row_count) for df in (bars, indicators)
    )
    chart_data = repartition_by_ticker(
        bars.join(indicators, list(DAILY_KEY), "left"), row_count
    )
    return repartition_by_ticker(ticker_metadata, row_count).join(
        chart_data, "ticker", "left"
    )


def read_sector_returns(store: Store) -> DataFrame:
    """Return mean returns per sector, sorted by one-month return descending."""
    sector_returns = views.compute_sector_returns(
        store.read(catalog.PERIOD_RETURNS), store.read(catalog.TICKERS)
    )
    return sector_returns.orderBy("position")


def read_sector_chart(store: Store, period: str = "one_week_pct") -> DataFrame:
    """Return sector returns for the given period in ascending order."""
    if period not in views.PERIOD_COLUMNS:
        raise ValueError(
            f"unknown period {period!r}; choose one of {views.PERIOD_COLUMNS}"
        )
    ranked_sectors = views.rank_sectors_by_period(read_sector_returns(store))
    return ranked_sectors.filter(col("period") == period).orderBy("position")
