"""Ingestion jobs for the company list and new price bars.

Invalid input is quarantined without blocking valid rows. Only bars after each ticker's high-water
mark are appended, so loads are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.defaults import BACKFILL_YEARS, INTRADAY_INTERVAL, INTRADAY_PERIOD
from barwright.functions.times import parse_duration, to_utc, timestamp_literal
from barwright.operators import conform, constituents, marks
from barwright.operators.bars import (
    feed_bars,
    get_latest_records,
    roll_up,
    with_updated_timestamp,
)
from barwright.operators.skew import broadcast_if_small
from barwright.schemas import BAR_VALUES, COMPANY_COLUMNS, DAILY_KEY, INTRADAY_KEY
from barwright.sources import catalog
from barwright.sources.catalog import Table
from barwright.sources.scratch import checkpoint
from barwright.sources.sizing import estimate_row_count, repartition_by_key
from barwright.sources.store import Store, WriteResult

# Maps each fact table to its high-water mark table and the time column it tracks.
_HIGH_WATER_MARK_TABLES = {
    catalog.PRICES: (catalog.PRICE_WATERMARKS, "date"),
    catalog.INTRADAY: (catalog.INTRADAY_WATERMARKS, "datetime"),
}


def parse_new_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Return the first table of each page, parsing only pages that are not already stored."""
    if not store.exists(catalog.PAGE_TABLES):
        return store.append(
            catalog.PAGE_TABLES, constituents.parse_successful_pages(pages)
        ).rows
    parsed_ids = broadcast_if_small(store.read(catalog.PAGE_TABLES).select("page_id"))
    new_pages = pages.join(parsed_ids, "page_id", "left_anti")
    store.append(catalog.PAGE_TABLES, constituents.parse_successful_pages(new_pages))
    return store.read(catalog.PAGE_TABLES).join(
        pages.select("page_id"), "page_id", "left_semi"
    )


def _get_current_companies(
    store: Store, pages: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    member_lists = constituents.extract_member_lists(
        parse_new_pages(store, pages), columns
    )
    store.append_unseen(
        catalog.REJECTED_PAGES, constituents.get_rejected_pages(member_lists)
    )
    return constituents.get_current_companies(
        constituents.get_valid_pages(member_lists)
    )


def load_tickers(
    store: Store,
    pages: DataFrame,
    run_time: datetime,
    columns: Sequence[str] = COMPANY_COLUMNS,
) -> WriteResult:
    """Overwrite the company table from each list's latest valid page.

    If no page is valid, the job fails and leaves the existing table intact, since an empty one
    would block every other load.
    """
    companies = _get_current_companies(store, pages, columns)
    return store.replace(
        catalog.TICKERS, with_updated_timestamp(companies, run_time), allow_empty=False
    )


def load_company_attributes(
    store: Store, pages: DataFrame, run_time: datetime
) -> WriteResult:
    """Load companies like :func:`load_tickers`, into a table with a schema derived from the pages."""
    companies = checkpoint(_get_current_companies(store, pages, columns=None))
    attributes = with_updated_timestamp(
        constituents.pivot_attributes(companies), run_time
    )
    return store.replace(catalog.COMPANY_ATTRIBUTES, attributes, allow_empty=False)


def get_high_water_marks(store: Store, table: Table) -> DataFrame:
    """Update and return each ticker's high-water mark for the prices or intraday table.

    The marks are stored in a small separate table, updated incrementally from unprocessed writes.
    A load therefore scans only the previous load instead of the full history, and a crash between
    a load and the next high-water mark update loses no data.
    """
    marks_table, time_col = _HIGH_WATER_MARK_TABLES[table]
    changes = store.changes(table, since_build_of=marks_table)
    if changes.built_from == store.version(marks_table).built_from:
        return store.read(marks_table)
    bars = changes.rows.select("ticker", time_col)
    if not changes.is_whole_table:
        bars = bars.union(store.read(marks_table))
    high_water_marks = marks.compute_high_water_marks(bars, time_col)
    return store.replace(
        marks_table, high_water_marks, built_from=changes.built_from
    ).rows


def validate_daily_rows(store: Store, feed: DataFrame) -> DataFrame:
    """Cast raw daily rows and quarantine invalid ones. Return both valid and invalid rows."""
    conformed = checkpoint(conform.conform_daily_bars(feed))
    store.append_unseen(
        catalog.REJECTED_DAILY_ROWS, conform.get_rejected_daily_rows(conformed)
    )
    return conformed


def validate_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Return valid bars from the feed responses, quarantining failed calls and invalid rows."""
    flattened = checkpoint(conform.flatten_responses(responses))
    store.append_unseen(
        catalog.REJECTED_RESPONSES, conform.get_rejected_responses(flattened)
    )
    return conform.get_valid_rows(flattened)


def prepare_daily_bars(store: Store, feed: DataFrame) -> DataFrame:
    """Validate and deduplicate the feed, keeping the last valid row received per ticker and date."""
    valid_rows = conform.get_valid_rows(validate_daily_rows(store, feed))
    # The validated rows are checkpointed, so estimate the row count from the feed's input files.
    partitioned = repartition_by_key(valid_rows, DAILY_KEY, estimate_row_count(feed))
    return get_latest_records(partitioned, DAILY_KEY, "row_id").select(
        *DAILY_KEY, *BAR_VALUES
    )


def load_daily_prices(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    run_time: datetime,
    years: int = BACKFILL_YEARS,
) -> WriteResult:
    """Append new daily bars for listed tickers, backfilling ``years`` years for new tickers."""
    return append_daily_bars(
        store, prepare_daily_bars(store, feed), tickers, run_time, years
    )


def append_daily_bars(
    store: Store,
    incoming: DataFrame,
    tickers: DataFrame,
    run_time: datetime,
    years: int = BACKFILL_YEARS,
) -> WriteResult:
    """Run the append step of :func:`load_daily_prices` on bars from :func:`prepare_daily_bars`."""
    as_of = to_utc(run_time).date()
    fetch_plan = marks.build_fetch_plan(
        tickers, get_high_water_marks(store, catalog.PRICES), as_of, years
    )
    # Broadcast the plan so the bars stay in small partitions for the sort by year on write.
    bars = marks.filter_by_fetch_plan(incoming, broadcast_if_small(fetch_plan))
    return store.append(catalog.PRICES, with_updated_timestamp(bars, run_time))


def _append_intraday(
    store: Store, bars: DataFrame, tickers: DataFrame, run_time: datetime
) -> WriteResult:
    new_bars = marks.filter_new_intraday_bars(
        bars, tickers, get_high_water_marks(store, catalog.INTRADAY)
    )
    output_df = with_updated_timestamp(
        new_bars.select(*INTRADAY_KEY, *BAR_VALUES), run_time
    )
    return store.append(catalog.INTRADAY, output_df)


def load_intraday_prices(
    store: Store,
    responses: DataFrame,
    tickers: DataFrame,
    run_time: datetime,
    period: str = INTRADAY_PERIOD,
) -> WriteResult:
    """Append listed tickers' new bars in the trailing period, using the latest response per bar."""
    recent_rows = marks.filter_trailing_period(
        validate_responses(store, responses), run_time, period
    )
    bars = get_latest_records(
        recent_rows, INTRADAY_KEY, "struct(response_id, position)"
    )
    return _append_intraday(store, bars, tickers, run_time)


def load_intraday_rollup(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    run_time: datetime,
    interval: str = INTRADAY_INTERVAL,
    period: str = INTRADAY_PERIOD,
) -> WriteResult:
    """Roll up fine-grained feed bars to ``interval`` and append new buckets for listed tickers.

    Partial buckets at either end of the period are excluded because stored buckets are never
    updated.
    """
    store.append_unseen(catalog.KEYLESS_FEED_ROWS, conform.get_null_key_rows(feed))
    source_bars = feed_bars(marks.filter_trailing_period(feed, run_time, period))
    buckets = roll_up(source_bars, interval).withColumnRenamed(
        "bucket_start", "datetime"
    )
    closed_buckets = buckets.filter(
        col("datetime")
        <= timestamp_literal(to_utc(run_time) - parse_duration(interval))
    )
    complete_buckets = marks.filter_trailing_period(closed_buckets, run_time, period)
    return _append_intraday(store, complete_buckets, tickers, run_time)
