"""Maintenance jobs that repair, compact and audit the store."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barwright.operators import constituents, quality, revisions
from barwright.operators.bars import deduplicate_daily_bars, with_updated_timestamp
from barwright.operators.companies import filter_by_tickers
from barwright.operators.skew import broadcast_if_small
from barwright.plans.loads import prepare_daily_bars, parse_new_pages
from barwright.schemas import DAILY_KEY
from barwright.sources import catalog
from barwright.sources.scratch import checkpoint, checkpoint_to_parquet
from barwright.sources.store import Store, WriteResult

log = logging.getLogger(__name__)


def upsert_revised_bars(
    store: Store, feed: DataFrame, tickers: DataFrame, run_time: datetime
) -> tuple[WriteResult, dict[str, int]]:
    """Upsert the feed's bars into the prices table, regardless of their age.

    Only year partitions present in the feed are read, and only changed ones are rewritten.
    Overwrites ``price_revisions`` with the incoming bars and their ``merge_action``, and returns
    that write result along with the row count per action.
    """
    incoming = checkpoint(filter_by_tickers(prepare_daily_bars(store, feed), tickers))
    existing = _read_bars_for_years(store, _collect_years(incoming))
    classified = with_updated_timestamp(
        revisions.classify_upsert_actions(existing, incoming), run_time
    )
    classified = store.replace(catalog.PRICE_REVISIONS, classified)

    changed = classified.rows.filter("merge_action != 'kept'").drop("merge_action")
    if years := _collect_years(changed):
        unchanged = _read_bars_for_years(store, years).join(
            changed, list(DAILY_KEY), "left_anti"
        )
        store.replace_partitions(catalog.PRICES, unchanged.unionByName(changed), years)
    action_counts = dict(classified.rows.groupBy("merge_action").count().collect())
    log.info("%s: merged %s", catalog.PRICES, action_counts)
    return classified, action_counts


def _collect_years(bars: DataFrame) -> list[int]:
    return [year for (year,) in bars.select(F.year("date")).distinct().collect()]


def _read_bars_for_years(store: Store, years: list[int]) -> DataFrame:
    return deduplicate_daily_bars(
        store.read(catalog.PRICES, partitions=col("bar_year").isin(years))
    )


def compact_prices(store: Store) -> DataFrame:
    """Deduplicate and rewrite the prices table, and report the rows removed per year.

    Each file in a year partition holds one sorted range of tickers, so ticker lookups skip most
    files and large partitions are written by multiple tasks.
    """
    sort_keys = (F.year("date"), *DAILY_KEY)
    prices = store.read(catalog.PRICES)
    bars_with_counts = checkpoint_to_parquet(
        revisions.deduplicate_with_counts(prices), "compaction"
    )
    bars = bars_with_counts.select(*prices.columns).repartitionByRange(*sort_keys)
    write_result = store.replace(catalog.PRICES, bars.sortWithinPartitions(*sort_keys))
    return revisions.build_compaction_report(bars_with_counts, write_result.rows)


def audit_prices(
    store: Store, prices: DataFrame, tickers: DataFrame, as_of: date
) -> DataFrame:
    """Store invalid price rows with their rule violations, and return a summary per ticker."""
    store.replace(catalog.FAULTY_BARS, quality.faulty_bars(prices))
    return quality.audit_bar_quality(prices, tickers, as_of)


def merge_constituent_history(store: Store, pages: DataFrame) -> WriteResult:
    """Update the membership history to reflect all parsed pages in the store.

    Pages may arrive out of order. Newer pages extend their list's membership intervals. If a page
    is older than one already merged, that list's history is rebuilt from its parsed pages.
    """

    def extract_valid_pages(page_tables: DataFrame) -> DataFrame:
        return constituents.get_valid_pages(
            constituents.extract_member_lists(page_tables, ["gics_sector"])
        )

    parse_new_pages(store, pages)
    changes = store.changes(
        catalog.PAGE_TABLES, since_build_of=catalog.CONSTITUENT_HISTORY
    )
    pending_pages, history = changes.rows, None
    if not changes.is_whole_table:
        parsed_pages = store.read(catalog.PAGE_TABLES)
        merged_pages = parsed_pages.join(
            pending_pages.select("page_id"), "page_id", "left_anti"
        )
        lists_to_rebuild = broadcast_if_small(
            constituents.find_lists_with_late_pages(pending_pages, merged_pages)
        )
        pending_pages = pending_pages.unionByName(
            merged_pages.join(lists_to_rebuild, "list_name", "left_semi")
        )
        history = store.read(catalog.CONSTITUENT_HISTORY).join(
            lists_to_rebuild, "list_name", "left_anti"
        )
    intervals = constituents.build_membership_intervals(
        checkpoint(extract_valid_pages(pending_pages)), history
    )
    return store.replace(
        catalog.CONSTITUENT_HISTORY, intervals, built_from=changes.built_from
    )
