"""Tests for price upserts, compaction and audits, and for constituent history merges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barwright import schemas
from barwright.plans import maintenance
from barwright.sources import catalog
from tests.builders import (
    LOADED_AT,
    RUN_AT,
    at,
    companies,
    make_daily_row,
    day,
    make_df,
    make_constituent_page,
    make_price_records,
    prices,
    rows,
)


def test_upsert_applies_revisions_idempotently(store):
    store.replace(catalog.PRICES, prices(A=[10.0, 10.0, 10.0]))
    unchanged_row = make_daily_row(1, "A", day(0), high="10.5", low="9.5")
    other_rows = [
        make_daily_row(2, "A", day(1), ""),
        make_daily_row(3, "A", day(-1)),
        make_daily_row(4, "A", "n/a"),
    ]
    feed = make_df(schemas.DAILY_FEED, [unchanged_row, *other_rows])
    expected = [
        (day(-1), 10.0, RUN_AT),
        (day(0), 10.0, LOADED_AT),
        (day(1), None, RUN_AT),
    ]
    for action_counts in ({"kept": 1, "revised": 1, "inserted": 1}, {"kept": 3}):
        assert (
            maintenance.upsert_revised_bars(store, feed, companies("A"), RUN_AT)[1]
            == action_counts
        )
        assert (
            rows(store.read(catalog.PRICES), "date", "close", "updated")[:3] == expected
        )
    assert store.read(catalog.PRICES).columns == prices().columns
    assert store.read(catalog.REJECTED_DAILY_ROWS).count() == 1


def test_upsert_rewrites_only_changed_year_partitions(store):
    existing = [
        record
        for year in range(3)
        for record in make_price_records("A", [5.0, 5.0], -366 * year)
    ]
    store.replace(catalog.PRICES, make_df(schemas.PRICES, existing))
    for n, revised_date in enumerate((day(0), day(-366)), 1):
        files_before = set(store.read(catalog.PRICES).inputFiles())
        feed = make_df(schemas.DAILY_FEED, [make_daily_row(n, "A", revised_date)])
        maintenance.upsert_revised_bars(store, feed, companies("A"), RUN_AT)
        upserted = store.read(catalog.PRICES)
        changed_partitions = {
            Path(file).parent.name for file in files_before ^ set(upserted.inputFiles())
        }
        assert changed_partitions == {f"bar_year={revised_date.year}"}
        assert rows(upserted, "close") == [(5.0,)] * (6 - n) + [(10.0,)] * n
    active_dirs = {Path(file).parent.parts[-2:] for file in upserted.inputFiles()}
    all_dirs = {
        path.parts[-2:]
        for path in Path(store.path(catalog.PRICES)).glob("*/bar_year=*")
    }
    superseded_dirs = {
        Path(path).parts[-2:] for path in store.superseded(catalog.PRICES)
    }
    assert superseded_dirs == all_dirs - active_dirs and len(superseded_dirs) == 2
    assert_price_file_columns(store)


def assert_price_file_columns(store):
    for file in store.read(catalog.PRICES).inputFiles():
        assert pq.read_schema(file).names == prices().columns


def test_compaction_partitions_by_year_and_is_idempotent(store):
    old, new = make_price_records("A", [1.0, 2.0], first=-1)
    reloaded = (*new[:5], None, new[6], RUN_AT)
    store.replace(
        catalog.PRICES,
        make_df(schemas.PRICES, [old, (*old[:-1], RUN_AT), new, reloaded]),
    )
    assert rows(maintenance.compact_prices(store)) == [
        (2023, 2, 1, 1, 0, 1.0),
        (2024, 2, 1, 1, 1, None),
    ]
    partitions = {
        Path(file).parent.name for file in store.read(catalog.PRICES).inputFiles()
    }
    assert partitions == {"bar_year=2023", "bar_year=2024"}
    assert_price_file_columns(store)
    assert rows(maintenance.compact_prices(store), "rows_before", "rows_after") == [
        (1, 1),
        (1, 1),
    ]


def test_audit_stores_invalid_rows_with_violated_rules(store):
    valid, duplicate, reloaded = make_price_records("A", [5.0, 5.0, 5.0])
    invalid = ("A", day(3), 0.0, 1.0, 2.0, None, 1, LOADED_AT)
    records = [valid, duplicate, duplicate, reloaded, (*reloaded[:-1], RUN_AT), invalid]
    maintenance.audit_prices(
        store, make_df(schemas.PRICES, records), companies(), RUN_AT.date()
    )
    assert rows(store.read(catalog.FAULTY_BARS), "date", "broken_rules") == [
        (day(1), ["repeated"]),
        (day(2), ["superseded"]),
        (day(3), ["null", "non_positive", "inverted", "outside"]),
    ]


@pytest.mark.parametrize("first", ["1, 2, 3", "1, 2, 6", "4, 5, 6"])
def test_membership_intervals_are_independent_of_merge_order(store, first):
    pages = make_df(
        schemas.CONSTITUENT_PAGES,
        [
            (
                1,
                "Main",
                at("01:00"),
                200,
                make_constituent_page(("A", "Tools"), "B", "C"),
            ),
            (2, "Side", at("01:00"), 200, make_constituent_page("A")),
            (3, "Main", at("02:00"), 200, make_constituent_page(("A", "Tools"), "C")),
            (4, "Main", at("02:00"), 200, make_constituent_page(("A", "Nets"), "C")),
            (5, "Main", at("03:00"), 500, make_constituent_page("A")),
            (
                6,
                "Main",
                at("04:00"),
                200,
                make_constituent_page(("A", "Nets"), "B", "C"),
            ),
        ],
    )
    maintenance.merge_constituent_history(store, pages.filter(f"page_id IN ({first})"))
    for batch in (pages.filter(f"page_id NOT IN ({first})"), pages):
        history = maintenance.merge_constituent_history(store, batch).rows
        assert rows(history.drop("to_page_id")) == [
            ("Main", "A", 1, "Tools", at("01:00"), at("02:00")),
            ("Main", "A", 4, "Nets", at("02:00"), None),
            ("Main", "B", 1, None, at("01:00"), at("02:00")),
            ("Main", "B", 6, None, at("04:00"), None),
            ("Main", "C", 1, None, at("01:00"), None),
            ("Side", "A", 2, None, at("01:00"), None),
        ]
