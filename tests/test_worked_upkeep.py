"""Tests for load reports, constituent changes and audits, using small hand-checked datasets."""

from datetime import date

import pytest

from barwright import schemas
from barwright.operators import constituents, marks, quality
from barwright.operators.companies import detect_ticker_changes
from barwright.operators.conform import conform_daily_bars
from barwright.plans.loads import load_company_attributes
from barwright.sources import catalog
from barwright.sources.store import EmptyOverwriteError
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


def pages(*bodies):
    downloads = [
        (index, f"List {index}", RUN_AT, 200, body) for index, body in enumerate(bodies)
    ]
    return make_df(schemas.CONSTITUENT_PAGES, downloads)


def test_delivery_report_assigns_one_outcome_per_row():
    raw_rows = [
        ("A", day(0)),
        ("A", day(1)),
        ("A", day(1)),
        ("A", "n/a"),
        ("X", day(1)),
    ]
    raw_rows += [("NEW", date(2020, 3, 11)), ("NEW", date(2020, 3, 12))]
    feed_df = make_df(
        schemas.DAILY_FEED, [make_daily_row(i, *row) for i, row in enumerate(raw_rows)]
    )
    high_water_marks_df = marks.compute_high_water_marks(prices(A=[1.0]), "date")
    plan_df = marks.build_fetch_plan(
        companies("A", "NEW"), high_water_marks_df, RUN_AT.date()
    )
    report = dict(
        rows(
            marks.build_delivery_report(conform_daily_bars(feed_df), plan_df).drop(
                "received_at"
            )
        )
    )
    skip_reasons = ("not_new", "superseded", "bad_date", "unlisted", "too_old")
    assert report == {"loaded": 2, **dict.fromkeys(skip_reasons, 1)}


def test_ticker_changes_use_null_safe_sector_comparison():
    old_df = companies("SAME", "GONE", MOVED="X")
    new_df = companies("SAME", "MOVED", NEW="Y")
    assert rows(
        detect_ticker_changes(old_df, new_df),
        "ticker",
        "change_type",
        "old_sector",
        "new_sector",
    ) == [
        ("GONE", "removed", None, None),
        ("MOVED", "changed", "X", None),
        ("NEW", "added", None, "Y"),
    ]


def test_ticker_lineage_links_shared_codes_transitively_and_ignores_missing_codes():
    first_page = make_constituent_page(("C", "", "1"), ("B", "", "1"), "Y")
    second_page = make_constituent_page(("B", "", "2"), ("A", "", "2"), "Z")
    member_lists_df = constituents.extract_member_lists(
        constituents.page_tables(pages(first_page, second_page))
    )
    lineage_df = constituents.build_ticker_lineage(
        constituents.get_valid_pages(member_lists_df)
    )
    assert rows(lineage_df, "ticker", "family", "family_size") == [
        *((ticker, "A", 3) for ticker in "ABC"),
        ("Y", "Y", 1),
        ("Z", "Z", 1),
    ]


def test_company_attributes_load_accepts_arbitrary_headers(store):
    headers = ("Symbol", "Editor's side-note", "a.`b`", "A.`B`", "Updated", "")
    wide_page = make_constituent_page(("A", "note", "first", "second"), headers=headers)
    pages_df = pages(wide_page, make_constituent_page("B", headers=["Symbol"]))
    load_company_attributes(store, pages_df, RUN_AT)
    with pytest.raises(EmptyOverwriteError):
        load_company_attributes(store, pages_df.limit(0), RUN_AT)
    attributes_df = store.read(catalog.COMPANY_ATTRIBUTES)
    assert attributes_df.columns == ["ticker", "a.`b`", "editor's_side_note", "updated"]
    assert rows(constituents.unpivot_attributes(attributes_df)) == [
        ("A", "a.`b`", "first"),
        ("A", "editor's_side_note", "note"),
        ("B", "a.`b`", None),
        ("B", "editor's_side_note", None),
    ]
    assert store.read(catalog.PAGE_TABLES).count() == 2


def test_quality_audit_counts_rows_and_includes_unmatched_tickers_from_both_sides():
    invalid_record = ("A", day(2), 0.0, 1.0, 2.0, None, 1, LOADED_AT)
    records = [
        *make_price_records("A", [5.0]) * 3,
        invalid_record,
        *make_price_records("UNLISTED", [1.0]),
    ]
    assert rows(
        quality.audit_bar_quality(
            make_df(schemas.PRICES, records), companies("A", "NEW"), day(5)
        )
    ) == [
        ("A", True, 4, 2, 1, 1, 1, 1, 3),
        ("NEW", True, 0, 0, 0, 0, 0, 0, None),
        ("UNLISTED", False, 1, 0, 0, 0, 0, 0, 5),
    ]


def test_reconciliation_half_percent_tolerance_is_inclusive():
    closes = {"EDGE": 201.0, "OVER": 201.01, "VOID": None, "NO DAILY": 1.0}
    bars = [
        (ticker, at("2024-01-01 23:55"), *[close] * 4, 1, LOADED_AT)
        for ticker, close in closes.items()
    ]
    daily_df = prices(EDGE=[200.0], OVER=[200.0], VOID=[200.0])
    reconciled_df = quality.reconcile_intraday_with_daily(
        make_df(schemas.INTRADAY, bars), daily_df
    )
    assert dict(rows(reconciled_df, "ticker", "status")) == dict(
        zip(closes, ["match", "mismatch", "unknown", "no_daily"])
    )
