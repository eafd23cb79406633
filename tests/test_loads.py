"""Tests for the load jobs: appended rows, quarantined rows and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from barwright import schemas
from barwright.plans import loads
from barwright.sources import catalog
from barwright.sources.store import EmptyOverwriteError
from tests.builders import (
    LOADED_AT,
    RUN_AT,
    make_intraday_response,
    at,
    companies,
    make_daily_row,
    day,
    make_intraday_row,
    make_df,
    make_constituent_page,
    prices,
    rows,
)


def test_load_tickers_uses_latest_valid_page_per_list(store):
    pages = make_df(
        schemas.CONSTITUENT_PAGES,
        [
            (1, "Main", at("09:00"), 200, make_constituent_page(("GONE", "Old"))),
            (
                2,
                "Main",
                at("10:00"),
                200,
                make_constituent_page(("A", "Older"), ("B", "First"), ("B", "Again")),
            ),
            (3, "Main", at("12:00"), 503, make_constituent_page("ERROR")),
            (
                4,
                "Side",
                at("11:00"),
                200,
                make_constituent_page(("A", "Newer page"), ("", "No symbol")),
            ),
            (5, "Side", at("12:00"), 200, make_constituent_page()),
            (6, "Side", at("13:00"), 200, None),
        ],
    )
    assert loads.load_tickers(store, pages, RUN_AT).row_count == 2
    stored = rows(
        store.read(catalog.TICKERS), "ticker", "gics_sector", "founded", "updated"
    )
    assert stored == [("A", "Newer page", None, RUN_AT), ("B", "First", None, RUN_AT)]
    reasons = rows(store.read(catalog.REJECTED_PAGES), "page_id", "reject_reason")
    assert reasons == [(3, "http_status"), (5, "no_members"), (6, "no_table")]

    with pytest.raises(EmptyOverwriteError):
        loads.load_tickers(store, pages.filter("page_id IN (3, 5)"), RUN_AT)
    assert store.read(catalog.TICKERS).count() == 2
    assert store.read(catalog.REJECTED_PAGES).count() == 3


def test_load_tickers_supports_custom_columns(store):
    html = make_constituent_page(("A", "Oslo"), headers=("Symbol", "Head Office"))
    pages = make_df(schemas.CONSTITUENT_PAGES, [(1, "Main", RUN_AT, 200, html)])
    assert rows(loads.load_tickers(store, pages, RUN_AT, ["head_office"]).rows) == [
        ("A", "Oslo", RUN_AT)
    ]


def test_daily_load_appends_only_bars_after_high_water_mark(store):
    store.replace(catalog.PRICES, prices(A=[1.0, 2.0]))
    feed = make_df(
        schemas.DAILY_FEED,
        [
            make_daily_row(1, "A", day(1), "99"),
            make_daily_row(2, "A", day(2), "3"),
            make_daily_row(3, "A", day(2), "NaN"),
            make_daily_row(4, "A", day(2), "n/a"),
            make_daily_row(5, "A", "n/a"),
            make_daily_row(6, "NEW", "2020-03-11"),
            make_daily_row(7, "NEW", "2020-03-12"),
            make_daily_row(8, "UNLISTED", day(2)),
        ],
    )
    tickers = companies("A", "NEW")
    written = loads.load_daily_prices(store, feed, tickers, RUN_AT)
    assert written.row_count == 2
    assert rows(written.rows, "ticker", "date", "close", "updated") == [
        ("A", day(2), None, RUN_AT),
        ("NEW", date(2020, 3, 12), 10.0, RUN_AT),
    ]
    assert loads.load_daily_prices(store, feed, tickers, RUN_AT).row_count == 0
    files_before = set(Path(store.root).rglob("*"))
    loads.load_daily_prices(store, feed, tickers, RUN_AT)
    assert set(Path(store.root).rglob("*")) == files_before
    assert store.read(catalog.PRICES).count() == 4
    rejected = rows(
        store.read(catalog.REJECTED_DAILY_ROWS), "row_id", "close", "reject_reason"
    )
    assert rejected == [(4, "n/a", "close"), (5, "10", "date")]


def test_high_water_marks_track_prices_incrementally(store):
    assert rows(loads.get_high_water_marks(store, catalog.PRICES)) == []
    store.append(catalog.PRICES, prices(A=[1.0, 2.0]))
    assert rows(loads.get_high_water_marks(store, catalog.PRICES)) == [("A", day(1))]

    store.append(catalog.PRICES, prices(B=[1.0]))
    assert rows(
        store.changes(catalog.PRICES, catalog.PRICE_WATERMARKS).rows, "ticker"
    ) == [("B",)]
    assert rows(loads.get_high_water_marks(store, catalog.PRICES)) == [
        ("A", day(1)),
        ("B", day(0)),
    ]

    store.replace(catalog.PRICES, prices(A=[1.0]))
    assert rows(loads.get_high_water_marks(store, catalog.PRICES)) == [("A", day(0))]


def test_intraday_load_compares_timestamps_not_strings(store):
    store.replace(
        catalog.INTRADAY,
        make_df(schemas.INTRADAY, [("A", at("14:30"), *[None] * 5, LOADED_AT)]),
    )
    closes = [
        ("2025-03-10T15:30:00+01:00", 1.0),
        ("2025-03-10T09:35:00-05:00", 2.0),
        ("NaT", 3.0),
    ]
    responses = make_df(
        schemas.INTRADAY_RESPONSES,
        [
            make_intraday_response(1, "A", RUN_AT, closes),
            make_intraday_response(2, "A", RUN_AT, closes, error="timeout"),
        ],
    )
    assert (
        loads.load_intraday_prices(
            store, responses, companies("A"), RUN_AT, "1d"
        ).row_count
        == 0
    )
    written = loads.load_intraday_prices(store, responses, companies("A"), RUN_AT)
    assert rows(written.rows, "datetime", "close") == [(at("14:35"), 2.0)]
    assert (
        loads.load_intraday_prices(store, responses, companies("A"), RUN_AT).row_count
        == 0
    )
    rejected = rows(
        store.read(catalog.REJECTED_RESPONSES), "response_id", "reject_reason"
    )
    assert rejected == [(1, "datetime"), (2, "failed_call")]


def test_intraday_rollup_loads_only_complete_buckets(store):
    times = ["09:08", "09:50", "10:00", "10:06", "10:08"]
    records = [make_intraday_row(n, "A", bar_time) for n, bar_time in enumerate(times)]
    feed = make_df(
        schemas.INTRADAY_FEED, [*records, make_intraday_row(9, None, "10:00")]
    )

    def load_rollup(now):
        written = loads.load_intraday_rollup(
            store, feed, companies("A"), at(now), "15m", "1h"
        )
        return rows(written.rows, "datetime", "volume")

    assert load_rollup("10:07") == [(at("09:45"), 1)]
    assert load_rollup("10:15") == [(at("10:00"), 3)]
    assert load_rollup("10:15") == []
    assert rows(store.read(catalog.KEYLESS_FEED_ROWS), "row_id", "reject_reason") == [
        (9, "ticker")
    ]
