"""Tests for the nightly refresh, failure recovery and incremental table updates."""

import re
from datetime import timedelta

import pytest

from barwright import schemas
from barwright.plans import derived, serving
from barwright.plans.refresh import STEPS, refresh, build_refresh_report
from barwright.sources import catalog
from barwright.sources.files import FileSystemClient
from barwright.sources.store import MissingTableError, Store
from tests.builders import (
    RUN_AT,
    make_daily_row,
    day,
    make_df,
    make_constituent_page,
    make_price_records,
    prices,
    rows,
)
from tests.compare import assert_same_rows, get_physical_plan


def inputs():
    html = make_constituent_page(("A", "Tools"), ("B", "Nets"))
    closes = [("A", "10"), ("A", "11"), ("B", "5"), ("UNLISTED", "1"), ("A", "n/a")]
    feed = [
        make_daily_row(n, ticker, day(n), close)
        for n, (ticker, close) in enumerate(closes)
    ]
    pages = make_df(schemas.CONSTITUENT_PAGES, [(1, "Main", RUN_AT, 200, html)])
    return pages, make_df(schemas.DAILY_FEED, feed)


def test_refresh_resumes_after_failure_at_each_step(spark, store, monkeypatch):
    original_publish = FileSystemClient.publish_text
    failed_tables = []

    def fail_once_per_table(client, path, text):
        table_name = path.split("/")[-3]
        if table_name in STEPS and table_name not in failed_tables:
            failed_tables.append(table_name)
            raise ConnectionError(table_name)
        original_publish(client, path, text)

    monkeypatch.setattr(FileSystemClient, "publish_text", fail_once_per_table)
    for step in STEPS:
        with pytest.raises(ConnectionError, match=step):
            refresh(Store(spark, store.root), RUN_AT, *inputs(), resume=True)
        with pytest.raises(MissingTableError):
            serving.read_screener(store)
    refresh(store, RUN_AT, *inputs(), resume=True)

    counts = dict(rows(build_refresh_report(store), "table_name", "row_count"))
    assert [counts[step] for step in STEPS] == [2, 3, 3, 3, 2, 2, 1]
    screener = rows(
        serving.read_screener(store), "ticker", "gics_sector", "price", "one_week_pct"
    )
    assert screener == [("A", "Tools", 11.0, 10.0), ("B", "Nets", 5.0, None)]
    assert store.version(catalog.INDICATORS).number == 1


def test_refresh_rerun_produces_same_report(store):
    refresh(store, RUN_AT, *inputs())
    first_report = build_refresh_report(store).toArrow()
    refresh(store, RUN_AT, *inputs())
    assert_same_rows(build_refresh_report(store), first_report)


def test_incremental_refresh_writes_rows_only_for_new_bars(store):
    pages, feed = inputs()
    refresh(
        store,
        RUN_AT - timedelta(days=1),
        pages,
        feed.filter("row_id = 0"),
        incremental=True,
    )
    refresh(store, RUN_AT, pages, feed, resume=True, incremental=True)
    appended = store.read(catalog.INDICATORS, after=1)
    assert rows(appended, "ticker", "date", "low_52w") == [
        ("A", day(1), 10),
        ("B", day(2), 5),
    ]
    assert rows(serving.read_screener(store), "ticker", "day_return_pct") == [
        ("A", 10),
        ("B", None),
    ]


def test_refresh_validates_steps_before_running(store):
    with pytest.raises(ValueError, match="unknown"):
        refresh(store, RUN_AT, *inputs(), steps=["tickers", "indicator"])
    with pytest.raises(ValueError, match="needs"):
        refresh(store, RUN_AT, inputs()[0])
    assert not store.exists(catalog.TICKERS)


def extend(store):
    steps = derived.extend_returns, derived.extend_indicators
    return [step(store, RUN_AT).row_count for step in steps]


def test_incremental_update_matches_full_rebuild(store):
    closes = [None if n == 298 else 1000.0 - n for n in range(304)]
    store.replace(catalog.PRICES, prices(A=closes[:300], IDLE=[1.0, 2.0]))
    assert extend(store) == [302, 302]
    old_files = set(store.read(catalog.INDICATORS).inputFiles())

    store.append(
        catalog.PRICES,
        make_df(schemas.PRICES, make_price_records("A", closes[300:302], 300)),
    )
    derived.extend_returns(store, RUN_AT)
    new_records = make_price_records("A", closes[302:], 302) + make_price_records(
        "NEW", [3.0, 4.0]
    )
    store.append(catalog.PRICES, make_df(schemas.PRICES, new_records))
    assert extend(store) == [4, 6]
    assert extend(store) == [0, 0]
    assert old_files < set(store.read(catalog.INDICATORS).inputFiles())

    for table in (catalog.DAILY_RETURNS, catalog.INDICATORS):
        extended = store.read(table)
        assert_same_rows(extended, derived.rebuild(store, table, RUN_AT).rows)


def test_single_day_load_skips_history_scan_even_for_stale_ticker(store, opened):
    store.replace(
        catalog.PRICES, prices(A=[9.0] * 700, STALE=[99.0, 50.0] + [1.0] * 249)
    )
    extend(store)
    new_records = make_price_records("A", [18.0], 700) + make_price_records(
        "STALE", [2.0], 700
    )
    store.append(catalog.PRICES, make_df(schemas.PRICES, new_records))
    opened.clear()
    assert extend(store) == [2, 2]
    assert {path.split("/")[-2] for path in opened if "write=00000001" in path} == {
        "recent_bars"
    }
    appended = store.read(catalog.INDICATORS, after=1)
    assert rows(appended, "ticker", "high_52w", "low_52w") == [
        ("A", 18, 9),
        ("STALE", 50, 1),
    ]

    chart = serving.read_stock_chart(store, "A", day(700))
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*bar_year#\d+ >= 2025", get_physical_plan(chart)
            )
        )
        == 2
    )


def test_incremental_update_rebuilds_after_prices_are_overwritten(store):
    store.replace(catalog.PRICES, prices(A=[1.0, 2.0]))
    extend(store)
    store.replace(catalog.PRICES, prices(A=[1.0, 4.0]))
    assert extend(store) == [2, 2]
    assert rows(store.read(catalog.INDICATORS), "high_52w") == [(1.0,), (4.0,)]
