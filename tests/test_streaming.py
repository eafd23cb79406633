"""Tests for streaming jobs across micro-batches, restarts and failures."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from barwright import schemas
from barwright.operators.indicators import with_bands
from barwright.queries import all_queries, streams_sql
from barwright.sources import catalog
from barwright.sources.store import Store
from barwright.streaming import live, loads, runner, windows
from barwright.streaming.runner import write_heartbeat, read_deliveries
from tests.builders import (
    RUN_AT,
    at,
    companies,
    make_daily_row,
    day,
    make_intraday_row,
    make_df,
    make_price_records,
    prices,
    rows,
)
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.feeds import FeedSimulator


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("stream_")]
)
@pytest.mark.parametrize("legs", [1, 4])
def test_batching_does_not_change_the_result(spark, odd_dir, monkeypatch, name, legs):
    monkeypatch.setattr(runner, "FILE_ROWS", 40)
    expected = run_sql(getattr(streams_sql, name.upper()), odd_dir)
    assert_same_rows(all_queries()[name](spark, odd_dir, legs=legs), expected)


def test_state_size_is_bounded_by_watermark_delay_not_backlog(store, monkeypatch):
    monkeypatch.setattr(runner, "FILE_ROWS", 60)
    times = [f"{minute // 60:02d}:{minute % 60:02d}" for minute in range(1_400)]
    backlog_df = make_df(
        schemas.INTRADAY_FEED,
        [make_intraday_row(n, "A", time) for n, time in enumerate(times)],
    )
    queries = []

    def start_queries(feed_df):
        queries.extend(windows.stream_interval_bars(store, feed_df))
        return queries

    runner.replay(
        backlog_df,
        "received_at",
        f"{store.root}/landing",
        start_queries,
        legs=1,
        windowed=True,
    )
    batch_metrics = [progress.stateOperators for progress in queries[0].recentProgress]
    added, removed = (
        np.cumsum(
            [
                sum(getattr(operator, metric) for operator in batch)
                for batch in batch_metrics
            ]
        )
        for metric in ("numRowsUpdated", "numRowsRemoved")
    )
    # The watermark lags by one micro-batch, so state holds two four-file batches plus the last hour.
    # The 1.2 factor accounts for one aggregated bar per five input rows.
    assert len(batch_metrics) >= 6 and max(added[1:] - removed[:-1]) <= 1.2 * (
        2 * 4 * 60 + 65
    )
    assert rows(store.read(catalog.LIVE_BARS), "bar_count") == [(5,)] * 280


def test_future_arrival_time_does_not_close_windows(store):
    feed = FeedSimulator(store, schemas.INTRADAY_FEED, windows.stream_interval_bars)
    future_date = "2999-01-01"
    feed.deliver(
        make_intraday_row(1, None, "09:00", received="2025-06-01"),
        make_intraday_row(2, "A", future_date),
    )
    feed.deliver(make_intraday_row(3, "A", "10:00"), make_intraday_row(4, "A", "10:01"))
    feed.stay_quiet_until("3000-01-01")
    assert rows(store.read(catalog.LATE_FEED_ROWS), "row_id") == [(1,)]
    bars = rows(store.read(catalog.LIVE_BARS), "bucket_start", "bar_count")
    assert bars == [(at("10:00"), 2), (at(future_date), 1)]


@pytest.mark.parametrize("job", ["interval_bars", "sector_turnover", "feed_sessions"])
def test_out_of_order_delivery_fails_job(store, job):
    job_args = [companies(A="Tools")] if job == "sector_turnover" else []
    feed = FeedSimulator(
        store, schemas.INTRADAY_FEED, getattr(windows, f"stream_{job}"), *job_args
    )
    feed.stay_quiet_until("15:00")
    with pytest.raises(runner.OutOfOrderError):
        feed.deliver(make_intraday_row(1, "A", "10:00"))


def test_batch_retry_after_committed_append_is_idempotent(store, monkeypatch):
    original_append = Store.append

    def append_then_fail(self, table, *args):
        write_result = original_append(self, table, *args)
        if table == catalog.PRICES:
            raise ConnectionError
        return write_result

    companies_df = companies("A", "NEW")
    feed = FeedSimulator(
        store,
        schemas.DAILY_FEED,
        loads.stream_daily_prices,
        companies_df,
        RUN_AT.date(),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "append", append_then_fail)
        feed.deliver(make_daily_row(1, "A", day(400)), make_daily_row(2, "A", "n/a"))
    next_run_at = RUN_AT + timedelta(days=1)
    feed.deliver(
        make_daily_row(3, "A", day(399), received=next_run_at),
        make_daily_row(4, "NEW", day(0), received=next_run_at),
    )
    stored_rows = rows(store.read(catalog.PRICES), "ticker", "date", "updated")
    assert stored_rows == [("A", day(400), RUN_AT), ("NEW", day(0), next_run_at)]
    assert store.read(catalog.REJECTED_DAILY_ROWS).count() == 1


def test_bar_is_emitted_once_after_watermark_passes(store):
    feed = FeedSimulator(store, schemas.INTRADAY_FEED, windows.stream_interval_bars)

    def read_bars():
        return rows(
            store.read(catalog.LIVE_BARS), "bucket_start", "open", "close", "bar_count"
        )

    feed.deliver(
        make_intraday_row(1, "A", "09:00", 1.0),
        make_intraday_row(2, "A", "10:00", 2.0),
        make_intraday_row(3, "A", "10:04", 3.0),
        make_intraday_row(4, "A", "2030-01-01 00:00", 9.0, received="11:00"),
    )
    assert read_bars() == [(at("09:00"), 1.0, 1.0, 1)]
    feed.deliver(
        make_intraday_row(5, "A", "10:04", 4.0, received="11:04"),
        make_intraday_row(6, "A", "10:00", 5.0, received="11:04"),
        make_intraday_row(7, None, "11:04"),
    )
    assert len(read_bars()) == 1
    feed.stay_quiet_until("11:06")
    assert read_bars()[1:] == [(at("10:00"), 2.0, 4.0, 2)]
    rejected_rows = rows(store.read(catalog.LATE_FEED_ROWS), "row_id", "reject_reason")
    assert rejected_rows == [(6, "late"), (7, "ticker")]


def test_delayed_row_merges_two_sessions(store):
    feed = FeedSimulator(store, schemas.INTRADAY_FEED, windows.stream_feed_sessions)
    feed.deliver(
        make_intraday_row(1, "A", "10:00"),
        make_intraday_row(2, "A", "10:30"),
        make_intraday_row(3, "A", "10:45:01", received="11:15"),
    )
    feed.deliver(
        make_intraday_row(4, "A", "10:15", received="11:15"),
        make_intraday_row(5, "A", "10:30", received="11:15"),
    )
    feed.stay_quiet_until("13:00")
    assert rows(store.read(catalog.FEED_SESSIONS)) == [
        ("A", at("10:00"), at("10:30"), 3),
        ("A", at("10:45:01"), at("10:45:01"), 1),
    ]


def test_revised_bar_rewrites_only_rows_in_affected_windows(store):
    feed = FeedSimulator(store, schemas.PRICES, live.stream_indicators)
    history = make_price_records("A", [10.0] * 300)
    feed.deliver(*history, *make_price_records("B", [1.0, 2.0]))
    base_version = store.version(catalog.LIVE_INDICATORS).number
    feed.deliver(
        ("A", day(10), 99.0, 99.0, 99.0, 99.0, 1, RUN_AT), history[0], history[299]
    )
    rewritten_df = store.read(catalog.LIVE_INDICATORS, after=base_version)
    assert rows(rewritten_df, "date", "high_52w") == [
        (day(n), 99.0) for n in range(10, 261)
    ]
    assert store.read(catalog.LIVE_INDICATORS).count() == 302

    # This bar's window starts exactly at the revised bar, which now has two stored versions.
    feed.deliver(("A", day(260), 5.0, 5.0, 5.0, 5.0, 1, RUN_AT + timedelta(days=1)))
    ranges = rows(store.read(catalog.LIVE_INDICATORS), "date", "high_52w", "low_52w")
    assert ranges[-41:-38] == [(day(259), 99, 10), (day(260), 99, 5), (day(261), 10, 5)]


def test_new_bars_and_recent_revisions_do_not_read_the_indicator_table(
    store, monkeypatch
):
    feed = FeedSimulator(store, schemas.PRICES, live.stream_indicators)
    feed.deliver(*make_price_records("A", [float(n) for n in range(600)]))
    scanned_tables = set()
    original_upsert = Store.upsert

    def spy_upsert(self, table, updates_df):
        scanned_tables.update(
            file.split("/live/")[-1].split("/")[0] for file in updates_df.inputFiles()
        )
        return original_upsert(self, table, updates_df)

    monkeypatch.setattr(Store, "upsert", spy_upsert)
    feed.deliver(
        ("A", day(590), *[900.0] * 4, 1, RUN_AT), *make_price_records("A", [600.0], 600)
    )
    assert "recent_bars" in scanned_tables and "indicators" not in scanned_tables
    ranges = rows(store.read(catalog.LIVE_INDICATORS, after=1), "low_52w", "high_52w")
    assert ranges == [(n - 250, 900) for n in range(590, 601)]


def test_alert_upsert_prunes_partitions_by_bar_date(store, monkeypatch):
    bands = live.build_previous_band_lookup(
        with_bands(prices(A=[10.0, 10.0])), RUN_AT.date()
    )
    feed = FeedSimulator(store, schemas.INTRADAY_FEED, live.stream_band_alerts, bands)
    feed.deliver(
        make_intraday_row(1, "A", "2025-03-07 10:00", 13.0),
        make_intraday_row(2, "A", "10:00", 12.5),
    )
    plans, original_upsert = [], Store.upsert
    monkeypatch.setattr(
        Store,
        "upsert",
        lambda *args: plans.append(get_physical_plan(args[2]))
        or original_upsert(*args),
    )
    feed.deliver(
        make_intraday_row(3, "A", "08:00", 12.0),
        make_intraday_row(5, "A", "09:00", 15.0),
        make_intraday_row(4, "A", "09:00", 14.0),
        make_intraday_row(6, "A", "11:00", 7.0),
        make_intraday_row(7, "NO BANDS", "11:00", 7.0),
    )
    assert re.search(r"PartitionFilters: .*bar_date#\d+ = 2025-03-10", plans[0])
    assert rows(
        store.read(catalog.BAND_ALERTS), "first_at", "side", "close", "band"
    ) == [
        (at("2025-03-07 10:00"), "above", 13.0, 12.0),
        (at("09:00"), "above", 14.0, 12.0),
        (at("11:00"), "below", 7.0, 8.0),
    ]


def test_running_stream_ingests_deliveries_and_late_row_does_not_overwrite_quote(
    spark, store
):
    landing_dir = f"{store.root}/landing"
    write_heartbeat(spark, landing_dir, at("09:00"))
    previous_closes = live.build_previous_close_lookup(
        prices(A=[8.0, None]), RUN_AT.date()
    )
    feed_df = read_deliveries(spark, landing_dir, schemas.INTRADAY_FEED)
    (query,) = live.stream_live_snapshot(
        store, feed_df, previous_closes, every="100 milliseconds"
    )
    try:
        for record in (
            make_intraday_row(1, "A", "10:00"),
            make_intraday_row(2, "A", "09:30", 1.0, "12:00"),
        ):
            make_df(schemas.INTRADAY_FEED, [record]).write.mode("append").parquet(
                landing_dir
            )
            query.processAllAvailable()
            assert rows(store.read(catalog.LIVE_QUOTES)) == [
                ("A", at("10:00"), 10.0, 8.0, 0.25)
            ]
    finally:
        query.stop()
