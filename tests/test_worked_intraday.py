"""Tests for intraday metrics and streams against hand-computed results."""

import math

from barwright import schemas
from barwright.operators import intraday, traffic
from barwright.operators.bars import feed_bars, interval_bars
from barwright.operators.indicators import with_indicators
from barwright.sources import catalog
from barwright.streaming.loads import stream_intraday_prices
from barwright.streaming.windows import stream_sector_turnover
from tests.builders import (
    make_intraday_response,
    at,
    companies,
    day,
    make_intraday_row,
    make_df,
    prices,
    rows,
)
from tests.feeds import FeedSimulator


def feed(*records):
    return make_df(schemas.INTRADAY_FEED, records)


def test_interval_bars_include_bucket_start_and_apply_corrections():
    feed_df = feed(
        make_intraday_row(1, "A", "10:00", math.nan),
        make_intraday_row(2, "A", "10:01", 9.0),
        make_intraday_row(3, "A", "10:01", 2.0),
        make_intraday_row(4, "A", "10:04:59.999999", 3.0),
        make_intraday_row(5, "A", "10:05", 1.0, volume=None),
    )
    assert rows(interval_bars(feed_bars(feed_df), ["5m", "1h"]).drop("ticker")) == [
        ("1h", at("10:00"), 2, 3, 1, 1, 3, 4),
        ("5m", at("10:00"), 2, 3, 2, 3, 3, 3),
        ("5m", at("10:05"), 1, 1, 1, 1, None, 1),
    ]


def test_vwap_ignores_zero_volume_and_resets_at_midnight():
    feed_df = feed(
        make_intraday_row(1, "A", "10:00", 50.0, volume=0),
        make_intraday_row(2, "A", "11:00", 10.0, volume=3),
        make_intraday_row(3, "A", "23:59:59", 20.0),
        make_intraday_row(4, "A", "2025-03-11 00:00", 7.0),
    )
    assert rows(intraday.compute_running_vwap(feed_bars(feed_df)).drop("ticker")) == [
        (at("10:00"), 0, None, 50, 50),
        (at("11:00"), 3, 10, 50, 10),
        (at("23:59:59"), 4, 12.5, 50, 10),
        (at("2025-03-11 00:00"), 1, 7, 7, 7),
    ]


def test_channel_position_uses_previous_day_indicators():
    times = ["2024-01-01 12:00", "2024-01-02 23:59", "2024-06-01 00:00"]
    feed_df = feed(
        *(
            make_intraday_row(row_id, "A", time, 11.5)
            for row_id, time in enumerate(times)
        )
    )
    result = intraday.compute_channel_position(
        feed_df, with_indicators(prices(A=[10.0, 10.5]))
    )
    assert rows(result, "basis_date", "kc_pos", "c52w_range") == [
        (day(0), None, None),
        (day(1), 75, 300),
        (None, None, None),
    ]


def test_heavy_hitter_threshold_is_inclusive():
    tickers = [*"AAAAABBC", None]
    feed_df = feed(
        *(
            make_intraday_row(row_id, ticker, "10:00")
            for row_id, ticker in enumerate(tickers)
        )
    )
    assert rows(traffic.find_heavy_hitters(feed_df, one_in=4).drop("date")) == [
        ("A", 8, 5),
        ("B", 8, 2),
    ]


def test_incomplete_bar_is_deferred_and_stored_bar_is_not_overwritten(store):
    stream = FeedSimulator(
        store, schemas.INTRADAY_RESPONSES, stream_intraday_prices, companies("A")
    )
    first_ts = "2025-03-10T10:00:00Z"
    second_ts = "2025-03-10T10:05:00Z"
    stream.deliver(
        make_intraday_response(1, "A", at("10:05"), [(first_ts, 1.0), (second_ts, 2.0)])
    )
    stream.deliver(
        make_intraday_response(2, "A", at("10:10"), [(first_ts, 3.0), (second_ts, 4.0)])
    )
    assert rows(store.read(catalog.INTRADAY), "datetime", "close", "updated") == [
        (at("10:00"), 1, at("10:05")),
        (at("10:05"), 4, at("10:10")),
    ]


def test_turnover_counts_corrected_row_once_per_sliding_window(store):
    stream = FeedSimulator(
        store, schemas.INTRADAY_FEED, stream_sector_turnover, companies("B", A="X")
    )
    stream.deliver(
        make_intraday_row(1, "A", "10:00", 9.0),
        make_intraday_row(2, "A", "10:00", 2.0, received="11:00", volume=5),
        make_intraday_row(3, "A", "10:00", 7.0, received="11:00:01"),
        make_intraday_row(4, "A", "10:15", 3.0),
        make_intraday_row(5, "A", "10:16", 3.0, volume=0),
        make_intraday_row(6, "B", "10:00"),
    )
    stream.stay_quiet_until("13:00")
    assert rows(store.read(catalog.SECTOR_TURNOVER)) == [
        ("X", at("09:15"), 1, 5, 10),
        *(("X", at(start), 2, 6, 13) for start in ("09:30", "09:45", "10:00")),
        ("X", at("10:15"), 1, 1, 3),
    ]
