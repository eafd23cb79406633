"""Tests for signals, market metrics and intraday metrics against hand-calculated values."""

import math
import statistics

from pytest import approx

from barwright import schemas
from barwright.operators import (
    constituents,
    intraday,
    market,
    quality,
    recurrences,
    revisions,
    signals,
)
from barwright.operators.bars import feed_bars
from tests.builders import (
    LOADED_AT,
    at,
    companies,
    day,
    make_intraday_row,
    make_df,
    collect_ordered,
    make_constituent_page,
    make_price_records,
    prices,
    make_returns_df,
    rows,
)


def test_rolling_volatility_is_unaffected_by_outlier_outside_window():
    series = [0.1, 1e9, math.nan, *[0.1] * 6]
    result = signals.compute_rolling_volatility(
        make_returns_df({"A": series}), windows=(2, 6)
    )
    outlier_vols = [
        statistics.stdev([1e9, *[0.1] * n]) * math.sqrt(252) for n in (1, 1, 2, 3, 4, 4)
    ]
    assert collect_ordered(result, "volatility_6") == approx(
        [None, *outlier_vols, 0, 0]
    )
    assert collect_ordered(result, "volatility_2") == approx(
        [None, outlier_vols[0], None, None, *[0] * 5]
    )


def test_max_drawdown_spans_last_peak_to_first_trough():
    bars = prices(
        A=[10.0, 10.0, 5.0, 0.0, 5.0, 10.0, 8.0], RISING=[1.0, 2.0], VOID=[None]
    )
    assert rows(signals.max_drawdown(bars)) == [
        ("A", -0.5, day(1), day(2), day(5), -0.2),
        ("RISING", 0, None, None, None, 0),
    ]


def test_crossovers_alternate_and_require_full_windows():
    bars = prices(A=[1.0, 2.0, 3.0, None, 1.0, 2.0, 9.0])
    result = signals.detect_moving_average_crossovers(bars, fast=1, slow=3)
    assert rows(result) == [("A", day(4), "down", 1, 2), ("A", day(6), "up", 9, 4)]


def test_ema_carries_forward_over_null_close():
    channel = recurrences.compute_smoothed_channel(prices(A=[None, 10.0, None, 21.0]))
    assert collect_ordered(channel, "ema") == approx([None, 10, 10, 11])


def test_trailing_stop_only_tightens_until_trend_reverses():
    stops = recurrences.compute_atr_trailing_stop(
        prices(A=[10.0, 10.0, 10.5, 10.0, 5.5])
    )
    assert rows(stops.drop("ticker", "close")) == [
        (day(1), "up", 8, False),
        (day(2), "up", 8.5, False),
        (day(3), "up", 8.5, False),
        (day(4), "down", 9.5, True),
    ]


def test_split_adjusts_only_bars_before_split_date():
    splits = make_df(
        "ticker string, date date, ratio double", [("A", day(1), 2), ("A", day(9), 3)]
    )
    adjusted = revisions.adjust_prices_for_splits(
        prices(A=[12.0, 6.0], B=[7.0]), splits
    )
    assert rows(adjusted, "ticker", "date", "close", "volume") == [
        ("A", day(0), 2, 600),
        ("A", day(1), 2, 300),
        ("B", day(0), 7, 100),
    ]


def test_non_trading_day_neither_lengthens_nor_splits_gap():
    days = {"A": (0, 4), "B": (0, 1, 3, 4, 5)}
    records = [
        make_price_records(ticker, [None], n)[0]
        for ticker in days
        for n in days[ticker]
    ]
    gaps = quality.find_missing_sessions(make_df(schemas.PRICES, records))
    assert rows(gaps) == [("A", day(1), day(3), 2)]


def test_beta_is_zero_for_constant_ticker_and_null_for_constant_market():
    varying_market = make_returns_df({"A": [0.1, 0.3, 0.2], "STEADY": [0.1] * 3})
    assert rows(market.compute_market_beta(varying_market, min_returns=3)) == [
        ("A", 3, approx(2), approx(-0.1), approx(1)),
        ("STEADY", 3, 0, approx(0.1), None),
    ]
    flat_market = make_returns_df({"A": [0.25, -0.5], "B": [-0.25, 0.5]})
    assert set(
        rows(market.compute_market_beta(flat_market, min_returns=2), "beta", "alpha")
    ) == {(None, None)}


def test_top_movers_ignores_float_noise_and_breaks_ties_by_ticker():
    returns = make_returns_df(
        {"B": [0.1 + 1e-13], "A": [0.1], "FLAT": [0], "C": [-0.2]}
    )
    movers = market.get_top_movers(
        returns.selectExpr("*", "1D AS close"), companies(), count=1
    )
    assert rows(movers, "side", "ticker") == [("gain", "A"), ("loss", "C")]


def test_membership_takes_effect_the_day_after_page_fetch():
    downloads = [
        ("2024-01-01 00:00", make_constituent_page("A")),
        ("2024-01-02 23:59", make_constituent_page("B", "B")),
    ]
    pages = [
        (n, "Main", at(fetched_at), 200, html)
        for n, (fetched_at, html) in enumerate(downloads)
    ]
    tables = constituents.page_tables(make_df(schemas.CONSTITUENT_PAGES, pages))
    member_lists = constituents.extract_member_lists(tables)
    intervals = constituents.build_membership_intervals(
        constituents.get_valid_pages(member_lists)
    )
    returns = make_returns_df({"A": [0.1] * 3, "B": [0.2] * 3})
    result = constituents.compute_point_in_time_list_returns(intervals, returns)
    assert rows(result) == [("Main", day(1), 1, 0.1), ("Main", day(2), 1, 0.2)]


def test_opening_slot_is_consistent_across_dst_change():
    records = [
        make_intraday_row(1, "A", "2025-03-07 14:30"),
        make_intraday_row(2, "A", "2025-03-10 13:59"),
    ]
    profile = intraday.compute_volume_profile(
        feed_bars(make_df(schemas.INTRADAY_FEED, records))
    )
    assert rows(profile) == [("A", "09:30", 2, 2, 1)]


def test_off_grid_bars_are_used_only_to_forward_fill_close():
    closes = {"10:01": None, "10:07": 2.0, "10:16": None, "10:24": 3.0}
    records = [
        ("A", at(bar_time), *[close] * 4, 5, LOADED_AT)
        for bar_time, close in closes.items()
    ]
    filled = intraday.fill_intraday_gaps(make_df(schemas.INTRADAY, records))
    assert rows(filled.drop("ticker")) == [
        (at("10:01"), None, 5, False),
        (at("10:06"), None, 0, True),
        (at("10:11"), 2, 0, True),
        (at("10:16"), 2, 5, False),
        (at("10:21"), 2, 0, True),
    ]
