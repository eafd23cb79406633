"""Tests for market statistics, signals and payouts against hand-computed results."""

import math
from datetime import date

from pytest import approx

from barwright import schemas
from barwright.operators import market, payouts, peers, signals
from barwright.operators.bars import resample_daily_bars
from barwright.operators.returns import daily_returns
from barwright.operators.snapshots import build_month_end_snapshots
from tests.builders import (
    LOADED_AT,
    companies,
    day,
    make_df,
    collect_ordered,
    prices,
    make_returns_df,
    rows,
)


def test_sector_index_compounds_mean_of_non_missing_returns():
    returns = make_returns_df(
        {"A": [0.1, math.nan, -0.5], "B": [0.3, math.nan], "C": [9.0]}
    )
    assert rows(market.compute_sector_index(returns, companies("C", A="X", B="X"))) == [
        ("X", day(0), 2, approx(0.2), approx(120)),
        ("X", day(2), 1, -0.5, approx(60)),
    ]


def test_rollup_distinguishes_null_groups_from_totals():
    records = [("A", 1, None), ("B", 2, 4), ("C", 9, 8), ("UNLISTED", 99, 99)]
    returns = make_df(
        "ticker string, one_month_return double, one_year_return double", records
    )
    assert rows(
        market.compute_industry_rollup(returns, companies("C", A="X", B="X"))
    ) == [
        ("market", None, None, 3, 4, 2, 6, 6),
        ("sector", "X", None, 2, 1.5, 1.5, 4, 4),
        ("sector", None, None, 1, 9, 9, 8, 8),
        ("sub_industry", "X", "X", 2, 1.5, 1.5, 4, 4),
        ("sub_industry", None, None, 1, 9, 9, 8, 8),
    ]


def test_breadth_excludes_flat_series_from_new_highs_and_lows():
    returns = daily_returns(
        prices(A=[1.0, 2.0, 2.0], B=[3.0, 4.0, 1.0], FLAT=[5.0, 5.0, None])
    )
    assert rows(market.compute_market_breadth(returns)) == [
        (day(0), 0, 0, 0, 0, 0, 0),
        (day(1), 2, 0, 1, 2, 0, 2),
        (day(2), 0, 1, 1, 1, 1, 1),
    ]


def test_quintiles_break_ties_by_ticker_and_forward_returns_require_consecutive_months():
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    records = [
        (t, january, 10, score) for t, score in zip("ABCDEF", [0, 1, 1, 3, 4, 5])
    ]
    records += [
        ("A", february, 11, None),
        ("B", february, 13, None),
        ("C", march, 99, None),
    ]
    records += [("D", february, 0, None), ("ZERO", january, 0, 9)]
    schema = "ticker string, month_start date, close double, one_quarter_return double"
    assert rows(
        market.compute_momentum_quintiles(make_df(schema, records)).drop("month_start")
    ) == [
        (1, 2, 0.5, 2, approx(0.2)),
        *(
            (quintile, 1, score, 0, None)
            for quintile, score in zip(range(2, 6), [1, 3, 4, 5])
        ),
    ]


def test_correlation_clusters_include_transitively_connected_tickers():
    # A and C are uncorrelated; their sum (B) has a correlation of 0.71 with each.
    a = [0.1, -0.1, 0.1, -0.1]
    c = [0.1, 0.1, -0.1, -0.1]
    series = {
        "A": a,
        "B": [0.2, 0, 0, -0.2],
        "C": c,
        "D": [0.1, -0.1, -0.1, 0.1],
        "E": a,
    }
    returns = make_returns_df(series)
    companies_df = companies(A="X", B="X", C="X", D="X", E="Y")
    assert rows(
        peers.find_correlation_clusters(returns, companies_df, returns, min_days=4)
    ) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]


def test_resampling_starts_weeks_on_monday_and_skips_null_prices():
    resampled_df = resample_daily_bars(
        prices(A=[None, 4.0, 9.0, 2.0, 3.0, 5.0, None, 6.0])
    )
    assert rows(resampled_df.drop("ticker")) == [
        ("month", day(0), 4, 9.5, 1.5, 6, 800, 8, None),
        ("week", day(0), 4, 9.5, 1.5, 5, 700, 7, None),
        ("week", day(7), 6, 6.5, 5.5, 6, 100, 1, approx(0.2)),
    ]


def test_month_end_snapshot_uses_last_bar_even_with_null_close():
    closes = [10.0] * 26 + [20.0, 10.0, 12.0, 15.0, None, 15.0, 30.0]
    snapshots = build_month_end_snapshots(daily_returns(prices(A=closes, NEW=[5.0])))
    assert rows(
        snapshots, "ticker", "date", "c52w_range", "one_week_return", "one_month_return"
    ) == [
        ("A", day(30), None, approx(-0.25), approx(0.5)),
        ("A", day(32), 100, approx(2), approx(2)),
        ("NEW", day(0), None, None, None),
    ]


def test_close_equal_to_band_is_not_a_breakout():
    breakouts = signals.detect_channel_breakouts(
        prices(ON=[10.0, 10.0, 12.0], UNDER=[10.0, 10.0, 7.5])
    )
    assert rows(breakouts, "ticker", "date", "signal", "threshold") == [
        ("ON", day(2), "new_high", 10),
        ("UNDER", day(2), "below_channel", 8),
        ("UNDER", day(2), "new_low", 10),
    ]


def test_volume_spike_requires_full_lookback_and_more_than_triple_the_median():
    volumes = [1, 999, 10, None, 30, 5, 31]
    records = [
        ("A", day(n), 2.0, 2.0, 1.0, 1.0, v, LOADED_AT) for n, v in enumerate(volumes)
    ]
    spikes = signals.detect_volume_spikes(make_df(schemas.PRICES, records), lookback=3)
    assert rows(spikes) == [("A", day(6), 31, 10, 3.1, "down")]


def actions(*announcements):
    records = [
        (n, "A", day(day_offset), *rest, LOADED_AT)
        for n, (day_offset, *rest) in enumerate(announcements)
    ]
    return payouts.get_effective_corporate_actions(
        make_df(schemas.CORPORATE_ACTIONS, records)
    )


def test_dividends_apply_to_shares_held_on_ex_date():
    bars = prices(A=[100.0, 1.0, 1.0, 50.0, 50.0, None, 50.0]).filter(
        "close IS DISTINCT FROM 1"
    )
    actions_df = actions(
        (0, "dividend", 9.0),
        (1, "dividend", 3.0),
        (2, "dividend", 7.0),
        (2, "dividend", 1.0),
        (2, "split", 2.0),
        (4, "split", 5.0),
        (4, "split", 0.0),
        (5, "dividend", 9.0),
    )
    returns = collect_ordered(
        payouts.with_adjusted_returns(bars, actions_df), "daily_return"
    )
    assert returns == [None, approx(0.05), 0, None, None]


def test_trades_fill_at_next_positive_close_and_earn_dividends_after_entry():
    closes = [50.0, 50.0, 60.0, 80.0, 80.0, 20.0, 0.0, 40.0, 400.0, 440.0]
    bars = prices(A=closes, UNFILLED=[50.0, 50.0, 60.0])
    trades = payouts.backtest_channel_strategy(
        bars, actions((3, "dividend", 5.0), (4, "dividend", 8.0))
    )
    assert rows(trades) == [
        ("A", day(2), day(3), 80, day(7), 40, approx(-0.45)),
        ("A", day(7), day(8), 400, None, None, approx(0.1)),
    ]
