"""Tests for returns, indicators, snapshots and views against hand-calculated values."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit
from pytest import approx

from barwright import schemas
from barwright.operators import snapshots, views
from barwright.operators.bars import deduplicate_daily_bars
from barwright.operators.indicators import with_indicators
from barwright.operators.returns import (
    daily_returns,
    period_returns,
    compute_pooled_period_returns,
)
from barwright.sources.inputs import read_input
from tests.builders import (
    LOADED_AT,
    RUN_AT,
    companies,
    day,
    make_df,
    collect_ordered,
    only,
    prices,
    rows,
)
from tests.compare import assert_same_rows


def bars(*ohlc):
    records = [
        ("A", day(n), *map(float, bar), 100, LOADED_AT) for n, bar in enumerate(ohlc)
    ]
    return daily_returns(make_df(schemas.PRICES, records[::-1]))


def five_bars():
    return bars(
        (99, 102, 98, 100),
        (104, 112, 103, 110),
        (105, 106, 97, 99),
        (99, 101, 96, 99),
        (100, 125, 99, 123.75),
    )


def test_indicators_for_short_series():
    df = with_indicators(five_bars())
    assert collect_ordered(df, "daily_return") == approx([None, 0.1, -0.1, 0, 0.25])
    assert collect_ordered(df, "true_range") == [None, 12, 13, 5, 26]
    assert collect_ordered(df, "atr") == [None, 12, 12.5, 10, 14]
    assert collect_ordered(df, "high_52w") == [100, 110, 110, 110, 123.75]
    assert collect_ordered(df, "low_52w") == [100, 100, 99, 99, 99]
    assert collect_ordered(df, "kc_upper") == [None, 134, 124, 119, 151.75]
    assert collect_ordered(df, "kc_lower") == [None, 86, 74, 79, 95.75]


def test_weekly_window_uses_three_returns_and_short_history_compounds_available_returns():
    row = only(period_returns(five_bars(), companies("A").union(companies("A"))))
    assert row["one_week_return"] == approx(0.125)
    assert [row["one_month_return"], row["total_return"]] == approx([0.2375, 0.2375])


def test_rolling_windows_cover_exact_bar_counts():
    uptrend = bars(*((100 + i, 100 + 2 * i, 100 + i, 100 + i) for i in range(1, 301)))
    metrics = only(snapshots.compute_latest_metrics(uptrend))
    for latest in (metrics, only(snapshots.get_latest_bar(with_indicators(uptrend)))):
        assert (latest["high_52w"], latest["low_52w"], latest["atr"]) == (400, 150, 291)
    start_prices = {
        "one_week": 397,
        "one_month": 381,
        "one_quarter": 339,
        "one_year": 150,
        "total": 101,
    }
    for period, start_price in start_prices.items():
        assert metrics[f"{period}_return"] == approx(400 / start_price - 1)
    arrays = only(snapshots.price_arrays(uptrend, companies()))
    assert arrays["one_month_prices"] == list(range(400, 379, -1))
    assert arrays["one_quarter_prices"] == list(range(400, 337, -1))


@pytest.mark.parametrize(
    ("closes", "returns", "total"),
    [
        ([10.0, 11.0, None, 20.0, 22.0], [None, 0.1, None, None, 0.1], 0.21),
        ([10.0, 0.0, 5.0], [None, -1, None], -1),
        ([10.0, -5.0], [None, -1.5], None),
        ([10.0, 0.0, 5.0, -5.0], [None, -1, None, -2], None),
    ],
)
def test_missing_closes_and_total_losses(closes, returns, total):
    df = daily_returns(prices(A=closes))
    assert collect_ordered(df, "daily_return") == approx(returns)
    assert only(period_returns(df, companies()))["total_return"] == approx(total)
    assert (
        only(snapshots.price_arrays(df, companies()))["one_month_prices"]
        == closes[::-1]
    )


def test_unlisted_tickers_keep_their_rows_unless_pooled():
    df = daily_returns(prices(A=[10.0, 11.0], B=[10.0, 12.0], ONE_BAR=[5.0]))
    per_ticker = period_returns(df, companies())
    assert dict(rows(per_ticker, "ticker", "total_return")) == approx(
        {"A": 0.1, "B": 0.2}
    )
    pooled = only(compute_pooled_period_returns(df, companies()))
    assert (pooled["ticker"], pooled["ticker_count"]) == (None, 2)
    assert pooled["total_return"] == approx(0.32)


def test_pooled_return_overflows_to_infinity():
    df = daily_returns(prices(**{ticker: [1.0, 1e120] for ticker in "ABC"}))
    assert only(compute_pooled_period_returns(df, companies()))[
        "total_return"
    ] == float("inf")


def test_flat_series_has_null_range_and_channel_positions():
    metrics = snapshots.compute_latest_metrics(bars(*[(50, 50, 50, 50)] * 3))
    row = only(snapshots.build_snapshot(metrics, companies(), RUN_AT))
    assert (row["atr"], row["c52w_range"], row["kc_pos"]) == (0, None, None)
    assert only(views.build_ticker_metrics(metrics))["gauge"] is None


def test_snapshot_preserves_new_company_columns():
    tickers = companies("A").withColumn("Head office", lit("Oslo"))
    row = only(
        snapshots.build_snapshot(
            snapshots.compute_latest_metrics(five_bars()), tickers, RUN_AT
        )
    )
    assert (row["Head office"], row["c52w_range"], row["kc_pos"]) == ("Oslo", 100, 50)
    assert row["updated"] == RUN_AT


def test_snapshot_from_stored_tables_matches_snapshot_from_bars(spark, odd_dir):
    returns = daily_returns(
        deduplicate_daily_bars(read_input(spark, odd_dir, "prices"))
    )
    tickers = read_input(spark, odd_dir, "tickers")
    latest = snapshots.get_latest_bar(returns)
    stored = snapshots.join_latest_indicators(latest, with_indicators(returns))
    assert_same_rows(
        snapshots.build_snapshot(stored, tickers, RUN_AT),
        snapshots.build_snapshot(
            snapshots.compute_latest_metrics(returns), tickers, RUN_AT
        ),
    )


def test_deduplication_keeps_latest_load_even_with_nulls():
    original = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 1, LOADED_AT)
    reloaded = (
        "A",
        day(0),
        2.0,
        None,
        None,
        None,
        None,
        LOADED_AT + timedelta(microseconds=1),
    )
    stored = make_df(schemas.PRICES, [original, reloaded, original, reloaded])
    assert rows(deduplicate_daily_bars(stored)) == [reloaded]


def test_price_history_looks_back_six_calendar_months_and_treats_ticker_as_literal():
    ticker = "A' OR '1'='1"
    df = prices(**{ticker: [1.0] * 62, "B": [1.0] * 62})
    history = views.get_price_history(df, ticker, date(2024, 8, 31))
    expected = [(date(2024, 2, 29), 1), (date(2024, 3, 1), 2), (date(2024, 3, 2), 3)]
    assert rows(history, "date", "position") == expected
    assert views.get_price_history(df, "unknown", date(2024, 8, 31)).isEmpty()


def test_screener_sorts_nulls_last_and_breaks_ties_by_ticker():
    records = [("D", "X", 2.0), ("B", "X", None), ("A", None, 2.0), ("C", "Y", 1.0)]
    screener = make_df("ticker string, gics_sector string, price double", records)
    for sector, expected in {"All": "ADCB", "X": "DB"}.items():
        sorted_df = views.sort_screener(views.filter_sector(screener, sector), "price")
        assert "".join(row.ticker for row in sorted_df.collect()) == expected
    with pytest.raises(ValueError):
        views.sort_screener(screener, "ticker")
