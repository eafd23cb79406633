"""Tests for views, using small hand-checked datasets with ties, nulls and boundary values."""

from datetime import date

from pytest import approx

from barwright import schemas
from barwright.defaults import HORIZONS
from barwright.operators import views
from barwright.operators.indicators import with_bands, with_indicators
from barwright.queries import views as queries
from tests.builders import (
    LOADED_AT,
    companies,
    day,
    make_df,
    make_price_records,
    prices,
    rows,
)

# Chosen so that the six-month lookback cutoff falls on day(2).
AS_OF = date(2024, 7, 3)


def sector_rows():
    monthly_returns = {
        "A": 0.1,
        "B": 0.2001,
        "C": 0.150051,
        "D": None,
        "E": 0.0,
        "F": 0.9,
        "UNLISTED": 0.9,
    }
    columns_ddl = ", ".join(f"{horizon}_return double" for horizon in HORIZONS)
    returns_df = make_df(
        f"ticker string, {columns_ddl}",
        [(t, -0.01, *[r] * 3) for t, r in monthly_returns.items()],
    )
    companies_df = companies("F", A="Tools", B="Tools", C="Nets", D="Dark", E="Even")
    return views.compute_sector_returns(
        returns_df, companies_df.union(companies(A="Zinc", B="Tools"))
    )


def test_sectors_rank_by_rounded_monthly_return_then_name_with_nulls_last():
    assert rows(
        sector_rows(), "position", "sector", "one_week_pct", "one_month_pct"
    ) == [
        (1, "Nets", -1.0, 15.01),
        (2, "Tools", -1.0, 15.01),
        (3, "Even", -1.0, 0.0),
        (4, "Dark", -1.0, None),
    ]


def test_sector_period_ranking_sorts_ascending_and_labels_zero_as_gain():
    monthly_df = views.rank_sectors_by_period(sector_rows()).filter(
        "period = 'one_month_pct'"
    )
    assert rows(monthly_df, "position", "sector", "direction") == [
        (1, "Even", "gain"),
        (2, "Nets", "gain"),
        (3, "Tools", "gain"),
        (4, "Dark", None),
    ]


def test_screener_rankings_break_ties_by_ticker_with_nulls_last():
    columns_ddl = ", ".join(f"{name} double" for name in views.SORT_COLUMNS)
    records = [("B", "X", 5.0), ("A", None, 5.0), ("C", "X", None), ("D", "X", 7.0)]
    input_rows = [(ticker, sector, *[value] * 6) for ticker, sector, value in records]
    ranked_df = views.build_screener_rankings(
        make_df(f"ticker string, gics_sector string, {columns_ddl}", input_rows)
    )
    assert ranked_df.count() == 7 * 6
    assert rows(
        ranked_df.filter("sort_by = 'atr'"), "sector_filter", "position", "ticker"
    ) == [
        *(("All", position, ticker) for position, ticker in enumerate("DABC", 1)),
        *(("X", position, ticker) for position, ticker in enumerate("DBC", 1)),
    ]


def test_screener_sorts_tickers_by_code_point(spark, odd_dir):
    tickers = [row.ticker for row in queries.screener(spark, odd_dir).collect()]
    assert tickers == sorted(tickers) and tickers[-2:] == ["Ａ", "𝐀"]


def test_filter_options_include_only_tickers_with_bars_and_their_sectors():
    companies_df = companies("b", A="Tools", NO_BARS="Nets")
    assert rows(
        views.get_filter_options(prices(A=[1.0, 2.0], b=[None], C=[1.0]), companies_df)
    ) == [
        ("sector", "Tools", 1),
        ("ticker", "A", 1),
        ("ticker", "C", 2),
        ("ticker", "b", 3),
    ]


def chart_bars():
    """Build daily bars in which ticker A has true ranges of null, 2, 4, 3 and 3."""
    ohlc_values = [
        (10, 11, 9, 10),
        (10, 11, 9, 10),
        (12, 14, 11, 12),
        (12, 12, 9, 9),
        (9, 12, 9, None),
    ]
    records = [
        ("A", day(offset), *bar, 1, LOADED_AT) for offset, bar in enumerate(ohlc_values)
    ]
    other_records = make_price_records("OLD", [1.0, 2.0]) + make_price_records(
        "NEW", [1.0], 2
    )
    return make_df(schemas.PRICES, records + other_records)


def test_stock_detail_starts_at_cutoff_and_uses_earlier_bars_for_bands():
    detail_df = views.build_stock_detail(with_bands(chart_bars()), AS_OF)
    assert rows(detail_df, "ticker", "date", "kc_upper", "kc_lower", "direction") == [
        ("A", day(2), 18, 6, "up"),
        ("A", day(3), 15, 3, "down"),
        ("A", day(4), None, None, None),
        ("NEW", day(2), None, None, "up"),
    ]


def test_history_coverage_distinguishes_missing_bars_from_missing_bands():
    assert rows(views.compute_history_coverage(with_bands(chart_bars()), AS_OF)) == [
        ("A", day(4), 3, 2, True, True),
        ("NEW", day(2), 1, 0, True, False),
        ("OLD", day(1), 0, 0, False, False),
    ]


def test_indicator_history_numbers_rows_from_cutoff_and_uses_earlier_closes():
    history_df = views.get_indicator_history(with_indicators(chart_bars()), "A", AS_OF)
    assert rows(history_df, "position", "close", "atr", "high_52w", "low_52w") == [
        (1, 12, approx(3), 12, 10),
        (2, 9, approx(3), 12, 9),
        (3, None, approx(3), 12, 9),
    ]
