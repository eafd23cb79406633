"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from barwright.operators import traffic
from barwright.queries import intraday, market
from barwright.queries.common_sql import (
    DAILY_CTES,
    INTRADAY_FEED_CTES,
    bucket,
    build_cte_query,
)
from tests.builders import only, rows
from tests.compare import run_sql

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def query_exact_values(data_dir: str, *sql_parts: str) -> dict:
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    records = (
        tuple(row.values())
        for row in run_sql(build_cte_query(*sql_parts), data_dir).to_pylist()
    )
    return {record[:-1]: record[-1] for record in records}


def assert_quantiles(estimates, probabilities, values):
    values = sorted(values)
    rank_tolerance = 0.001 * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate - 1e-9) + 1
        max_rank = bisect_right(values, estimate + 1e-9)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


@parametrize_datasets
def test_return_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = query_exact_values(
        data_dir,
        DAILY_CTES,
        """SELECT gics_sector, date_trunc('month', date)::DATE, list(daily_return)
           FROM known LEFT JOIN profiles USING (ticker) GROUP BY 1, 2""",
    )
    for sector, month, count, *estimates in rows(
        market.return_quantiles(spark, data_dir)
    ):
        values = groups.pop((sector, month))
        assert count == len(values)
        assert_quantiles(estimates, (0.01, 0.05, 0.5, 0.95, 0.99), values)
    assert not groups


@parametrize_datasets
def test_feed_delay_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delay_expr = "(epoch_us(received_at) - epoch_us(datetime)) / 1e6"
    groups = query_exact_values(
        data_dir,
        INTRADAY_FEED_CTES,
        f"SELECT ticker, list({delay_expr}) FROM keyed GROUP BY 1",
    )
    actual = rows(intraday.feed_delay_quantiles(spark, data_dir))
    for ticker, count, late_count, *estimates, max_delay in actual:
        delays = groups.pop((ticker,))
        assert (count, late_count, max_delay) == (
            len(delays),
            sum(d > 3600 for d in delays),
            max(delays),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), delays)
    assert not groups


@parametrize_datasets
def test_active_ticker_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    period_starts = {
        "hour": bucket("datetime", 3600),
        "day": bucket("datetime", 86400),
        "all": "NULL",
    }
    selects = (
        f"SELECT '{period}', {start}, [count(*), count(DISTINCT ticker)] FROM keyed GROUP BY 2"
        for period, start in period_starts.items()
    )
    groups = query_exact_values(
        data_dir, INTRADAY_FEED_CTES, " UNION ALL ".join(selects)
    )
    for period, start, count, estimate in rows(
        intraday.active_ticker_counts(spark, data_dir)
    ):
        expected_count, distinct_count = groups.pop((period, start))
        assert count == expected_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
    assert not groups


def test_estimates_stay_within_bounds_after_sketch_compression(spark):
    feed = spark.range(0, 600_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'BUSY', string(id)) AS ticker",
        "timestamp_seconds(id DIV 10) AS datetime",
        "timestamp_seconds(id DIV 10 + id) AS received_at",
    )
    totals = only(traffic.active_ticker_counts(feed).filter("period = 'all'"))
    assert totals["ticker_estimate"] == pytest.approx(400_001, rel=0.05)
    hot_key_row = only(traffic.feed_delay_quantiles(feed).filter("ticker = 'BUSY'"))
    estimates = hot_key_row["p50"], hot_key_row["p95"], hot_key_row["p99"]
    assert_quantiles(estimates, (0.5, 0.95, 0.99), range(0, 600_000, 3))
