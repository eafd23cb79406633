"""Tests for the physical plans of the main queries: scans, shuffles and Python UDF evaluation."""

import re

import pytest

from barwright.operators.indicators import with_indicators
from barwright.queries import intraday, lists, market, signals, views
from barwright.queries.common import read_returns
from tests.compare import get_physical_plan

# Partitioning keys of the deduplication shuffle.
DEDUP_KEYS = ["ticker", "date"]


def get_shuffle_keys(df) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", exchange)
        for exchange in re.findall("Exchange (.*)", get_physical_plan(df))
    ]


def test_returns_and_all_indicators_share_one_shuffle_and_one_sort(spark, sample_dir):
    result = with_indicators(read_returns(spark, sample_dir))
    assert get_shuffle_keys(result) == [["ticker"], DEDUP_KEYS]
    assert (
        get_physical_plan(result).count("Sort [")
        == get_physical_plan(result).count("FileScan")
        == 1
    )


def test_view_planning_triggers_no_spark_jobs(spark, sample_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        views.stock_detail(spark, sample_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not tracker.getJobIdsForGroup("planning")


@pytest.mark.parametrize(
    "query",
    [
        views.ticker_metrics,
        views.stock_detail,
        views.history_coverage,
        signals.calendar_bars,
        signals.month_end_snapshots,
        signals.channel_breakouts,
        signals.max_drawdown,
        signals.rolling_volatility,
        signals.moving_average_crossovers,
        signals.volume_spikes,
        signals.smoothed_channel,
        signals.atr_trailing_stop,
    ],
)
def test_per_ticker_queries_shuffle_by_ticker_once(spark, sample_dir, query):
    assert get_shuffle_keys(query(spark, sample_dir)) == [["ticker"], DEDUP_KEYS]


def test_backtest_colocates_bars_and_corporate_actions_in_one_shuffle(
    spark, sample_dir
):
    action_dedup_keys = ["ticker", "ex_date", "kind"]
    shuffle_keys = get_shuffle_keys(signals.channel_backtest(spark, sample_dir))
    assert shuffle_keys == [["ticker"], DEDUP_KEYS, action_dedup_keys]


def test_ticker_lookups_use_predicate_pushdown(spark, sample_dir):
    price_plan = get_physical_plan(
        views.price_history(spark, sample_dir, "AAA"), "formatted"
    )
    assert (
        "EqualTo(ticker,AAA)" in price_plan
        and "GreaterThanOrEqual(date,2024-09-12)" in price_plan
    )
    indicator_plan = get_physical_plan(
        views.indicator_history(spark, sample_dir, "AAA"), "formatted"
    )
    assert (
        "EqualTo(ticker,AAA)" in indicator_plan
        and "GreaterThanOrEqual(date" not in indicator_plan
    )


def test_sector_returns_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(views.sector_returns(spark, sample_dir), "formatted")
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "ticker:string,date:date,close:double,updated:timestamp",
        "ticker:string,gics_sector:string",
    ]


def test_top_movers_applies_group_limit_before_date_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(market.top_movers(spark, sample_dir)),
    )


def test_all_bar_intervals_share_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(intraday.interval_bars(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_each_page_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(lists.ticker_changes(spark, sample_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
