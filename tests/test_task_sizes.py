"""Task count scales with input size while task size stays bounded and results are unchanged."""

import re
from collections import defaultdict
from threading import Lock

import pytest

from barwright import schemas
from barwright.operators.indicators import build_indicator_table, with_indicators
from barwright.plans import loads, serving
from barwright.queries import (
    common,
    derived,
    derived_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
)
from barwright.sources import catalog, sizing
from barwright.sources.inputs import read_input
from barwright.sources.store import Store
from tests.builders import RUN_AT, companies, make_daily_row, day, make_df, prices
from tests.compare import assert_same_rows, get_physical_plan, run_sql

# The test session's default number of shuffle partitions.
SESSION_SHUFFLE_PARTITIONS = 4

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def market(spark, odd_dir, monkeypatch):
    """Return the input directory, with ``TASK_ROWS`` lowered to require several tasks per core."""
    bars = read_input(spark, odd_dir, "prices")
    monkeypatch.setattr(
        sizing, "TASK_ROWS", min(bars.count(), sizing.estimate_row_count(bars)) // 12
    )
    return odd_dir


@pytest.fixture
def writes(monkeypatch):
    """Record :func:`get_shuffle_partition_counts` for every write, keyed by table."""
    counts_by_table = defaultdict(list)
    original_write = Store._write_folder
    stdout_lock = Lock()

    def spy_write(store, table, folder, rows):
        # A refresh writes from two threads, and plans are captured from their shared stdout.
        with stdout_lock:
            counts_by_table[table].append(get_shuffle_partition_counts(rows))
        return original_write(store, table, folder, rows)

    monkeypatch.setattr(Store, "_write_folder", spy_write)
    return counts_by_table


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle by ticker or (ticker, date), last shuffle first."""
    shuffle_pattern = r"Exchange hashpartitioning\(ticker#\d+, (?:date#\d+, )?(\d+)\)"
    return [int(count) for count in re.findall(shuffle_pattern, get_physical_plan(df))]


def get_max_rows_per_task(stored_df) -> int:
    """Return the maximum row count written by one task, identifying tasks by part-file number."""
    tasks = stored_df.selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    )
    return tasks.groupBy("task").count().selectExpr("max(count)").first()[0]


def test_task_size_stays_bounded_when_input_quadruples(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    for row_count in (1_500, 6_000):
        path = str(tmp_path / f"{row_count} bars, 100%")
        prices(A=[n**0.5 for n in range(row_count)]).write.parquet(path)
        bars = sizing.repartition_by_key(spark.read.parquet(path), ["ticker", "date"])
        task_sizes = (
            bars.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        total_rows, max_task_rows = task_sizes.selectExpr(
            "sum(count)", "max(count)"
        ).first()
        assert total_rows == row_count and max_task_rows <= 500


def test_indicator_stream_scales_partitions_for_backlog_updates_and_reads(
    spark, market, writes
):
    result = streams.stream_indicators(spark, market)
    assert_same_rows(result, run_sql(streams_sql.STREAM_INDICATORS, market))
    first_write, second_write = writes[catalog.LIVE_INDICATORS]
    (recent_bars_write,) = writes[catalog.LIVE_RECENT_BARS]
    assert (
        min(
            *first_write,
            second_write[0],
            *recent_bars_write,
            *get_shuffle_partition_counts(result),
        )
        > SESSION_SHUFFLE_PARTITIONS
    )


def test_refresh_scales_partitions_for_price_history(spark, market, writes):
    assert_same_rows(
        derived.refresh_all(spark, market), run_sql(derived_sql.REFRESH_ALL, market)
    )
    for table in (catalog.DAILY_RETURNS, catalog.INDICATORS):
        assert min(writes[table][0]) > SESSION_SHUFFLE_PARTITIONS
    assert writes[catalog.TICKER_FIGURES][0][0] > SESSION_SHUFFLE_PARTITIONS


def test_resumed_refresh_sizes_tasks_from_stored_tables(spark, market, writes):
    result = derived.refresh_restart(spark, market, stop_after="prices")
    assert_same_rows(result, run_sql(derived_sql.REFRESH_RESTART, market))
    (returns_partitions,), (indicator_partitions,) = (
        writes[catalog.DAILY_RETURNS],
        writes[catalog.INDICATORS],
    )
    assert min(*returns_partitions, *indicator_partitions) > SESSION_SHUFFLE_PARTITIONS


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, 6_000), ("1g", 6_000), ("2k", 2_048)]
)
def test_split_size_is_only_lowered_and_then_restored(
    spark, monkeypatch, configure, chosen, used
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    if chosen:
        configure(MAX_PARTITION_BYTES_KEY, chosen)
    else:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    with pytest.raises(OSError), sizing.small_splits(spark):
        assert int(spark.conf.get(MAX_PARTITION_BYTES_KEY)) == used
        raise OSError
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen


def test_initial_load_bounds_task_size_despite_large_split_size(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    configure(MAX_PARTITION_BYTES_KEY, "128m")
    bars = prices(A=[n**0.5 for n in range(4_000)])
    bars.repartition(16).write.parquet(str(tmp_path / "prices.parquet"))
    stored_df = common.create_store(spark, str(tmp_path), catalog.PRICES).read(
        catalog.PRICES
    )
    assert get_max_rows_per_task(stored_df) <= 500
    assert_same_rows(stored_df, bars)


def test_daily_load_bounds_task_size_for_large_delivery(
    spark, store, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Each date appears twice; deduplication keeps the later row.
    records = [
        make_daily_row(n, "A", day(-(n % 1_500)), close=str(n**0.5))
        for n in range(3_000)
    ]
    make_df(schemas.INPUT_SCHEMAS["daily_feed"], records).write.parquet(
        str(tmp_path / "daily_feed.parquet")
    )
    feed_df = read_input(spark, str(tmp_path), "daily_feed")
    loaded_df = loads.load_daily_prices(
        store, feed_df, companies("A"), RUN_AT, years=10
    ).rows
    assert get_max_rows_per_task(loaded_df) <= 500
    closes = sorted(row.close for row in loaded_df.collect())
    assert closes == [n**0.5 for n in range(1_500, 3_000)]


def test_dashboard_source_table_writes_scale_partitions(spark, market, writes):
    result = derived.serve_dashboard(spark, market)
    assert_same_rows(result, run_sql(derived_sql.SERVE_DASHBOARD, market))
    (returns_partitions,), (indicator_partitions,) = (
        writes[catalog.DAILY_RETURNS],
        writes[catalog.INDICATORS],
    )
    assert min(*returns_partitions, *indicator_partitions) > SESSION_SHUFFLE_PARTITIONS


def test_dashboard_join_bounds_task_size(store, monkeypatch, configure):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tickers = [f"T{n}" for n in range(600)]
    bars = prices(**dict.fromkeys(tickers, [float(close) for close in range(1, 11)]))
    store.replace(catalog.DAILY_RETURNS, bars)
    store.replace(
        catalog.INDICATORS, build_indicator_table(with_indicators(bars), RUN_AT)
    )
    store.replace(catalog.TODAY_SNAPSHOT, companies(**dict.fromkeys(tickers, "Energy")))

    dashboard_df = serving.read_dashboard(store, day(10))
    tasks = dashboard_df.selectExpr("spark_partition_id() AS task", "high_52w").groupBy(
        "task"
    )
    task_sizes = [size for _, size in tasks.agg({"high_52w": "count"}).collect()]
    assert sum(task_sizes) == 6_000 and max(task_sizes) < 2 * 500
    join_partitions = re.findall(
        r"hashpartitioning\(ticker#\d+, date#\d+, (\d+)\)",
        get_physical_plan(dashboard_df),
    )
    assert join_partitions == ["12", "12"]

    single_ticker_df = serving.read_dashboard(store, day(10), ticker="T7")
    assert (
        max(get_shuffle_partition_counts(single_ticker_df))
        == SESSION_SHUFFLE_PARTITIONS
    )
    assert_same_rows(single_ticker_df, dashboard_df.filter("ticker = 'T7'"))


def test_corporate_action_adjustment_scales_partitions(spark, market):
    result = derived.dividend_adjusted_returns(spark, market)
    history_partitions, dedup_partitions, *_ = get_shuffle_partition_counts(result)
    assert min(history_partitions, dedup_partitions) > SESSION_SHUFFLE_PARTITIONS
    assert_same_rows(result, run_sql(derived_sql.DIVIDEND_ADJUSTED_RETURNS, market))


def test_daily_returns_scale_partitions_whether_stored_or_computed_directly(
    spark, market, writes
):
    stored_df = derived.daily_returns(spark, market)
    direct_df = common.read_returns(spark, market)
    assert (
        min(*writes[catalog.DAILY_RETURNS][0], *get_shuffle_partition_counts(direct_df))
        > SESSION_SHUFFLE_PARTITIONS
    )
    assert (
        min(get_shuffle_partition_counts(signals.calendar_bars(spark, market)))
        > SESSION_SHUFFLE_PARTITIONS
    )
    assert "Aggregate" not in get_physical_plan(direct_df).rpartition("Exchange")[2]
    for result in (stored_df, direct_df):
        assert_same_rows(result, run_sql(derived_sql.DAILY_RETURNS, market))


def test_incremental_lookback_scales_partitions(spark, market, writes):
    result = derived.incremental_indicators(spark, market)
    assert_same_rows(result, run_sql(derived_sql.INCREMENTAL_INDICATORS, market))
    for table in (catalog.DAILY_RETURNS, catalog.INDICATORS):
        extended_partitions, stored_partitions, *_ = writes[table][1]
        assert min(extended_partitions, stored_partitions) > SESSION_SHUFFLE_PARTITIONS


def test_backtest_scales_partitions(spark, market):
    result = signals.channel_backtest(spark, market)
    history_partitions, dedup_partitions = get_shuffle_partition_counts(result)
    assert min(history_partitions, dedup_partitions) > SESSION_SHUFFLE_PARTITIONS
    assert_same_rows(result, run_sql(signals_sql.CHANNEL_BACKTEST, market))
