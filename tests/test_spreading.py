"""Skew-handling operators produce the same results as their naive equivalents."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from barwright.operators import graph, intraday, marks, ranking, recurrences, skew
from barwright.operators.bars import deduplicate_daily_bars, feed_bars, intraday_bars
from barwright.operators.indicators import with_indicators
from barwright.operators.windows import (
    RollingAggregate,
    last_bars,
    with_rolling_aggregates,
)
from barwright.queries import intraday_sql, signals_sql
from barwright.sources.inputs import read_input
from tests.builders import at, make_df, prices, rows
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def scattered(configure):
    """Simulate large inputs by keeping test data in many partitions and small Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def lopsided():
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot"] * 7 + ["a", "b", None]),
            rng.choice([None, 0, 0, n % 17]),
            n,
        )
        for n in range(400)
    ]
    return make_df(
        "name string, value double, id bigint", [*records, ("single", 5, 400)]
    )


def test_positions_match_row_number(scattered, lopsided):
    order_by = [desc_nulls_last("value"), "id"]
    group_window = Window.partitionBy("name")
    expected = lopsided.withColumns(
        {
            "position": row_number()
            .over(group_window.orderBy(*order_by))
            .cast("bigint"),
            "group_size": count("*").over(group_window),
        }
    )
    assert_same_rows(ranking.with_position(lopsided, ["name"], order_by), expected)


def test_positions_are_stable_after_shuffle_output_loss(spark, scattered, lopsided):
    ranked_df = ranking.with_position(lopsided.repartition(3), ["name"], ["id"])
    rows_before = set(ranked_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(ranked_df.collect()) == rows_before


def test_medians_are_exact(scattered, lopsided):
    groups = {}
    for name, value in rows(lopsided, "name", "id"):
        groups.setdefault(name, []).append(value)
    assert {len(values) % 2 for values in groups.values()} == {0, 1}
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert (
        dict(
            rows(
                ranking.compute_exact_medians(lopsided, ["name"], "id"),
                "name",
                "median",
            )
        )
        == expected
    )


def test_group_aggregate_matches_window_aggregate(scattered, lopsided):
    non_null_df = lopsided.filter("name IS NOT NULL")
    assert_same_rows(
        skew.with_group_aggregate(
            non_null_df, ["name"], "total", F.sum, "value", spread_by="id"
        ),
        non_null_df.withColumn(
            "total", F.sum("value").over(Window.partitionBy("name"))
        ),
    )


def test_large_lookup_join_distributes_hot_key_and_preserves_rows(scattered, lopsided):
    lookup_df = make_df(
        "name string, label string", [("hot", "x"), ("hot", "y"), ("a", "z")]
    )
    for max_rows in (3, 2):
        joined_df = skew.join_lookup(
            lopsided.coalesce(1), lookup_df, ["name"], "left", "id", max_rows
        )
        assert_same_rows(joined_df, lopsided.join(lookup_df, "name", "left"))
    key_partitions = rows(
        joined_df.withColumn("task", spark_partition_id()), "name", "task"
    )
    assert (
        len({partition_id for name, partition_id in key_partitions if name == "hot"})
        == 4
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_on_hot_key_match_window_aggregates(
    scattered, lopsided, backwards
):
    non_null_df = lopsided.filter("name IS NOT NULL")
    agg_names = ("sum", "max", "min")
    window = Window.partitionBy("name").orderBy(desc("id") if backwards else "id")
    aggregates = {name: skew.RunningAggregate(name, "value") for name in agg_names}
    result = skew.with_running_aggregates(
        non_null_df, ["name"], "id", aggregates, backwards
    )
    expected = non_null_df.withColumns(
        {name: getattr(F, name)("value").over(window) for name in agg_names}
    )
    assert_same_rows(result, expected)
    key_partitions = rows(
        result.withColumn("task", spark_partition_id()), "name", "sum", "task"
    )
    assert (
        len({partition_id for name, _, partition_id in key_partitions if name == "hot"})
        > 1
    )


def test_broadcasts_only_tables_within_row_limit(scattered, lopsided, capsys):
    for max_rows, expected in ((401, True), (400, False)):
        lopsided.join(skew.broadcast_if_small(lopsided, max_rows), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


@pytest.mark.parametrize("length", [1, 4, 5, 50, 251])
def test_tiled_windows_match_sliding_frames(length):
    rng = random.Random(length)
    closes = [None if rng.random() < 0.2 else rng.uniform(-9, 9) for _ in range(600)]
    bars = prices(A=closes, B=closes[:40], VOID=[None] * 3)
    tiled = {
        name: RollingAggregate(name, "close", length) for name in ("max", "min", "sum")
    }
    sliding = {
        name: getattr(F, name)("close").over(last_bars(length)) for name in tiled
    }
    assert_same_rows(
        with_rolling_aggregates(bars, tiled),
        bars.withColumns(sliding).fillna({"sum": 0.0}),
    )


def test_recurrences_preserve_state_across_batches(
    spark, scattered, odd_dir, monkeypatch
):
    monkeypatch.setattr(recurrences, "BARS_AT_ONCE", 100)
    bars = deduplicate_daily_bars(read_input(spark, odd_dir, "prices"))
    channel_df = recurrences.compute_smoothed_channel(bars)
    stop_df = recurrences.compute_atr_trailing_stop(bars)
    assert_same_rows(channel_df, run_sql(signals_sql.SMOOTHED_CHANNEL, odd_dir))
    assert_same_rows(stop_df, run_sql(signals_sql.ATR_TRAILING_STOP, odd_dir))


def test_intraday_results_match_sql_when_tickers_span_partitions(
    spark, scattered, odd_dir
):
    feed_df = feed_bars(read_input(spark, odd_dir, "intraday_feed"))
    stored_df = intraday_bars(read_input(spark, odd_dir, "intraday"))
    indicators_df = with_indicators(
        deduplicate_daily_bars(read_input(spark, odd_dir, "prices"))
    )
    for result, sql in (
        (intraday.compute_running_vwap(feed_df), intraday_sql.RUNNING_VWAP),
        (intraday.fill_intraday_gaps(stored_df), intraday_sql.FILL_INTRADAY_GAPS),
        (
            intraday.compute_channel_position(feed_df, indicators_df),
            intraday_sql.INTRADAY_CHANNEL_POSITION,
        ),
    ):
        assert_same_rows(result, run_sql(sql, odd_dir))


def test_bulk_delivery_appends_match_sequential_appends(scattered):
    rng = random.Random(3)
    times = [at("10:00") + timedelta(seconds=rng.randrange(n + 30)) for n in range(400)]
    records = [(rng.choice("AAB"), time, n // 20, n) for n, time in enumerate(times)]
    expected = {}
    for _, delivery in groupby(records, key=lambda record: record[2]):
        existing_keys = list(expected)
        for ticker, time, *rest in delivery:
            if all(
                time > stored_time
                for stored_ticker, stored_time in existing_keys
                if stored_ticker == ticker
            ):
                expected[ticker, time] = (ticker, time, *rest)

    df = make_df("ticker string, datetime timestamp, delivery int, row_id int", records)
    result = marks.resolve_delivery_appends(
        df, "datetime", "struct(delivery)", "row_id"
    )
    assert rows(result) == sorted(expected.values())


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    scattered, monkeypatch
):
    chain = [f"c{n:03d}" for n in range(300)]
    random.Random(2).shuffle(chain)
    spokes = [f"s{n:02d}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *(("z hub", spoke) for spoke in spokes),
        ("alone", "alone"),
    ]
    iterations = []
    original_large_star = graph._large_star
    monkeypatch.setattr(
        graph, "_large_star", lambda df: iterations.append(1) or original_large_star(df)
    )

    components = rows(
        graph.connected_components(make_df("a string, b string", edges + edges[:9]))
    )

    expected_chain = [(node, "c000") for node in sorted(chain)[1:]]
    assert components == expected_chain + [
        (node, "s00") for node in [*spokes[1:], "z hub"]
    ]
    assert 1 < len(iterations) <= 9
