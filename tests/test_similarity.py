"""Tests for correlated peers, correlation clusters and price shape search against brute force."""

import numpy as np
import pyarrow as pa
from pytest import approx

from barwright.operators import peers, shapes
from barwright.queries import market, market_sql
from barwright.queries.common import read_returns
from barwright.queries.derived_sql import PRICE_ARRAYS
from barwright.sources.inputs import read_input
from barwright.sources.scratch import checkpoint
from tests.builders import companies, prices, make_returns_df, rows
from tests.compare import assert_same_rows, run_sql


def test_small_block_size_gives_same_peers_and_clusters(spark, odd_dir):
    returns = read_returns(spark, odd_dir)
    tickers = read_input(spark, odd_dir, "tickers")
    top_peers = peers.find_correlated_peers(returns, tickers, block_size=2)
    assert_same_rows(top_peers, run_sql(market_sql.CORRELATED_PEERS, odd_dir))
    clusters = peers.find_correlation_clusters(
        returns, tickers, everyone=returns, block_size=2
    )
    assert_same_rows(clusters, run_sql(market_sql.CORRELATION_CLUSTERS, odd_dir))


def test_correlated_peers_require_minimum_overlap_and_nonzero_variance():
    noise = np.random.default_rng(0).normal(0, 0.02, 80)
    series = {
        "BASE": noise[:70],
        "FAINT": 0.1 + noise[:70] * 1e-7,
        "STEADY_THEN_WILD": np.concatenate([np.full(70, 0.1), noise[70:]]),
        "SHORT_OVERLAP": np.concatenate([np.full(20, np.nan), noise]),
    }
    result = peers.find_correlated_peers(
        make_returns_df(series), companies(**dict.fromkeys(series, "X"))
    )
    assert rows(result) == [
        ("BASE", 1, "FAINT", 70, approx(1)),
        ("FAINT", 1, "BASE", 70, approx(1)),
    ]


def compute_recall(result, closes: dict) -> float:
    """Validate the result's structure and return its recall against the exact nearest neighbors."""
    valid = {
        t: c
        for t, c in closes.items()
        if len(c) == 63 and None not in c and len(set(c)) > 1
    }
    index = {ticker: n for n, ticker in enumerate(valid)}
    correlations = np.corrcoef(list(valid.values()))
    np.fill_diagonal(correlations, -np.inf)
    k = min(5, len(valid) - 1)
    records = rows(result)
    expected_keys = [(ticker, n + 1) for ticker in sorted(valid) for n in range(k)]
    assert [record[:2] for record in records] == expected_keys
    assert records == sorted(
        records, key=lambda record: (record[0], -record[3], record[2])
    )
    assert len({(ticker, neighbor) for ticker, _, neighbor, _ in records}) == len(
        records
    )
    hits = 0
    for ticker, _, neighbor, similarity in records:
        assert similarity == approx(
            correlations[index[ticker], index[neighbor]], abs=1e-9
        )
        hits += similarity >= np.sort(correlations[index[ticker]])[-k] - 1e-6
    return hits / len(records)


def generate_random_walks(count: int) -> dict:
    walks = 100 + np.random.default_rng(count).normal(size=(count, 63)).cumsum(axis=1)
    return {f"T{n:03d}": walk.tolist() for n, walk in enumerate(walks)}


def test_similar_shapes_recall_with_many_duplicate_shapes(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    closes = generate_random_walks(400)
    closes |= {
        f"COPY{n}": [close * (n + 1) for close in closes["T000"]] for n in range(200)
    }
    closes |= {
        "FLAT": [5.0] * 63,
        "SHORT": [1.0, 2.0],
        "HOLE": [None, *closes["T001"][1:]],
    }
    assert compute_recall(shapes.similar_price_shapes(prices(**closes)), closes) >= 0.98


def test_10x_input_maintains_recall_with_under_15x_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_matches_within = shapes._matches_within

    def spy_matches_within(members, top_k):
        members = checkpoint(members)
        pair_counts[-1] += (
            members.groupBy("group").count().selectExpr("sum(count * count)").first()[0]
        )
        return original_matches_within(members, top_k)

    monkeypatch.setattr(shapes, "_matches_within", spy_matches_within)
    for count in (2_000, 20_000):
        pair_counts.append(0)
        walks = np.random.default_rng(count).normal(size=(count, 63)).cumsum(axis=1)
        table = pa.table(
            {"ticker": [f"{n:05d}" for n in range(count)], "closes": list(walks)}
        )
        neighbors = rows(shapes.find_nearest_neighbors(spark.createDataFrame(table), 5))
        similarity = np.reshape([record[3] for record in neighbors], (count, 5))[::40]

        points = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
            axis=1, keepdims=True
        )
        fifth_best = np.sort(points[::40] @ points.T / 63)[:, [-6]]
        assert np.mean(similarity >= fifth_best - 1e-6) >= 0.95
    assert pair_counts[1] < 15 * pair_counts[0]


def test_similar_shapes_arrow_batch_size_is_bounded(spark, configure, monkeypatch):
    bars = prices(**generate_random_walks(120))
    expected = shapes.similar_price_shapes(bars).toArrow()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    original_map_in_arrow = type(bars).mapInArrow

    def map_with_size_check(df, func, schema):
        def check_batch_sizes(batches):
            for batch in batches:
                assert batch.nbytes < 2 * 50 * 63 * 8
                yield batch

        return original_map_in_arrow(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(bars), "mapInArrow", map_with_size_check)
    assert_same_rows(shapes.similar_price_shapes(bars), expected)


def test_similar_shapes_returns_all_other_tickers_for_small_input():
    closes = generate_random_walks(3)
    assert compute_recall(shapes.similar_price_shapes(prices(**closes)), closes) == 1
    assert rows(shapes.similar_price_shapes(prices(**generate_random_walks(1)))) == []
    assert rows(shapes.similar_price_shapes(prices(SHORT=[1.0, 2.0]))) == []


def test_similar_shapes_recall_on_sample_data(spark, sample_dir):
    arrays = run_sql(PRICE_ARRAYS, sample_dir).to_pydict()
    closes = dict(zip(arrays["ticker"], arrays["one_quarter_prices"]))
    assert (
        compute_recall(market.similar_price_shapes(spark, sample_dir), closes) >= 0.95
    )
