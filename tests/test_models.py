"""Tests for the fitted models, using brute-force references and held-out data."""

import math
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from barwright import schemas
from barwright.models import bad_bars, factor, forecasts, garch, sectors, styles
from barwright.operators.indicators import with_bands
from barwright.operators.returns import daily_returns
from barwright.operators.snapshots import compute_latest_metrics
from barwright.plans.evaluation import report_model_metrics
from barwright.queries import models
from barwright.queries.common import read_bars, read_returns
from barwright.queries.common_sql import DAILY_CTES, TICKER_WINDOW, build_cte_query
from barwright.sources import catalog
from tests.builders import (
    LOADED_AT,
    RUN_AT,
    companies,
    day,
    make_df,
    prices,
    make_returns_df,
    rows,
)
from tests.compare import assert_same_rows, run_sql


def inject_nans(matrix: np.ndarray, seed: int = 0) -> np.ndarray:
    return np.where(
        np.random.default_rng(seed).random(matrix.shape) < 0.1, np.nan, matrix
    )


@pytest.mark.parametrize(
    ("tickers", "days", "strength"), [(60, 300, 1.0), (90, 250, 0.0), (1, 80, 1.0)]
)
def test_market_factor_matches_leading_singular_vector(tickers, days, strength):
    rng = np.random.default_rng(tickers)
    matrix = inject_nans(
        rng.normal(size=(tickers, days)) + strength * rng.normal(size=days)
    )
    series = {f"T{n:03d}": row for n, row in enumerate(matrix)}
    result = factor.compute_market_factor(
        make_returns_df(series | {"FLAT": [0.1] * 99, "FEW": [1, 2]})
    )

    centered = matrix - np.nanmean(matrix, axis=1, keepdims=True)
    scaled = np.nan_to_num(centered / np.nanstd(matrix, axis=1, ddof=1, keepdims=True))
    left_vectors, singular_values, _ = np.linalg.svd(scaled)
    symbols, loadings, variance_ratios = zip(*rows(result))
    assert list(symbols) == list(series)
    assert loadings == approx(
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()), abs=1e-7
    )
    assert variance_ratios == approx(
        [singular_values[0] ** 2 / (scaled**2).sum()] * tickers
    )


def test_market_factor_is_empty_with_insufficient_returns():
    assert (
        rows(factor.compute_market_factor(make_returns_df({"FEW": [0.1, 0.2]}))) == []
    )


def reference_garch(returns, alpha, beta):
    shocks = returns - returns.mean()
    long_run_variance = variance = (shocks**2).mean()
    log_likelihood = 0.0
    for shock in shocks:
        log_likelihood -= 0.5 * (math.log(variance) + shock**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * shock**2 + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_fits_beat_grid_search_and_recover_known_parameters():
    rng = np.random.default_rng(3)
    clustered, variance = [], 1.0
    for innovation in rng.normal(size=2_048):
        clustered.append(innovation * math.sqrt(variance))
        variance = 0.05 + 0.15 * clustered[-1] ** 2 + 0.8 * variance
    series = {
        "CLUSTERED": np.array(clustered) / 100,
        "NOISE": inject_nans(rng.normal(0, 0.02, 300)),
        "ONE_JUMP": np.where(np.arange(257) == 0, 9.0, 0.0),
        "WAKING": rng.normal(size=256) * np.geomspace(1e-4, 1, 256),
    }
    excluded = {"FLAT": [0.01] * 300, "SHORT": series["WAKING"][:249]}
    fits = rows(garch.garch_volatility(make_returns_df(series | excluded)))
    assert [fit[0] for fit in fits] == list(series)
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    for ticker, count, alpha, beta, *metrics in fits:
        returns = series[ticker][~np.isnan(series[ticker])]
        assert count == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert metrics == approx(reference_garch(returns, alpha, beta), rel=1e-9)
        assert (
            metrics[0]
            >= max(reference_garch(returns, *params)[0] for params in grid) - 1e-6
        )
    assert fits[0][2:4] == approx((0.15, 0.8), abs=0.06)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_outperformance_on_held_out_dates(spark, store, sample_dir):
    expected = run_sql(
        build_cte_query(
            DAILY_CTES,
            """beats AS (SELECT *, daily_return - median(daily_return) OVER (PARTITION BY date)
                                   > 1e-12 AS won FROM returns)""",
            f"""SELECT ticker, date, lead(won) OVER ({TICKER_WINDOW}) AS outperformed, daily_return
                FROM beats QUALIFY won IS NOT NULL AND outperformed IS NOT NULL
                               AND date >= '2024-12-01'""",
        ),
        sample_dir,
    )
    scored = forecasts.outperformance_model(
        read_returns(spark, sample_dir), models.TEST_FROM
    )
    result = report_model_metrics(store, "outperformance", scored, RUN_AT).toArrow()
    assert_same_rows(
        result.drop_columns("probability"), expected.drop_columns("daily_return")
    )

    joined = result.to_pandas().merge(expected.to_pandas())
    mse = ((joined.probability - joined.outperformed) ** 2).mean()
    model_auc = area_under_roc(joined.outperformed, joined.probability)
    baseline_auc = area_under_roc(joined.outperformed, -joined.daily_return)
    assert mse < 0.25 and model_auc > 0.52 and model_auc >= baseline_auc - 0.005
    assert rows(store.read(catalog.MODEL_QUALITY), "measure", "model", "baseline") == [
        ("area_under_roc", approx(model_auc, abs=1e-4), approx(baseline_auc, abs=1e-4)),
        ("mean_squared_error", approx(mse), 0.25),
    ]


def test_single_ticker_years_do_not_bias_later_probabilities():
    matrix = np.random.default_rng(4).normal(0, 0.02, size=(10, 1_200))
    matrix[1:, :1_000] = np.nan
    returns = make_returns_df({f"T{n}": row for n, row in enumerate(matrix)})
    probabilities = rows(
        forecasts.outperformance_model(returns, day(1_100)).predictions, "probability"
    )
    assert np.mean(probabilities) == approx(0.5, abs=0.02)


def test_true_range_forecast_beats_atr_baseline(spark, sample_dir):
    expected = build_cte_query(
        DAILY_CTES,
        f"""SELECT ticker, date, atr, lead(true_range) OVER ({TICKER_WINDOW}) AS next_true_range, close
            FROM levels QUALIFY close > 0 AND atr > 0 AND next_true_range IS NOT NULL
                            AND date >= '2024-12-01'""",
    )
    expected = run_sql(expected, sample_dir)
    result = models.true_range_forecast(spark, sample_dir).toArrow()
    assert_same_rows(result.drop_columns("forecast"), expected.drop_columns("close"))

    joined = result.to_pandas().merge(expected.to_pandas())
    model_error, baseline_error = (
        ((prediction - joined.next_true_range).abs() / joined.close)
        .clip(upper=0.1)
        .mean()
        for prediction in (joined.forecast, joined.atr)
    )
    assert (joined.forecast > 0).all() and model_error < 0.97 * baseline_error


@pytest.mark.parametrize(
    "model", [forecasts.outperformance_model, forecasts.true_range_forecast]
)
def test_forecasts_have_no_lookahead_bias(spark, odd_dir, model):
    bars = read_bars(spark, odd_dir)
    cutoff = date(2025, 1, 10)
    scale = when(
        col("date") > cutoff, F.abs(F.hash("ticker", "date") % 3) + 1
    ).otherwise(1)
    perturbed = bars.withColumns(
        {name: col(name) * scale for name in ("high", "low", "close")}
    )
    before, after = (
        model(daily_returns(df), models.TEST_FROM).predictions
        for df in (bars, perturbed)
    )
    up_to_cutoff = col("date") <= cutoff
    columns = ("ticker", "date", before.columns[-1])
    assert_same_rows(
        before.where(up_to_cutoff).select(*columns),
        after.where(up_to_cutoff).select(*columns),
    )


def test_forecasts_fall_back_with_insufficient_training_data():
    returns = daily_returns(prices(A=[10.0, 11.0, 9.0, 12.0, 13.0, 12.0]))
    fallback = forecasts.outperformance_model(returns, day(0)).predictions
    assert rows(fallback, "probability") == [(0.5,)] * 4
    fallback = forecasts.true_range_forecast(returns, day(0)).predictions
    assert (
        rows(fallback, "date", "forecast")
        == rows(with_bands(returns), "date", "atr")[1:-1]
    )
    for model in (forecasts.outperformance_model, forecasts.true_range_forecast):
        predictions = [
            record[-1] for record in rows(model(returns, day(3)).predictions)
        ]
        assert len(predictions) == 2 and all(
            0 <= value < math.inf for value in predictions
        )


def test_style_clustering_converges(spark, sample_dir):
    result = models.ticker_style_clusters(spark, sample_dir).toArrow()
    features_sql = build_cte_query(
        DAILY_CTES,
        """SELECT ticker, least(one_year_return, 1) AS momentum,
                  least(atr / close, 0.1) AS volatility, c52w_range AS range_position
           FROM latest JOIN periods USING (ticker)
           WHERE close > 0 AND atr + c52w_range + one_year_return IS NOT NULL""",
    )
    assert_same_rows(result.drop_columns("style"), run_sql(features_sql, sample_dir))

    labels = np.array(result["style"])
    points = np.column_stack([result[name] for name in styles.FEATURES])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_small_input_gets_one_cluster_per_distinct_point(distinct):
    closes = {
        f"{n}{suffix}": [10.0, 11.0 + n] for n in range(distinct) for suffix in "ab"
    }
    metrics = compute_latest_metrics(daily_returns(prices(ONE_BAR=[1.0], **closes)))
    labels = dict(rows(styles.ticker_style_clusters(metrics), "ticker", "style"))
    assert set(labels.values()) == set(range(distinct))
    assert all(labels[f"{n}a"] == labels[f"{n}b"] for n in range(distinct))


def test_sector_classifier_beats_majority_class_baseline(spark, sample_dir):
    result = models.sector_classifier(spark, sample_dir).where(
        "known_sector IS NOT NULL"
    )
    pairs = rows(result, "known_sector", "predicted_sector")
    majority_count = max(Counter(known for known, _ in pairs).values())
    assert (
        sum(known != predicted for known, predicted in pairs)
        < (len(pairs) - majority_count) / 4
    )


def test_sector_classifier_has_no_label_leakage():
    rng = np.random.default_rng(5)
    sector_factors = dict(zip("XYZ", rng.normal(size=(3, 200))))
    labels = {
        f"{sector}{n}": sector
        for sector, size in zip("XYZ", (7, 5, 5))
        for n in range(size)
    }
    series = {
        ticker: sector_factors[sector] + rng.normal(size=200)
        for ticker, sector in labels.items()
    }
    series["APART"] = np.concatenate([np.full(200, np.nan), rng.normal(size=70)])
    returns = make_returns_df(series | {"FEW": [0.1] * 60})
    for label in ("X", "Unique", None):
        scored = sectors.sector_classifier(returns, companies(**labels | {"Y0": label}))
        predicted = dict(rows(scored.predictions, "ticker", "predicted_sector"))
        assert predicted == labels | {"APART": "X"}
    assert rows(scored.quality) == [("accuracy", 1, 7 / 16, 16)]


def test_bad_bar_scores_distinguish_errors_and_splits_from_real_moves():
    # Synthetic prices with anomalies injected at known positions.
    rng = np.random.default_rng(8)
    log_returns = rng.standard_t(5, size=(16, 200)) * 0.01
    log_returns[:, 50] -= 0.35
    closes = 100 * np.exp(log_returns.cumsum(axis=1))
    opens = closes * np.exp(rng.normal(0, 0.005, closes.shape))
    highs = np.maximum(opens, closes) * 1.005
    lows = np.minimum(opens, closes) / 1.005
    ohlc = np.stack([opens, highs, lows, closes], axis=2)
    ohlc[0, 100:] /= 2
    ohlc[1, 120:] *= 4
    ohlc[2, 80] *= 10
    ohlc[3, 90, 3] *= 10
    ohlc[4, 30, 0] = 0
    ohlc[5, 60, 1] *= 10
    ohlc[6, 150:] *= 0.78
    ohlc[7, -1] *= 100
    ohlc[7, 70:72] *= 100
    ohlc[8, 40:] /= 25
    ohlc[8, 140:] /= 50
    ohlc[9, 0] *= 10
    ohlc[9, 110:112] *= 10
    ohlc[9, 170:] *= 3.5
    records = [
        (f"T{t}", day(n), *ohlc[t, n], 1, LOADED_AT)
        for t, n in np.ndindex(closes.shape)
    ]
    records.append(("VOID", day(0), *[None] * 5, LOADED_AT))
    tickers = companies(**{f"T{t}": "X" for t in range(16)})
    scores = bad_bars.score_bad_bars(make_df(schemas.PRICES, records), tickers)

    assert scores.where("score BETWEEN 0 AND 1").count() == len(records)
    assert rows(
        scores.where("score >= 0.5"), "ticker", "date", "verdict", "split_ratio"
    ) == [
        ("T0", day(100), "unadjusted_split", 2),
        ("T1", day(120), "unadjusted_split", 0.25),
        ("T2", day(80), "feed_error", None),
        ("T3", day(90), "feed_error", None),
        ("T4", day(30), "feed_error", None),
        ("T5", day(60), "feed_error", None),
        *(("T7", day(offset), "feed_error", None) for offset in (70, 71, 199)),
        ("T8", day(40), "unadjusted_split", 25),
        ("T8", day(140), "unadjusted_split", pytest.approx(50, rel=0.05)),
        *(("T9", day(offset), "feed_error", None) for offset in (0, 110, 111)),
        ("T9", day(170), "unexplained_jump", None),
        ("VOID", day(0), "missing_close", None),
    ]
    assert ("T6", day(150)) in rows(
        scores.where("verdict = 'real_move'"), "ticker", "date"
    )


@pytest.mark.parametrize(
    "query",
    [
        models.market_factor,
        models.garch_volatility,
        models.outperformance_model,
        models.true_range_forecast,
        models.sector_classifier,
        models.ticker_style_clusters,
        models.bad_bar_scores,
    ],
)
def test_models_return_finite_values_on_edge_case_data(spark, odd_dir, query):
    records = rows(query(spark, odd_dir))
    assert records
    assert all(
        math.isfinite(value)
        for row in records
        for value in row
        if isinstance(value, float)
    )
