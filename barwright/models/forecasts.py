"""One-bar-ahead forecasting models, trained on earlier dates and evaluated on later ones.

To avoid lookahead bias, features only use data up to the example's own date, and an example is
used for training only if its label is also observed before the cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    try_divide,
    when,
)

from barwright.functions.numbers import clamp
from barwright.models import EvaluationResult
from barwright.operators.indicators import with_bands
from barwright.operators.ranking import compute_exact_medians
from barwright.operators.windows import expanding_window, next_bar_value, last_bars
from barwright.sources.scratch import checkpoint

# A return must exceed the median by this tolerance to count as outperforming.
_EPSILON = 1e-12

# Returns saturate through tanh at about this size, so that feed errors cannot dominate the fit.
_RETURN_SCALE = 0.05

# True ranges, as a fraction of the close, are clamped to these limits for the same reason.
_RANGE_LIMITS = (0.001, 0.25)

# Cap on each forecast error, as a fraction of the close.
_MAX_ERROR = 0.1

# Number of bins for scores between 0 and 1 when computing the area under the ROC curve.
_ROC_BINS = 100_000


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model on ``label`` and return its linear predictor as a column expression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df).select("features", "label"))
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(float(model.intercept)))


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve for the ``model`` and ``baseline`` scores."""
    bins = (
        scores.unpivot("won", ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", floor(col("score") * _ROC_BINS).alias("bin"))
        .agg(
            expr("double(count_if(won)) AS wins"),
            expr("double(count_if(NOT won)) AS losses"),
        )
    )
    negatives_below = expr(
        "sum(losses) OVER (PARTITION BY scorer ORDER BY bin) - losses / 2"
    )
    auc_by_scorer = (
        bins.withColumn("beaten", negatives_below)
        .groupBy("scorer")
        .agg(
            expr("try_divide(sum(wins * beaten), sum(wins) * sum(losses)) AS area"),
            expr("bigint(sum(wins + losses)) AS row_count"),
        )
    )
    return auc_by_scorer.selectExpr(
        "'area_under_roc' AS measure",
        "max(area) FILTER (WHERE scorer = 'model') AS model",
        "max(area) FILTER (WHERE scorer = 'baseline') AS baseline",
        "coalesce(max(row_count), 0) AS row_count",
    )


def outperformance_model(returns: DataFrame, cutoff: date) -> EvaluationResult:
    """Predict the probability that a ticker's next return exceeds that day's median.

    Uses logistic regression. The baselines are a constant probability of 0.5 for mean squared
    error, and ranking by today's negated return for ROC AUC.
    """
    bars = checkpoint(
        returns.select(
            "ticker",
            "date",
            "daily_return",
            next_bar_value("date").alias("next_date"),
            next_bar_value("daily_return").alias("next_return"),
        ).filter("daily_return IS NOT NULL")
    )
    # One row per calendar day, so it is small enough to broadcast.
    medians = compute_exact_medians(bars, ["date"], "daily_return")
    examples = checkpoint(
        bars.filter("next_return IS NOT NULL")
        .join(broadcast(medians), "date")
        .join(
            broadcast(medians.toDF("next_date", "next_size", "next_median")),
            "next_date",
        )
        .selectExpr(
            "ticker",
            "date",
            "next_date",
            f"next_return - next_median > {_EPSILON} AS outperformed",
            "double(outperformed) AS label",
            f"tanh(daily_return / {_RETURN_SCALE}) AS own_move",
            f"tanh((daily_return - median) / {_RETURN_SCALE}) AS move_against_market",
            # With few tickers, the fraction that can be above the median may be well under half.
            "(group_size DIV 2) / group_size AS room_above",
        )
    )
    train_df = examples.filter(col("next_date") < cutoff)
    log_odds = lit(0.0)
    if not train_df.isEmpty():
        estimator = LogisticRegression(regParam=1e-3, family="binomial")
        features = ("own_move", "move_against_market", "room_above")
        log_odds = _fit_linear_model(estimator, train_df, features)
    test_df = examples.filter(col("date") >= cutoff).withColumn(
        "probability", 1 / (1 + exp(-log_odds))
    )
    mse = test_df.selectExpr(
        "'mean_squared_error' AS measure",
        "avg(pow(probability - label, 2)) AS model",
        "avg(pow(0.5D - label, 2)) AS baseline",
        "count(*) AS row_count",
    )
    scores = test_df.selectExpr(
        "outperformed AS won", "probability AS model", "(1 - own_move) / 2 AS baseline"
    )
    return EvaluationResult(
        test_df.select("ticker", "date", "outperformed", "probability"),
        mse.union(_compute_roc_auc(scores)),
    )


def _log_ratio_to_close(column: str) -> Column:
    return when(
        col("close") > 0, log(clamp(try_divide(column, "close"), *_RANGE_LIMITS))
    )


def true_range_forecast(bars: DataFrame, cutoff: date) -> EvaluationResult:
    """Forecast each ticker's next true range from its recent and long-run ranges.

    The baseline is ``atr``. The regression is fitted in log space, so it targets the typical range
    rather than the mean, which is inflated by outliers.
    """
    windows = {
        "log_day": last_bars(1),
        "log_week": last_bars(5),
        "log_month": last_bars(21),
        "log_ever": expanding_window(),
    }
    log_ranges = with_bands(bars).withColumns(
        {
            "log_range": _log_ratio_to_close("true_range"),
            "log_atr": _log_ratio_to_close("atr"),
        }
    )
    examples = checkpoint(
        log_ranges.select(
            "ticker",
            "date",
            "close",
            "atr",
            "log_atr",
            *(
                coalesce(avg("log_range").over(window), "log_atr").alias(name)
                for name, window in windows.items()
            ),
            next_bar_value("date").alias("next_date"),
            next_bar_value("true_range").alias("next_true_range"),
        ).filter("close > 0 AND atr > 0 AND next_true_range IS NOT NULL")
    )
    train_df = examples.filter(col("next_date") < cutoff)
    forecast = col("atr")
    if not train_df.isEmpty():
        labelled_df = train_df.withColumn(
            "label", _log_ratio_to_close("next_true_range")
        )
        estimator = LinearRegression(solver="normal")
        log_ratio = _fit_linear_model(estimator, labelled_df, ["log_atr", *windows])
        forecast = clamp(exp(log_ratio), *_RANGE_LIMITS) * col("close")
    test_df = examples.filter(col("date") >= cutoff).withColumn("forecast", forecast)
    metrics = test_df.selectExpr(
        "'mean_relative_error' AS measure",
        f"avg(least(abs(forecast - next_true_range) / close, {_MAX_ERROR})) AS model",
        f"avg(least(abs(atr - next_true_range) / close, {_MAX_ERROR})) AS baseline",
        "count(*) AS row_count",
    )
    return EvaluationResult(
        test_df.select("ticker", "date", "atr", "next_true_range", "forecast"), metrics
    )
