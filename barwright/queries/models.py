"""Model-fitting queries. Predictive models also record holdout metrics against a baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.models import bad_bars, factor, forecasts, garch, sectors, styles
from barwright.operators.snapshots import compute_latest_metrics
from barwright.plans.evaluation import report_model_metrics
from barwright.queries.common import RUN_TIME, create_store, read_bars, read_returns
from barwright.sources.inputs import read_input

# Train/test cutoff: forecast models are trained on earlier dates and evaluated on the rest.
TEST_FROM = date(2024, 12, 1)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant common factor in daily returns and each ticker's factor loading."""
    return factor.compute_market_factor(read_returns(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) for each ticker with a year of returns and forecast next-day volatility."""
    return garch.garch_volatility(read_returns(spark, data_dir))


def outperformance_model(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_FROM
) -> DataFrame:
    """Predict each ticker's probability of beating the next-bar market median on holdout data."""
    model_result = forecasts.outperformance_model(read_returns(spark, data_dir), cutoff)
    return report_model_metrics(
        create_store(spark, data_dir), "outperformance_model", model_result, RUN_TIME
    )


def true_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_FROM
) -> DataFrame:
    """Forecast each ticker's next true range on holdout data."""
    model_result = forecasts.true_range_forecast(read_bars(spark, data_dir), cutoff)
    return report_model_metrics(
        create_store(spark, data_dir), "true_range_forecast", model_result, RUN_TIME
    )


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's sector from returns to fill missing labels and flag suspect ones."""
    tickers = read_input(spark, data_dir, "tickers")
    model_result = sectors.sector_classifier(read_returns(spark, data_dir), tickers)
    return report_model_metrics(
        create_store(spark, data_dir), "sector_classifier", model_result, RUN_TIME
    )


def ticker_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five styles by one-year return, volatility and 52-week position."""
    return styles.ticker_style_clusters(
        compute_latest_metrics(read_returns(spark, data_dir))
    )


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored bar to detect likely feed errors and unadjusted splits."""
    tickers = read_input(spark, data_dir, "tickers")
    return bad_bars.score_bad_bars(read_bars(spark, data_dir), tickers)
