"""Market-wide queries: sectors, breadth, top movers, momentum and correlation."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import market, peers, shapes, snapshots
from barwright.operators.returns import period_returns
from barwright.queries.common import read_bars, read_returns
from barwright.sources.inputs import read_input


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weight index for each sector over the full history."""
    tickers = read_input(spark, data_dir, "tickers")
    return market.compute_sector_index(read_returns(spark, data_dir), tickers)


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-month and one-year returns at the market, sector and sub-industry levels."""
    tickers = read_input(spark, data_dir, "tickers")
    return market.compute_industry_rollup(
        period_returns(read_returns(spark, data_dir), tickers), tickers
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and 52-week extremes, with the advance-decline line."""
    return market.compute_market_breadth(read_returns(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.get_top_movers(
        read_returns(spark, data_dir), read_input(spark, data_dir, "tickers")
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns by quarterly return quintile to backtest the screener ranking."""
    return market.compute_momentum_quintiles(
        snapshots.build_month_end_snapshots(read_returns(spark, data_dir))
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta to the equal-weight market from daily returns."""
    return market.compute_market_beta(read_returns(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles and the median of daily returns by sector and month."""
    tickers = read_input(spark, data_dir, "tickers")
    return market.return_quantiles(read_returns(spark, data_dir), tickers)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers within its sub-industry."""
    tickers = read_input(spark, data_dir, "tickers")
    return peers.find_correlated_peers(read_returns(spark, data_dir), tickers)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tickers in each sub-industry by return correlation."""
    tickers = read_input(spark, data_dir, "tickers")
    prices = read_input(spark, data_dir, "prices")
    return peers.find_correlation_clusters(
        read_returns(spark, data_dir), tickers, everyone=prices
    )


def similar_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbors market-wide by trailing-quarter price shape."""
    return shapes.similar_price_shapes(read_bars(spark, data_dir))
