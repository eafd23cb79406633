"""Cross-sectional statistics by day, sector and rank.

Aggregations by day or sector use partial aggregation before the shuffle. Only tables with one row
per calendar day are broadcast or processed with an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    percentile_approx,
    product,
    struct,
    trunc,
)

from barwright.defaults import MIN_RETURNS, QUANTILE_ACCURACY, RANK_DECIMALS
from barwright.operators.companies import profiles, sectors, with_company_attributes
from barwright.operators.indicators import with_52_week_range
from barwright.operators.ranking import (
    compute_exact_medians,
    top_n_per_group,
    with_position,
)
from barwright.operators.returns import get_non_null_returns
from barwright.sources.scratch import checkpoint


def compute_sector_index(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute a daily equal-weight index for each sector, with a base value of 100."""
    sector_returns = (
        get_non_null_returns(returns)
        .join(sectors(tickers), "ticker")
        .groupBy("sector", "date")
        .agg(expr("count(*) AS member_count"), expr("avg(daily_return) AS mean_return"))
    )
    growth_factor = product(col("mean_return") + 1).over(
        Window.partitionBy("sector").orderBy("date")
    )
    return sector_returns.withColumn("index_level", growth_factor * 100)


def compute_industry_rollup(period_returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute mean and exact median month and year returns by market, sector and sub-industry."""
    listed_returns = period_returns.join(
        profiles(tickers, "gics_sector", "gics_sub_industry"), "ticker"
    )
    listed_returns = checkpoint(
        listed_returns.selectExpr(
            "ticker",
            "gics_sector",
            "gics_sub_industry",
            "one_month_return AS month",
            "one_year_return AS year",
        )
    )
    group_cols = ["group_level", "sector", "sub_industry"]
    returns_by_level = listed_returns.selectExpr(
        """stack(3, 'market', NULL, NULL,
                    'sector', gics_sector, NULL,
                    'sub_industry', gics_sector, gics_sub_industry)
           AS (group_level, sector, sub_industry)""",
        "month",
        "year",
    ).select(struct(*group_cols).alias("names"), "month", "year")
    means = returns_by_level.groupBy("names").agg(
        expr("count(*) AS ticker_count"),
        expr("avg(month) AS mean_month"),
        expr("avg(year) AS mean_year"),
    )
    unpivoted = returns_by_level.unpivot("names", ["month", "year"], "horizon", "value")
    medians = (
        compute_exact_medians(unpivoted, ["names", "horizon"], "value")
        .groupBy("names")
        .agg(
            expr("max(median) FILTER (WHERE horizon = 'month') AS median_month"),
            expr("max(median) FILTER (WHERE horizon = 'year') AS median_year"),
        )
    )
    return means.join(medians, "names", "left").select(
        "names.*",
        "ticker_count",
        "mean_month",
        "median_month",
        "mean_year",
        "median_year",
    )


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, 52-week highs and lows, and the advance-decline line."""
    daily_counts = (
        with_52_week_range(returns)
        .groupBy("date")
        .agg(
            expr("count_if(daily_return > 0) AS advancers"),
            expr("count_if(daily_return < 0) AS decliners"),
            expr("count_if(daily_return = 0) AS unchanged"),
            expr("count_if(close = high_52w AND high_52w > low_52w) AS at_high"),
            expr("count_if(close = low_52w AND high_52w > low_52w) AS at_low"),
        )
    )
    advance_decline_line = expr("sum(advancers - decliners) OVER (ORDER BY date)")
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def get_top_movers(
    returns: DataFrame, tickers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` gainers and losers for each day."""
    movers = returns.filter("daily_return != 0").selectExpr(
        "date",
        "if(daily_return > 0, 'gain', 'loss') AS side",
        "ticker",
        "close",
        "daily_return",
        f"round(abs(daily_return), {RANK_DECIMALS}) AS size",
    )
    top_movers = top_n_per_group(
        movers, ["date", "side"], [desc("size"), "ticker"], count
    )
    return with_company_attributes(top_movers, tickers, "security").select(
        "date", "side", "position", "ticker", "security", "close", "daily_return"
    )


def compute_momentum_quintiles(month_ends: DataFrame) -> DataFrame:
    """Compute the mean one-month forward return for each quintile of trailing quarter return."""
    with_next_month = month_ends.selectExpr(
        "*",
        "lead(month_start) OVER (PARTITION BY ticker ORDER BY month_start) AS next_month",
        "lead(close) OVER (PARTITION BY ticker ORDER BY month_start) AS next_close",
    )
    candidates = with_next_month.filter("close > 0").selectExpr(
        "month_start",
        "ticker",
        "one_quarter_return",
        """if(next_month = add_months(month_start, 1) AND next_close > 0,
              next_close / close - 1, NULL) AS forward_return""",
    )
    scored = checkpoint(candidates).dropna(subset=["one_quarter_return"])
    scored = scored.withColumn("score", F.round("one_quarter_return", RANK_DECIMALS))
    quintile = expr("int(5 * (position - 1) DIV group_size) + 1").alias("quintile")
    return (
        with_position(scored, ["month_start"], ["score", "ticker"])
        .groupBy("month_start", quintile)
        .agg(
            expr("count(*) AS ticker_count"),
            expr("avg(one_quarter_return) AS mean_quarter_return"),
            expr("count(forward_return) AS forward_count"),
            expr("avg(forward_return) AS mean_forward_return"),
        )
    )


def compute_market_beta(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weight market return."""
    non_null_returns = get_non_null_returns(returns)
    market_returns = non_null_returns.groupBy("date").agg(
        expr("avg(daily_return) AS market")
    )
    moments = (
        non_null_returns.join(broadcast(market_returns), "date")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS return_count"),
            expr("avg(daily_return) AS own_mean"),
            expr("avg(market) AS market_mean"),
            expr("var_pop(daily_return) AS own_variance"),
            expr("var_pop(market) AS market_variance"),
            expr("covar_pop(daily_return, market) AS covariance"),
        )
    )
    return moments.filter(f"return_count >= {min_returns}").selectExpr(
        "ticker",
        "return_count",
        "try_divide(covariance, market_variance) AS beta",
        "own_mean - beta * market_mean AS alpha",
        "try_divide(beta * covariance, own_variance) AS r_squared",
    )


def return_quantiles(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build a value-at-risk table of approximate daily return percentiles by sector and month."""
    percentiles = (1, 5, 50, 95, 99)
    quantiles = percentile_approx(
        "daily_return", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    monthly_quantiles = (
        get_non_null_returns(returns)
        .join(sectors(tickers), "ticker", "left")
        .groupBy("sector", trunc("date", "month").alias("month_start"))
        .agg(expr("count(*) AS return_count"), quantiles.alias("quantiles"))
    )
    return monthly_quantiles.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS p{p:02d}" for i, p in enumerate(percentiles)),
    )
