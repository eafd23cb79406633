"""DuckDB SQL for the market-wide queries with exact, deterministic results."""

from barwright.queries.common_sql import DAILY_CTES, build_cte_query
from barwright.queries.signals_sql import MONTH_END_CTES

_PAIR_CTES = """
industry_returns AS (
    SELECT ticker, date, daily_return, gics_sub_industry FROM known JOIN profiles USING (ticker)),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS common_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM industry_returns a JOIN industry_returns b USING (gics_sub_industry, date)
    WHERE a.ticker != b.ticker GROUP BY 1, 2
    HAVING count(*) >= 61 AND min(a.daily_return) < max(a.daily_return)
       AND min(b.daily_return) < max(b.daily_return))"""

SECTOR_INDEX = build_cte_query(
    DAILY_CTES,
    """SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date)
                     AS index_level
       FROM (SELECT gics_sector AS sector, date, count(*) AS member_count,
                    avg(daily_return) AS mean_return
             FROM known JOIN profiles USING (ticker)
             WHERE gics_sector IS NOT NULL GROUP BY 1, 2)""",
)

INDUSTRY_ROLLUP = build_cte_query(
    DAILY_CTES,
    """SELECT CASE grouping(gics_sector, gics_sub_industry)
                  WHEN 0 THEN 'sub_industry' WHEN 1 THEN 'sector' ELSE 'market' END AS group_level,
              gics_sector AS sector, gics_sub_industry AS sub_industry, count(*) AS ticker_count,
              avg(one_month_return) AS mean_month, median(one_month_return) AS median_month,
              avg(one_year_return) AS mean_year, median(one_year_return) AS median_year
       FROM periods JOIN profiles USING (ticker)
       GROUP BY ROLLUP (gics_sector, gics_sub_industry) HAVING count(*) > 0""",
)

MARKET_BREADTH = build_cte_query(
    DAILY_CTES,
    """SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY date) AS BIGINT)
                     AS advance_decline_line
       FROM (SELECT date, count(*) FILTER (WHERE daily_return > 0) AS advancers,
                    count(*) FILTER (WHERE daily_return < 0) AS decliners,
                    count(*) FILTER (WHERE daily_return = 0) AS unchanged,
                    count(*) FILTER (WHERE close = high_52w AND high_52w > low_52w) AS at_high,
                    count(*) FILTER (WHERE close = low_52w AND high_52w > low_52w) AS at_low
             FROM levels GROUP BY date)""",
)

TOP_MOVERS = build_cte_query(
    DAILY_CTES,
    """SELECT date, if(daily_return > 0, 'gain', 'loss') AS side,
              CAST(row_number() OVER (PARTITION BY date, side
                                      ORDER BY round(abs(daily_return), 9) DESC, ticker)
                   AS INTEGER) AS position,
              ticker, security, close, daily_return
       FROM known LEFT JOIN profiles USING (ticker)
       WHERE daily_return != 0 QUALIFY position <= 10""",
)

MOMENTUM_QUINTILES = build_cte_query(
    DAILY_CTES,
    MONTH_END_CTES,
    """ranked AS (
        SELECT *, 5 * (row_number() OVER (PARTITION BY month_start
                                          ORDER BY round(one_quarter_return, 9), ticker) - 1)
                  // count(*) OVER (PARTITION BY month_start) + 1 AS quintile
        FROM month_ends WHERE one_quarter_return IS NOT NULL AND close > 0)""",
    """SELECT r.month_start, CAST(quintile AS INTEGER) AS quintile, count(*) AS ticker_count,
              avg(r.one_quarter_return) AS mean_quarter_return, count(n.close) AS forward_count,
              avg(n.close / r.close - 1) AS mean_forward_return
       FROM ranked r LEFT JOIN month_ends n
            ON n.ticker = r.ticker AND n.month_start = r.month_start + INTERVAL 1 MONTH
           AND n.close > 0
       GROUP BY 1, 2""",
)

MARKET_BETA = build_cte_query(
    DAILY_CTES,
    """SELECT ticker, count(*) AS return_count,
              if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
              if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
              if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
       FROM (SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x
             FROM known)
       GROUP BY ticker HAVING count(*) >= 61""",
)

CORRELATED_PEERS = build_cte_query(
    DAILY_CTES,
    _PAIR_CTES,
    """SELECT ticker,
              CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)
                   AS INTEGER) AS position,
              peer, common_days, correlation
       FROM pairs QUALIFY position <= 5""",
)

CORRELATION_CLUSTERS = build_cte_query(
    DAILY_CTES,
    _PAIR_CTES,
    "links AS MATERIALIZED (SELECT ticker, peer FROM pairs WHERE round(correlation, 9) >= 0.6)",
    """reach(ticker, other) AS (
        SELECT ticker, ticker FROM prices
        UNION
        SELECT reach.ticker, peer FROM reach JOIN links ON links.ticker = reach.other)""",
    """SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size,
              (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
       FROM reach GROUP BY ticker""",
)
