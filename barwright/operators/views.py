"""Queries for the screener, stock chart and sector chart views."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
)

from barwright.defaults import CHART_MONTHS, HORIZONS
from barwright.functions.numbers import to_percent, round_half_away
from barwright.functions.prices import (
    bar_direction,
    range_gauge,
    range_position,
    return_direction,
)
from barwright.functions.times import subtract_months
from barwright.operators.companies import sectors, with_company_attributes
from barwright.operators.ranking import with_position
from barwright.schemas import BAR_VALUES
from barwright.sources.scratch import checkpoint

ALL_SECTORS = "All"
PERIOD_COLUMNS = tuple(f"{name}_pct" for name in HORIZONS)
SORT_COLUMNS = (*PERIOD_COLUMNS, "price", "atr")

_POSITION_EXPR = (
    "bigint(row_number() OVER (PARTITION BY ticker ORDER BY date)) AS position"
)


def _select_rounded_metrics(metrics: DataFrame, *label_cols: str) -> DataFrame:
    return metrics.select(
        "ticker",
        *label_cols,
        round_half_away("close", 2).alias("price"),
        to_percent("daily_return").alias("day_return_pct"),
        *(to_percent(f"{name}_return").alias(f"{name}_pct") for name in HORIZONS),
        round_half_away("atr", 2).alias("atr"),
        round_half_away(range_position(), 1).alias("position_52w_pct"),
    )


def build_screener(snapshot: DataFrame, period_returns: DataFrame) -> DataFrame:
    """Build the screener from the snapshot and period returns, keeping tickers without returns."""
    metrics = snapshot.join(period_returns.drop("security"), "ticker", "left")
    return _select_rounded_metrics(metrics, "security", "gics_sector")


def build_screener_from_metrics(metrics: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build the screener from :func:`~barwright.operators.snapshots.compute_latest_metrics`."""
    label_cols = ("security", "gics_sector")
    return _select_rounded_metrics(
        with_company_attributes(metrics, tickers, *label_cols), *label_cols
    )


def filter_sector(screener: DataFrame, sector: str = ALL_SECTORS) -> DataFrame:
    """Filter to one sector. ``"All"`` keeps every ticker, including those without a sector."""
    if sector == ALL_SECTORS:
        return screener
    return screener.filter(col("gics_sector") == sector)


def sort_screener(screener: DataFrame, by: str = "one_month_pct") -> DataFrame:
    """Sort by one column in descending order with nulls last, breaking ties by ticker."""
    if by not in SORT_COLUMNS:
        raise ValueError(
            f"cannot sort the screener by {by!r}; choose one of {SORT_COLUMNS}"
        )
    return screener.orderBy(desc_nulls_last(by), "ticker")


def build_screener_rankings(screener: DataFrame) -> DataFrame:
    """Rank tickers for every combination of sector filter and sort column."""
    sector_filters = array_distinct(
        array_compact(array(lit(ALL_SECTORS), "gics_sector"))
    )
    unpivoted = (
        checkpoint(screener.select("ticker", "gics_sector", *SORT_COLUMNS))
        .withColumn("sector_filter", explode(sector_filters))
        .unpivot(
            ["sector_filter", "ticker"], list(SORT_COLUMNS), "sort_by", "sort_value"
        )
    )
    ranked = with_position(
        unpivoted,
        ["sector_filter", "sort_by"],
        [desc_nulls_last("sort_value"), "ticker"],
    )
    return ranked.select("sector_filter", "sort_by", "ticker", "sort_value", "position")


def build_ticker_metrics(metrics: DataFrame) -> DataFrame:
    """Build summary metrics with a direction label per rounded return and the 52-week gauge."""
    return_cols = {"day": "day_return_pct"} | {
        name.removeprefix("one_"): f"{name}_pct" for name in HORIZONS
    }
    return _select_rounded_metrics(metrics).select(
        "ticker",
        "price",
        "day_return_pct",
        "position_52w_pct",
        *(
            return_direction(column).alias(f"{name}_label")
            for name, column in return_cols.items()
        ),
        range_gauge("position_52w_pct").alias("gauge"),
    )


def get_filter_options(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the tickers that have bars and their sectors, each numbered in sort order."""
    ticker_sectors = (
        prices.select("ticker").distinct().join(sectors(tickers), "ticker", "left")
    )
    return enumerate_filter_options(ticker_sectors)


def enumerate_filter_options(ticker_sectors: DataFrame) -> DataFrame:
    """Number the distinct ``ticker`` and ``sector`` values in sort order within each ``kind``."""
    options = (
        ticker_sectors.unpivot([], ["ticker", "sector"], "kind", "choice")
        .dropna()
        .distinct()
    )
    return with_position(options, ["kind"], ["choice"]).drop("group_size")


def compute_sector_returns(period_returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute equal-weighted sector returns in percent, ranked by the rounded one-month return.

    There is only one row per sector to rank, so an unpartitioned window is safe.
    """
    mean_returns = [
        to_percent(avg(f"{name}_return")).alias(f"{name}_pct") for name in HORIZONS
    ]
    rank_expr = (
        "bigint(row_number() OVER (ORDER BY one_month_pct DESC NULLS LAST, sector))"
    )
    sector_returns = (
        period_returns.join(sectors(tickers), "ticker")
        .groupBy("sector")
        .agg(*mean_returns)
    )
    return sector_returns.withColumn("position", expr(rank_expr))


def rank_sectors_by_period(sector_returns: DataFrame) -> DataFrame:
    """Rank sectors by ascending return within each period. A zero return is labeled a gain."""
    rank_expr = (
        "row_number() OVER (PARTITION BY period ORDER BY return_pct NULLS LAST, sector)"
    )
    return sector_returns.unpivot(
        "sector", list(PERIOD_COLUMNS), "period", "return_pct"
    ).select(
        "period",
        "sector",
        "return_pct",
        expr(f"bigint({rank_expr}) AS position"),
        return_direction("return_pct", zero_is_gain=True).alias("direction"),
    )


def filter_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Filter to one ticker. The value is compared as a literal, so quotes need no escaping."""
    return df.filter(col("ticker") == lit(ticker))


def filter_chart_range(
    df: DataFrame, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Filter to the chart's date range. Apply after window functions, which need earlier bars."""
    return df.filter(col("date") >= subtract_months(as_of, months))


def get_price_history(
    bars: DataFrame, ticker: str, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Return one ticker's recent bars, numbered oldest first."""
    recent = filter_chart_range(filter_ticker(bars, ticker), as_of, months)
    return recent.selectExpr("date", *BAR_VALUES, _POSITION_EXPR)


def get_indicator_history(
    indicators: DataFrame, ticker: str, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Return one ticker's recent indicators, numbered oldest first."""
    recent = filter_chart_range(filter_ticker(indicators, ticker), as_of, months)
    return recent.selectExpr(
        "date",
        "close",
        "kc_upper",
        "kc_lower",
        "atr",
        "high_52w",
        "low_52w",
        _POSITION_EXPR,
    )


def with_stored_bands(bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add the Keltner bands from a stored indicator table, keeping unmatched bars."""
    bands = indicators.select("ticker", "date", "kc_upper", "kc_lower")
    return bars.join(bands, ["ticker", "date"], "left")


def build_stock_detail(
    bars_with_bands: DataFrame, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Return the bars in the chart's date range with their bands and direction."""
    return filter_chart_range(bars_with_bands, as_of, months).select(
        "ticker",
        "date",
        *BAR_VALUES,
        "kc_upper",
        "kc_lower",
        bar_direction().alias("direction"),
    )


def compute_history_coverage(
    bars_with_bands: DataFrame, as_of: date, months: int = CHART_MONTHS
) -> DataFrame:
    """Report whether each ticker has any bars and any bands in the chart's date range."""
    in_range = col("date") >= subtract_months(as_of, months)
    counts = bars_with_bands.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        count_if(in_range).alias("bar_count"),
        count_if(in_range & col("kc_upper").isNotNull()).alias("band_count"),
    )
    return counts.selectExpr(
        "*", "bar_count > 0 AS has_bars", "band_count > 0 AS has_bands"
    )
