"""Score stored bars to distinguish likely feed errors and unadjusted splits from real moves.

Baselines are estimated from the bars at three levels, using quantiles that are robust to the bad
bars themselves: each sector's daily return, each ticker's typical return and range, and the
market-wide tails of returns and ranges after scaling by ticker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    greatest,
    lit,
    median,
    percentile_approx,
    size,
)

from barwright.defaults import QUANTILE_ACCURACY
from barwright.operators.companies import sectors
from barwright.operators.quality import RULES
from barwright.operators.skew import broadcast_if_small
from barwright.sources.scratch import checkpoint

# Split ratios are integers or one of these values; reverse splits use the reciprocals.
FRACTIONAL_SPLITS = (1.5, 2.5)

# Maximum difference between the opening gap and a split ratio, in log space.
_SPLIT_TOLERANCE = 0.04

# Anomaly threshold as a multiple of the market's 99th percentile. A bar at this value scores 0.5.
_SUSPECT_THRESHOLD = 3

# Cap on the 99th percentile, in typical moves. A higher value means over 1% of the bars are bad.
_MAX_TAIL_FACTOR = 10

# A daily price change beyond this factor is more likely a data error than a real move.
_MAX_PLAUSIBLE_FACTOR = 1.8

# Rolling median window on each side of a bar. It is robust to up to three consecutive bad bars.
_NEIGHBOUR_BARS = 7

# Minimum number of tickers for a sector median, and the floor on a ticker's typical move and range.
_MIN_SECTOR_SIZE = 5
_MIN_SCALE = 0.002

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
_IGNORE_NULLS_WINDOW = f"IGNORE NULLS OVER ({_TICKER_WINDOW})"


def _compute_sector_adjusted_levels(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute each valid bar's sector-adjusted log price (``level``) and its ticker's scales."""
    invalid_sql = " OR ".join(
        RULES[name] for name in ("non_positive", "inverted", "outside")
    )
    log_bars = bars.selectExpr(
        "ticker",
        "date",
        "close",
        f"coalesce({invalid_sql}, false) AS impossible",
        "if(impossible, NULL, ln(close)) AS level",
        "coalesce(ln(close) - ln(open), 0) AS since_open",
        "ln(greatest(open, high, low, close)) - ln(least(open, high, low, close)) AS span",
    ).selectExpr("*", f"level - lag(level) {_IGNORE_NULLS_WINDOW} AS move")
    ticker_window = Window.partitionBy("ticker")
    scale_columns = {
        f"usual_{name}": greatest(
            median(F.abs(name)).over(ticker_window), lit(_MIN_SCALE)
        )
        for name in ("move", "span")
    }
    scaled = checkpoint(
        log_bars.withColumns(scale_columns).join(sectors(tickers), "ticker", "left")
    )
    sector_returns = (
        scaled.filter("sector IS NOT NULL AND move IS NOT NULL")
        .groupBy("sector", "date")
        .agg(
            expr("percentile_approx(move, 0.5, 1000) AS drift"),
            expr("count(*) AS members"),
        )
        .filter(f"members >= {_MIN_SECTOR_SIZE}")
    )
    return (
        scaled.join(broadcast_if_small(sector_returns), ["sector", "date"], "left")
        .fillna({"drift": 0.0})
        .withColumn("level", expr(f"level - sum(drift) OVER ({_TICKER_WINDOW})"))
    )


def _median_level(frame: str) -> Column:
    levels = expr(
        f"sort_array(collect_list(level) OVER ({_TICKER_WINDOW} ROWS BETWEEN {frame}))"
    )
    return get(levels, (size(levels) / 2).cast("int"))


def _with_spikes(levels: DataFrame) -> DataFrame:
    """Add ``spike``: the smaller of a bar's deviations from the preceding and following medians.

    It is 0 unless both deviations have the same sign. At either end of the history, the nearest
    bar replaces the missing median.
    """
    with_neighbours = levels.withColumns(
        {
            "before": _median_level(f"{_NEIGHBOUR_BARS} PRECEDING AND 1 PRECEDING"),
            "after": _median_level(f"1 FOLLOWING AND {_NEIGHBOUR_BARS} FOLLOWING"),
            "previous": expr(f"lag(level) {_IGNORE_NULLS_WINDOW}"),
            "next": expr(f"lead(level) {_IGNORE_NULLS_WINDOW}"),
        }
    )
    return with_neighbours.selectExpr(
        *levels.columns,
        "previous IS NULL OR next IS NULL AS at_end",
        "level - previous AS step",
        "level - coalesce(before, previous, next) AS rise",
        "level - coalesce(after, next, previous) AS fall",
        "if(rise * fall > 0, least(abs(rise), abs(fall)), 0) AS spike",
    )


def _soft_threshold_sql(value: str, threshold: str | float) -> str:
    """Build SQL for a score that rises from 0 to 1 with ``value`` and is 0.5 at ``threshold``."""
    return f"(1 - 1 / (1 + pow(coalesce({value}, 0) / ({threshold}), 4)))"


def score_bad_bars(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Assign each bar an anomaly ``score`` from 0 to 1 (0.5 or more is bad) and a ``verdict``.

    ``missing_close`` and invalid bars score 1. A ``feed_error`` has invalid prices, an extreme
    range, or a spike relative to the bars on both sides. Persistent jumps are measured with those
    bars excluded. An opening gap that matches a common ``split_ratio`` is an ``unadjusted_split``;
    any other jump is a ``real_move`` or, if implausibly large, an ``unexplained_jump``. All other
    bars are ``normal``.
    """
    features = checkpoint(
        _with_spikes(_compute_sector_adjusted_levels(bars, tickers)).withColumn(
            "width", expr("greatest(span - abs(drift), 0) / usual_span")
        )
    )
    metrics = ("abs(step) / usual_move", "width")
    p99_exprs = (
        percentile_approx(expr(metric), 0.99, QUANTILE_ACCURACY) for metric in metrics
    )
    p99_row = features.filter("NOT impossible").select(*p99_exprs).first()
    move_factor, width_limit = (
        _SUSPECT_THRESHOLD * min(max(p99 or 0, 1), _MAX_TAIL_FACTOR) for p99 in p99_row
    )
    move_limit = f"{move_factor}D * usual_move"
    max_log_move = f"ln({_MAX_PLAUSIBLE_FACTOR})"

    # At either end of the history, only an extreme spike is distinguishable from a real move.
    spike_limit = f"greatest({move_limit}, if(at_end, {max_log_move}, 0))"
    error_scores = features.selectExpr(
        "*",
        f"""if(impossible OR close IS NULL, 1,
               greatest({_soft_threshold_sql("spike", spike_limit)}, {_soft_threshold_sql("width", width_limit)})) AS fault""",
    )
    valid_level = f"if({_soft_threshold_sql('spike', spike_limit)} < 0.5, level, NULL)"
    split_cases = " ".join(
        f"WHEN abs(abs(gap) - ln({ratio})) < {_SPLIT_TOLERANCE} THEN pow({ratio}, -sign(gap))"
        for ratio in ("greatest(rint(exp(abs(gap))), 2)", *FRACTIONAL_SPLITS)
    )
    jumps = error_scores.selectExpr(
        "*", f"level - lag({valid_level}) {_IGNORE_NULLS_WINDOW} AS jump"
    ).selectExpr(
        "*",
        "jump - since_open AS gap",
        f"{_soft_threshold_sql('abs(jump)', move_limit)} AS oddness",
        f"CASE {split_cases} END AS ratio",
        f"if(ratio IS NULL, least(oddness, {_soft_threshold_sql('abs(jump)', max_log_move)}), oddness) AS break",
    )
    return jumps.selectExpr(
        "ticker",
        "date",
        "close",
        "greatest(fault, break) AS score",
        """CASE WHEN close IS NULL THEN 'missing_close'
                WHEN fault >= 0.5 THEN 'feed_error'
                WHEN oddness < 0.5 THEN 'normal'
                WHEN ratio IS NOT NULL THEN 'unadjusted_split'
                WHEN break >= 0.5 THEN 'unexplained_jump' ELSE 'real_move' END AS verdict""",
        "if(verdict = 'unadjusted_split', ratio, NULL) AS split_ratio",
    )
