"""Predicts a ticker's sector from the similarity of its daily returns to each sector's returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    median,
    when,
)

from barwright.defaults import MIN_RETURNS
from barwright.functions.numbers import clamp
from barwright.models import EvaluationResult
from barwright.operators.companies import sectors
from barwright.operators.returns import get_non_null_returns
from barwright.operators.skew import broadcast_if_small
from barwright.sources.scratch import checkpoint

# Returns are clipped to this multiple of the ticker's median non-zero absolute return.
_MAX_SCALED_RETURN = 4.0

# Scaled returns are stored as fixed-point integers. Integer sums are exact, so subtracting a
# ticker from its sector's total leaves no rounding error that could leak its label.
_FIXED_POINT_SCALE = 1_000


def _scale_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    """Normalize and clip each ticker's returns into a fixed-point ``move`` column."""
    by_ticker = Window.partitionBy("ticker")
    with_stats = get_non_null_returns(returns).withColumns(
        {
            "return_count": count("*").over(by_ticker),
            "typical": median(expr("nullif(abs(daily_return), 0)")).over(by_ticker),
        }
    )
    scaled = clamp(
        expr("coalesce(daily_return / typical, 0)"),
        -_MAX_SCALED_RETURN,
        _MAX_SCALED_RETURN,
    )
    return with_stats.filter(f"return_count >= {min_returns}").select(
        "ticker", "date", (scaled * _FIXED_POINT_SCALE).cast("bigint").alias("move")
    )


def _leave_one_out_mode(labelled: DataFrame) -> Column:
    """Return the most frequent sector, excluding the current row from the counts."""
    counts = labelled.filter("known_sector IS NOT NULL").groupBy("known_sector").count()
    top_two = counts.orderBy(desc("count"), "known_sector").take(2)
    (first, first_count), (second, second_count) = [*top_two, (None, 0), (None, 0)][:2]
    # Check whether the top sector is still the mode with one row held out. Ties break by name.
    mode_is_stable = first_count > 1 and (-(first_count - 1), first) < (
        -second_count,
        second or "",
    )
    first = lit(first).cast("string")
    second = lit(second).cast("string")
    if mode_is_stable:
        return first
    return when(col("known_sector") == first, second).otherwise(first)


def sector_classifier(
    returns: DataFrame, tickers: DataFrame, min_returns: int = MIN_RETURNS
) -> EvaluationResult:
    """Predict each ticker's sector and evaluate accuracy against a majority-class baseline.

    Predictions are leave-one-out: a ticker is compared with every sector's daily total, excluding
    its own returns. A ticker with no dates in common with any other falls back to the baseline.
    """
    labels = sectors(tickers).toDF("ticker", "known_sector")
    moves = checkpoint(
        _scale_returns(returns, min_returns).join(labels, "ticker", "left")
    )
    # Safe to broadcast: one row per calendar day.
    market = broadcast(
        moves.groupBy("date").agg(expr("sum(move) DIV count(*) AS market"))
    )
    moves = moves.join(market, "date").withColumn("move", expr("move - market"))
    sector_totals = (
        moves.filter("known_sector IS NOT NULL")
        .groupBy("date", col("known_sector").alias("sector"))
        .agg(expr("sum(move) AS total"), expr("count(*) AS members"))
    )
    candidates = moves.join(
        broadcast_if_small(sector_totals), "date", "left"
    ).selectExpr(
        "ticker",
        "known_sector",
        "sector",
        "move",
        "int(sector <=> known_sector) AS own",
        "try_divide(total - own * move, sqrt(members - own)) AS sector_move",
    )
    similarity = (
        "try_divide(sum(move * sector_move), sqrt(sum(sector_move * sector_move)))"
    )
    best_matches = checkpoint(
        candidates.groupBy("ticker", "known_sector", "sector")
        .agg(expr(similarity).alias("likeness"))
        .groupBy("ticker", "known_sector")
        .agg(expr("""min_by(sector, struct(-likeness, sector))
                   FILTER (WHERE likeness IS NOT NULL) AS closest"""))
    )
    predictions = best_matches.withColumn(
        "commonest", _leave_one_out_mode(best_matches)
    ).withColumn("predicted_sector", coalesce("closest", "commonest"))
    metrics = predictions.filter("known_sector IS NOT NULL").selectExpr(
        "'accuracy' AS measure",
        "avg(double(predicted_sector <=> known_sector)) AS model",
        "avg(double(commonest <=> known_sector)) AS baseline",
        "count(*) AS row_count",
    )
    return EvaluationResult(
        predictions.select("ticker", "known_sector", "predicted_sector"), metrics
    )
