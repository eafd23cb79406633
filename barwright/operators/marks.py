"""Per-ticker high-water marks and the filters that select new bars for incremental loads.

Loads only append past the high-water mark. Incoming rows are deduplicated to one per bar before
they are joined to the marks, so a ticker contributes at most one row per day or bucket. Where bars
can have arbitrary timestamps, each ticker is also distributed across tasks to limit skew.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, isnull, lit

from barwright.defaults import BACKFILL_YEARS
from barwright.functions.times import timestamp_literal, subtract_months, period_start
from barwright.operators.bars import get_earliest_records
from barwright.operators.companies import get_ticker_universe
from barwright.operators.skew import (
    RunningAggregate,
    join_lookup,
    with_group_aggregate,
    with_running_aggregates,
)
from barwright.schemas import DAILY_KEY
from barwright.sources.scratch import checkpoint


def compute_high_water_marks(stored: DataFrame, time_col: str) -> DataFrame:
    """Return each ticker's maximum stored ``time_col`` as ``max_date`` or ``max_datetime``."""
    return stored.groupBy("ticker").agg(F.max(time_col).alias(f"max_{time_col}"))


def build_fetch_plan(
    tickers: DataFrame,
    high_water_marks: DataFrame,
    as_of: date,
    backfill_years: int = BACKFILL_YEARS,
) -> DataFrame:
    """Start each listed ticker after its last stored date, or ``backfill_years`` ago if new."""
    backfill_start = lit(subtract_months(as_of, 12 * backfill_years))
    listed_tickers = get_ticker_universe(tickers).join(
        high_water_marks, "ticker", "left"
    )
    return listed_tickers.withColumns(
        {
            "start_date": coalesce(date_add("max_date", 1), backfill_start),
            "is_backfill": isnull("max_date"),
        }
    )


def filter_by_fetch_plan(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the bars on or after their ticker's start date in the fetch plan."""
    start_dates = plan.select("ticker", "start_date")
    return (
        bars.join(start_dates, "ticker").filter("date >= start_date").drop("start_date")
    )


def build_delivery_report(conformed: DataFrame, plan: DataFrame) -> DataFrame:
    """Count all landed daily rows by delivery and expected load outcome.

    The ``outcome`` is ``loaded`` or the first applicable skip reason: ``bad_<column>`` if parsing
    failed, ``unlisted``, ``too_old`` to backfill, ``not_new``, or ``superseded`` by a later row.
    """
    key_counts = checkpoint(
        conformed.groupBy("received_at", "reject_reason", *DAILY_KEY).agg(
            expr("count(*) AS row_count"), expr("max(row_id) AS row_id")
        )
    )
    accepted = with_group_aggregate(
        key_counts.filter("reject_reason IS NULL"),
        DAILY_KEY,
        "winner",
        F.max,
        "row_id",
        "row_id",
    )
    with_plan = join_lookup(accepted, plan, ["ticker"], "left", spread_by="row_id")
    classified = with_plan.selectExpr(
        "received_at",
        "row_count",
        "if(date >= start_date AND row_id = winner, 1L, 0L) AS loaded",
        """CASE WHEN start_date IS NULL THEN 'unlisted'
                WHEN date >= start_date THEN 'superseded'
                WHEN is_backfill THEN 'too_old' ELSE 'not_new' END AS reason""",
    )
    rejected = key_counts.filter("reject_reason IS NOT NULL")
    outcomes = classified.selectExpr(
        "received_at",
        "stack(2, 'loaded', loaded, reason, row_count - loaded) AS (outcome, rows)",
    ).union(rejected.selectExpr("received_at", "'bad_' || reject_reason", "row_count"))
    totals = outcomes.groupBy("received_at", "outcome").agg(
        expr("sum(rows) AS row_count")
    )
    return totals.filter("row_count > 0")


def filter_new_intraday_bars(
    bars: DataFrame, tickers: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Return each listed ticker's bars after its high-water mark, or all bars for a new ticker."""
    listed_tickers = get_ticker_universe(tickers).join(
        high_water_marks, "ticker", "left"
    )
    joined = join_lookup(
        bars, listed_tickers, ["ticker"], "inner", spread_by="datetime"
    )
    return joined.filter("max_datetime IS NULL OR datetime > max_datetime").drop(
        "max_datetime"
    )


def filter_trailing_period(df: DataFrame, run_time: datetime, period: str) -> DataFrame:
    """Return the rows in the trailing period ending at ``run_time`` (exclusive)."""
    timestamp = col("datetime")
    start = period_start(run_time, period)
    return df.filter(
        (timestamp >= timestamp_literal(start))
        & (timestamp < timestamp_literal(run_time))
    )


def resolve_delivery_appends(
    df: DataFrame, time_col: str, delivery: str, version: str
) -> DataFrame:
    """Compute in one batch the rows that loading several deliveries sequentially would append.

    Each bar is taken from the first delivery that contains it, using its highest ``version``
    there, and is skipped if an earlier delivery already contained a later bar for the ticker.
    ``delivery`` is a SQL expression that orders the deliveries.
    """
    earliest_records = get_earliest_records(
        df, ["ticker", time_col], f"struct({delivery}, ~{version})"
    )
    running_aggregates = {"earliest": RunningAggregate("min", delivery)}
    with_min_delivery = with_running_aggregates(
        earliest_records, ["ticker"], time_col, running_aggregates, backwards=True
    )
    return with_min_delivery.filter(f"{delivery} = earliest").drop("earliest")
