"""Corrections that append-only loads never apply: upserts, deduplication and split adjustments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, product, struct, trim

from barwright.functions.parsing import parse_number
from barwright.operators.bars import get_latest_records
from barwright.schemas import BAR_VALUES, DAILY_KEY, PRICE_COLUMNS


def classify_upsert_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming bar as ``inserted``, ``revised`` or ``kept`` (unchanged).

    Both inputs must have one row per ticker and date. The comparison is null-safe.
    """
    stored_values = stored.select(*DAILY_KEY, struct(*BAR_VALUES).alias("old"))
    action_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN struct({", ".join(BAR_VALUES)}) != old THEN 'revised' ELSE 'kept' END"""
    joined = incoming.join(stored_values, list(DAILY_KEY), "left")
    return joined.withColumn("merge_action", expr(action_expr)).drop("old")


def deduplicate_with_counts(prices: DataFrame) -> DataFrame:
    """Return the latest row per key, with the key's row count and a flag for conflicting values."""
    values_struct = f"struct({', '.join(BAR_VALUES)})"
    deduplicated = prices.groupBy(*DAILY_KEY).agg(
        expr(f"max_by({values_struct}, updated) AS bar"),
        expr("max(updated) AS updated"),
        expr("count(*) AS row_count"),
        expr(f"min({values_struct}) != max({values_struct}) AS conflicting"),
    )
    return deduplicated.select(
        *DAILY_KEY, "bar.*", "updated", "row_count", "conflicting"
    )


def build_compaction_report(deduplicated: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the counts from :func:`deduplicate_with_counts` with the ``stored`` bars by year."""
    year = F.year("date").alias("bar_year")
    before = deduplicated.groupBy(year).agg(
        expr("sum(row_count) AS rows_before"),
        expr("count_if(conflicting) AS conflicting_keys"),
    )
    after = stored.groupBy(year).agg(
        expr("count(*) AS rows_after"),
        expr("count(DISTINCT ticker) AS ticker_count"),
        expr("sum(close) AS close_total"),
    )
    return before.join(after, "bar_year").select(
        "bar_year",
        "rows_before",
        "rows_after",
        "ticker_count",
        "conflicting_keys",
        "close_total",
    )


def stock_splits(accepted_rows: DataFrame) -> DataFrame:
    """Return the latest reported split ``ratio`` (new shares to old) for each ticker and date."""
    ratio = parse_number(trim("stock_splits")).alias("ratio")
    reported_splits = accepted_rows.select(*DAILY_KEY, ratio, "row_id").filter(
        "ratio > 0"
    )
    return get_latest_records(reported_splits, DAILY_KEY, "row_id").drop("row_id")


def adjust_prices_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust prices and volume for splits. Traded value (close times volume) is unchanged."""
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    split_intervals = splits.select(
        col("ticker").alias("split_ticker"),
        lead("date").over(date_desc_window).alias("era_start"),
        col("date").alias("era_end"),
        product("ratio").over(date_desc_window).alias("factor"),
    )
    join_condition = "ticker = split_ticker AND date < era_end AND (era_start IS NULL OR date >= era_start)"
    with_split_factor = bars.join(
        split_intervals, expr(join_condition), "left"
    ).withColumn("split_factor", expr("coalesce(factor, 1)"))
    return with_split_factor.selectExpr(
        *DAILY_KEY,
        *(f"try_divide({name}, split_factor) AS {name}" for name in PRICE_COLUMNS),
        "volume * split_factor AS volume",
        "split_factor",
    )
