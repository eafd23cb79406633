"""Window functions over each ticker's daily history.

After deduplication a ticker has at most one bar per day, so each window partition is bounded by
the number of days regardless of table size. All these windows share one shuffle and one sort.
"""

import math
from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lit

from barwright.sources.sizing import repartition_by_key

_TICKER_WINDOW_SQL = "PARTITION BY ticker ORDER BY date"


def repartition_by_ticker(bars: DataFrame, count: int | None = None) -> DataFrame:
    """Repartition once for all ticker windows, so more data adds tasks instead of larger ones."""
    return repartition_by_key(bars, ["ticker"], count)


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def last_bars(num_bars: int) -> WindowSpec:
    """Return a window over the current bar and the preceding ``num_bars - 1`` bars."""
    return ticker_window().rowsBetween(1 - num_bars, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over the ticker's full history."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous(column: str) -> Column:
    """Return the column's value on the ticker's previous bar, regardless of date gaps."""
    return expr(f"lag({column}) OVER ({_TICKER_WINDOW_SQL})")


def next_bar_value(column: str) -> Column:
    """Return the column's value on the ticker's next bar."""
    return expr(f"lead({column}) OVER ({_TICKER_WINDOW_SQL})")


def recency(column: str) -> Column:
    """Rank a ticker's non-null values by recency (1 is the latest) without a descending sort."""
    count_template = f"count({column}) OVER ({_TICKER_WINDOW_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}})"
    return expr(
        f"{count_template.format('UNBOUNDED FOLLOWING')} - {count_template.format('1 PRECEDING')}"
    )


def get_last_n_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return each ticker's latest ``num_bars`` bars. Spark pushes the limit below the shuffle."""
    row_number = expr("row_number() OVER (PARTITION BY ticker ORDER BY date DESC)")
    return (
        bars.withColumn("_age", row_number).filter(f"_age <= {num_bars}").drop("_age")
    )


def with_lookback(
    new_bars: DataFrame, stored_bars: DataFrame, num_bars: int
) -> DataFrame:
    """Union new bars, flagged ``is_new``, with each ticker's preceding ``num_bars`` stored bars."""
    first_new_dates = new_bars.groupBy("ticker").agg(expr("min(date) AS first_new"))
    history = (
        repartition_by_ticker(stored_bars)
        .join(first_new_dates, "ticker")
        .filter("date < first_new")
    )
    lookback_bars = get_last_n_bars(history[new_bars.columns], num_bars).withColumn(
        "is_new", lit(False)
    )
    return repartition_by_ticker(
        lookback_bars.union(new_bars.withColumn("is_new", lit(True)))
    )


class RollingAggregate(NamedTuple):
    """An aggregate of a column over the current bar and the preceding ``bars - 1`` bars."""

    function: Literal["max", "min", "sum"]
    column: str
    bars: int


def with_rolling_aggregates(
    bars: DataFrame, aggregates: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Add rolling aggregates over long windows. Nulls are ignored, and an all-null sum is 0.

    Spark rescans a sliding frame for every row, so a 251-bar frame costs 251 steps per row. This
    aggregates short blocks first and merges their lagged values to cover the window. That takes
    about a sixth of the steps and avoids the precision loss of subtracting running sums.
    """
    block_size = math.ceil(
        2 * math.sqrt(max(aggregate.bars for aggregate in aggregates.values()))
    )
    block_exprs, result_exprs = {}, {}
    for name, (function, column, length) in aggregates.items():
        partials = []
        for offset in range(0, length, block_size):
            size = min(block_size, length - offset)
            if function != "sum" and offset:
                # Overlap is safe for min and max, so shift the last block instead of shrinking it.
                size = block_size
                offset = min(offset, length - block_size)
            block_col = f"_{function}_{column}_{size}"
            block_exprs[block_col] = (
                f"{function}({column}) OVER ({_TICKER_WINDOW_SQL} ROWS {size - 1} PRECEDING)"
            )
            partials.append(
                f"lag({block_col}, {offset}) OVER ({_TICKER_WINDOW_SQL})"
                if offset
                else block_col
            )
        result_exprs[name] = _merge_partial_aggregates(function, partials)
    return (
        bars.withColumns({name: expr(sql) for name, sql in block_exprs.items()})
        .withColumns({name: expr(sql) for name, sql in result_exprs.items()})
        .drop(*block_exprs)
    )


def _merge_partial_aggregates(function: str, partials: list[str]) -> str:
    if function == "sum":
        return " + ".join(f"coalesce({partial}, 0)" for partial in partials)
    merge_function = {"max": "greatest", "min": "least"}[function]
    return (
        f"{merge_function}({', '.join(partials)})" if len(partials) > 1 else partials[0]
    )
