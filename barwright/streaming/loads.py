"""Append-only incremental loads that run as deliveries arrive.

Spark's watermark is global to the stream, so it would drop a new ticker's history. These jobs use
the target table as their state instead: each batch is filtered against its high-water marks,
which also makes replaying a batch a no-op.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barwright.defaults import INTRADAY_INTERVAL
from barwright.functions.times import parse_duration
from barwright.operators import conform, marks
from barwright.plans.loads import (
    validate_daily_rows,
    validate_responses,
    get_high_water_marks,
)
from barwright.schemas import BAR_VALUES, DAILY_KEY, INTRADAY_KEY
from barwright.sources import catalog
from barwright.sources.store import Store
from barwright.streaming.runner import for_each_batch


def stream_daily_prices(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    as_of: date,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append daily bars for ``tickers`` in delivery order. Backfill is relative to ``as_of``."""

    def load_batch(batch: DataFrame) -> None:
        valid_rows = conform.get_valid_rows(validate_daily_rows(store, batch))
        bars = marks.resolve_delivery_appends(
            valid_rows, "date", delivery="received_at", version="row_id"
        )
        plan = marks.build_fetch_plan(
            tickers, get_high_water_marks(store, catalog.PRICES), as_of
        )
        new_bars = marks.filter_by_fetch_plan(bars, plan)
        store.append(
            catalog.PRICES,
            new_bars.selectExpr(*DAILY_KEY, *BAR_VALUES, "received_at AS updated"),
        )

    return [for_each_batch(feed, store, catalog.PRICES, load_batch, every)]


def stream_intraday_prices(
    store: Store,
    responses: DataFrame,
    tickers: DataFrame,
    interval: str = INTRADAY_INTERVAL,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append intraday bars for ``tickers`` in response order.

    A bar that was incomplete at fetch time is skipped, to be loaded from a later response.
    """

    def load_batch(batch: DataFrame) -> None:
        valid_rows = validate_responses(store, batch)
        complete_bars = valid_rows.filter(
            col("datetime") + parse_duration(interval) <= col("fetched_at")
        )
        response_order = "struct(fetched_at, response_id)"
        bars = marks.resolve_delivery_appends(
            complete_bars, "datetime", response_order, "position"
        )
        new_bars = marks.filter_new_intraday_bars(
            bars, tickers, get_high_water_marks(store, catalog.INTRADAY)
        )
        store.append(
            catalog.INTRADAY,
            new_bars.selectExpr(*INTRADAY_KEY, *BAR_VALUES, "fetched_at AS updated"),
        )

    return [for_each_batch(responses, store, catalog.INTRADAY, load_batch, every)]
