"""Streaming jobs that upsert live quotes, band alerts and indicators.

These jobs accept arbitrarily late data and process each batch idempotently.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from barwright.defaults import TOLERANCE, YEAR_BARS
from barwright.functions.numbers import finite_or_null, relative_change
from barwright.functions.times import utc_date
from barwright.operators.bars import (
    drop_null_keys,
    get_latest_records,
    get_earliest_records,
)
from barwright.operators.indicators import with_indicators
from barwright.operators.intraday import with_prior_day
from barwright.operators.returns import daily_returns
from barwright.operators.skew import MAX_BROADCAST_ROWS
from barwright.operators.windows import (
    expanding_window,
    repartition_by_ticker,
    next_bar_value,
    ticker_window,
)
from barwright.plans.recent import RecentBars
from barwright.schemas import DAILY_KEY
from barwright.sources import catalog
from barwright.sources.scratch import checkpoint, checkpoint_with_count
from barwright.sources.sizing import estimate_row_count, repartition_by_key
from barwright.sources.store import Store
from barwright.streaming.runner import for_each_batch

# Recent indicator inputs. Retain one lookback window plus a month, so that revisions to the last
# few weeks also avoid a history scan.
_RECENT_BARS = RecentBars(
    catalog.LIVE_INDICATORS,
    catalog.LIVE_RECENT_BARS,
    (*DAILY_KEY, "high", "low", "close", "updated"),
    YEAR_BARS + 21,
)


class DailyLookup:
    """As-of joins live rows to the last daily row before their date, without a full scan per batch.

    The daily rows needed from ``recent_from`` onward are checkpointed once. Older rows are read
    only for tickers that have a row before that date in the batch.
    """

    def __init__(self, daily: DataFrame, recent_from: date):
        self._earlier = daily.filter(col("date") < recent_from)
        self._is_old = utc_date("datetime") < recent_from
        is_needed = coalesce(next_bar_value("date") >= recent_from, lit(True))
        self._recent = checkpoint(
            daily.withColumn("_keep", is_needed).filter("_keep").drop("_keep")
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's UTC ``date`` and the columns of the last daily row before that date."""
        daily = _union_ticker_history(
            df.filter(self._is_old), self._recent, self._earlier
        )
        return with_prior_day(df, daily)


def _build_ticker_lookup(tickers: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a per-ticker lookup; return it, hinted to avoid sorting, and its row count."""
    lookup, count = checkpoint_with_count(tickers)
    return (
        lookup.hint("broadcast" if count <= MAX_BROADCAST_ROWS else "shuffle_hash"),
        count,
    )


def _union_ticker_history(
    tickers: DataFrame, recent: DataFrame, history: DataFrame
) -> DataFrame:
    """Union ``recent`` with the ``history`` of ``tickers``, skipping the scan if there are none."""
    lookup, count = _build_ticker_lookup(tickers.select("ticker").distinct())
    return (
        recent.unionByName(history.join(lookup, "ticker", "left_semi"))
        if count
        else recent
    )


def build_previous_close_lookup(bars: DataFrame, recent_from: date) -> DailyLookup:
    """Build the lookup for :func:`stream_live_snapshot` from one bar per ticker and date."""
    closes = bars.filter("close IS NOT NULL").selectExpr(
        *DAILY_KEY, "close AS previous_close"
    )
    return DailyLookup(closes, recent_from)


def build_previous_band_lookup(indicators: DataFrame, recent_from: date) -> DailyLookup:
    """Build the lookup for :func:`stream_band_alerts`."""
    return DailyLookup(
        indicators.select(*DAILY_KEY, "kc_upper", "kc_lower"), recent_from
    )


def _select_priced_rows(feed: DataFrame) -> DataFrame:
    valid_rows = drop_null_keys(feed).filter(finite_or_null("close").isNotNull())
    return valid_rows.select("ticker", "datetime", "row_id", "close")


def stream_live_snapshot(
    store: Store, feed: DataFrame, closes: DailyLookup, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert each ticker's latest quote and its return since the previous daily close."""

    def upsert_quotes(batch: DataFrame) -> None:
        quotes = closes.attach(checkpoint(batch)).select(
            "ticker",
            "datetime",
            "close",
            "previous_close",
            relative_change("close", "previous_close").alias("day_return"),
        )
        store.upsert(catalog.LIVE_QUOTES, quotes)

    latest_quote = expr("max(struct(datetime, row_id, close)) AS quote")
    quotes = (
        _select_priced_rows(feed)
        .groupBy("ticker")
        .agg(latest_quote)
        .select("ticker", "quote.*")
    )
    return [for_each_batch(quotes, store, catalog.LIVE_QUOTES, upsert_quotes, every)]


def stream_band_alerts(
    store: Store, feed: DataFrame, bands: DailyLookup, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert an alert for the earliest channel breach per ticker, UTC day and side.

    Lateness is unbounded, so streaming state would never expire. Batches are deduplicated against
    the alert table instead.
    """
    key = list(catalog.BAND_ALERTS.key)

    def upsert_alerts(batch: DataFrame) -> None:
        classified = bands.attach(batch).selectExpr(
            *DAILY_KEY,
            f"""CASE WHEN close - kc_upper > {TOLERANCE} THEN 'above'
                     WHEN kc_lower - close > {TOLERANCE} THEN 'below' END AS side""",
            "datetime AS first_at",
            "close",
            "if(side = 'above', kc_upper, kc_lower) AS band",
            "row_id",
        )
        sort_key = "struct(first_at, row_id)"
        breaches = checkpoint(
            get_earliest_records(classified.filter("side IS NOT NULL"), key, sort_key)
        )
        days = [day for (day,) in breaches.select("date").distinct().collect()]
        existing = store.read(
            catalog.BAND_ALERTS, partitions=col("bar_date").isin(days)
        )
        existing = existing.selectExpr(*key, f"{sort_key} AS raised")
        updates = breaches.join(existing, key, "left").filter(
            f"raised IS NULL OR {sort_key} < raised"
        )
        store.upsert(catalog.BAND_ALERTS, updates.drop("raised"))

    return [
        for_each_batch(
            _select_priced_rows(feed), store, catalog.BAND_ALERTS, upsert_alerts, every
        )
    ]


def stream_indicators(
    store: Store, prices: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update returns and indicators, including rows affected by late or revised bars.

    The table stores each bar's inputs with its indicators, so one upsert updates both. Only the
    range a batch can affect is recomputed, and only affected rows are written. New bars get their
    lookback from a small table of recent bars, refreshed each time the stream starts. Only
    revisions to older bars require a history scan.
    """

    def upsert_indicators(batch: DataFrame) -> None:
        history = store.read_every_upsert(catalog.LIVE_INDICATORS)
        recent = _RECENT_BARS.read(store)
        batch_stats, _ = _build_ticker_lookup(_summarize_arrivals(batch))
        existing = _union_ticker_history(
            _find_tickers_needing_history(recent, batch_stats),
            recent,
            history[batch.columns],
        )
        bars = _get_bars_with_lookback(existing, batch, batch_stats)
        store.upsert(
            catalog.LIVE_INDICATORS,
            _recompute_affected_rows(bars).select(*history.columns),
        )

    _RECENT_BARS.advance(store)
    inputs = prices.select(*_RECENT_BARS.columns)
    return [
        for_each_batch(inputs, store, catalog.LIVE_INDICATORS, upsert_indicators, every)
    ]


def _summarize_arrivals(batch: DataFrame) -> DataFrame:
    return batch.groupBy("ticker").agg(
        expr("min(date) AS first_new"), expr("count(*) AS arrivals")
    )


def _find_tickers_needing_history(
    recent: DataFrame, batch_stats: DataFrame
) -> DataFrame:
    """Return tickers with an incoming bar whose lookback may start before their recent bars."""
    recent_dates = (
        repartition_by_ticker(recent.join(batch_stats, "ticker"))
        .groupBy("ticker", "first_new")
        .agg(collect_set("date").alias("days"))
    )
    prior_count = "size(filter(days, day -> day < first_new))"
    return recent_dates.filter(
        f"size(days) >= {_RECENT_BARS.count} AND {prior_count} < {YEAR_BARS - 1}"
    )


def _get_bars_with_lookback(
    existing: DataFrame, batch: DataFrame, batch_stats: DataFrame
) -> DataFrame:
    """Return each batch ticker's bars, starting one lookback window before its first incoming bar.

    Incoming bars are flagged ``is_new``. A batch may contain an entire backlog, so the number of
    shuffle partitions scales with its row count.
    """
    count = batch_stats.agg(F.sum("arrivals")).first()[0] or 0
    new_bars = get_latest_records(
        repartition_by_key(batch, DAILY_KEY, count), DAILY_KEY, "updated"
    )
    new_bars = new_bars.selectExpr("*", "true AS is_new")
    bars = new_bars.unionByName(existing.selectExpr("*", "false AS is_new")).join(
        batch_stats, "ticker"
    )
    bars = repartition_by_ticker(bars, count + estimate_row_count(existing))
    # All bars on or after the earliest incoming date share rank 1.
    rank = expr(
        "dense_rank() OVER (PARTITION BY ticker ORDER BY least(date, first_new) DESC)"
    )
    in_range = (
        bars.withColumn("age", rank)
        .filter(f"age <= {YEAR_BARS}")
        .select(*new_bars.columns)
    )
    # Break ties on load time in favor of the existing row, so replaying a batch is a no-op.
    return get_latest_records(
        in_range, DAILY_KEY, "2 * unix_micros(updated) - int(is_new)"
    )


def _recompute_affected_rows(bars: DataFrame) -> DataFrame:
    """Recompute returns and indicators for bars whose lookback contains a new or revised bar."""
    return (
        with_indicators(daily_returns(bars))
        .withColumn("bar", row_number().over(ticker_window()))
        .withColumn(
            "last_new_bar",
            F.max(expr("if(is_new, bar, NULL)")).over(expanding_window()),
        )
        .filter(f"bar - last_new_bar < {YEAR_BARS}")
    )
