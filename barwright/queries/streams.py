"""Queries that run the streaming jobs by replaying a recorded input table.

Each query writes the input to a landing directory in arrival order, stops and restarts the job
during the replay, and returns the job's final stored output.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.times import subtract_months
from barwright.operators.indicators import with_bands
from barwright.queries.common import AS_OF, create_store, read_bars
from barwright.sources import catalog
from barwright.sources.inputs import read_input
from barwright.sources.store import Store
from barwright.streaming import live, loads, windows
from barwright.streaming.runner import replay

NUM_REPLAY_RUNS = 2

# Arrival timestamp column for each input table.
_ARRIVAL_TIME_COLUMNS = {
    "daily_feed": "received_at",
    "intraday_feed": "received_at",
    "intraday_responses": "fetched_at",
    "prices": "updated",
}

_WINDOWED_JOBS = (
    windows.stream_interval_bars,
    windows.stream_sector_turnover,
    windows.stream_feed_sessions,
)


def _replay(
    store: Store,
    data_dir: str,
    input_name: str,
    job: Callable[..., Sequence[StreamingQuery]],
    *job_args: object,
    legs: int,
) -> None:
    replay(
        read_input(store.spark, data_dir, input_name),
        _ARRIVAL_TIME_COLUMNS[input_name],
        f"{store.root}/landing/{input_name}",
        lambda stream_df: job(store, stream_df, *job_args),
        legs,
        windowed=job in _WINDOWED_JOBS,
    )


def stream_daily_prices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Append each delivery's daily bars past the ticker's high-water mark and return them."""
    store = create_store(spark, data_dir, catalog.PRICES)
    start_version = store.version(catalog.PRICES).number
    tickers_df = read_input(spark, data_dir, "tickers")
    _replay(
        store,
        data_dir,
        "daily_feed",
        loads.stream_daily_prices,
        tickers_df,
        as_of,
        legs=legs,
    )
    return store.read(catalog.PRICES, after=start_version)


def stream_intraday_prices(
    spark: SparkSession, data_dir: str, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Append completed five-minute bars as feed responses arrive and return the new rows."""
    store = create_store(spark, data_dir, catalog.INTRADAY)
    start_version = store.version(catalog.INTRADAY).number
    tickers_df = read_input(spark, data_dir, "tickers")
    _replay(
        store,
        data_dir,
        "intraday_responses",
        loads.stream_intraday_prices,
        tickers_df,
        legs=legs,
    )
    return store.read(catalog.INTRADAY, after=start_version)


def stream_interval_bars(
    spark: SparkSession, data_dir: str, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Return finalized five-minute bars, accepting feed rows and corrections up to an hour late."""
    store = create_store(spark, data_dir)
    _replay(store, data_dir, "intraday_feed", windows.stream_interval_bars, legs=legs)
    return store.read(catalog.LIVE_BARS)


def stream_sector_turnover(
    spark: SparkSession, data_dir: str, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Return traded value per sector over a one-hour window that slides every 15 minutes."""
    store = create_store(spark, data_dir)
    job = windows.stream_sector_turnover
    tickers_df = read_input(spark, data_dir, "tickers")
    _replay(store, data_dir, "intraday_feed", job, tickers_df, legs=legs)
    return store.read(catalog.SECTOR_TURNOVER)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Sessionize feed activity per ticker. Halts and outages appear as gaps between sessions."""
    store = create_store(spark, data_dir)
    _replay(store, data_dir, "intraday_feed", windows.stream_feed_sessions, legs=legs)
    return store.read(catalog.FEED_SESSIONS)


def stream_live_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Return the latest quote per ticker, with its change from the previous daily close."""
    store = create_store(spark, data_dir)
    close_lookup = live.build_previous_close_lookup(
        read_bars(spark, data_dir), subtract_months(as_of, 1)
    )
    _replay(
        store,
        data_dir,
        "intraday_feed",
        live.stream_live_snapshot,
        close_lookup,
        legs=legs,
    )
    return store.read(catalog.LIVE_QUOTES)


def stream_band_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Return one alert per ticker, day and side where a live price breached the daily bands."""
    store = create_store(spark, data_dir)
    band_lookup = live.build_previous_band_lookup(
        with_bands(read_bars(spark, data_dir)), subtract_months(as_of, 1)
    )
    _replay(
        store,
        data_dir,
        "intraday_feed",
        live.stream_band_alerts,
        band_lookup,
        legs=legs,
    )
    return store.read(catalog.BAND_ALERTS).drop("row_id")


def stream_indicators(
    spark: SparkSession, data_dir: str, legs: int = NUM_REPLAY_RUNS
) -> DataFrame:
    """Update returns and indicators incrementally, recomputing them after late-arriving bars."""
    store = create_store(spark, data_dir)
    _replay(store, data_dir, "prices", live.stream_indicators, legs=legs)
    return store.read(catalog.LIVE_INDICATORS).drop("high", "low", "updated")
