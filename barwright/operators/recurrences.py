"""Recursive indicators, which depend on their own previous value and cannot use window functions.

Spark partitions by ticker and sorts by date. Each task then vectorizes across thousands of
tickers: one NumPy step processes every ticker's first bar, the next their second bars, and so on.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barwright.defaults import ATR_BARS, TOLERANCE
from barwright.functions.prices import keltner_bands
from barwright.operators.indicators import with_bands, with_true_range

# Approximate number of bars a task buffers. A ticker's history may run past this limit, but its
# length is bounded by the calendar.
BARS_AT_ONCE = 500_000


def _history_lengths(bars: pa.Table) -> np.ndarray:
    run_ends = pc.run_end_encode(bars["ticker"].combine_chunks()).run_ends
    return np.diff(run_ends.to_numpy(), prepend=0)


def _rebatch_by_ticker(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in map(pa.table, batches):
        buffer = batch if buffer is None else pa.concat_tables([buffer, batch])
        if len(buffer) >= size and (
            split_index := len(buffer) - _history_lengths(buffer)[-1]
        ):
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


def scan_histories(
    bars: DataFrame,
    inputs: Sequence[str],
    step: Callable[..., tuple],
    outputs: Sequence[str],
) -> DataFrame:
    """Compute the numeric columns ``outputs`` per bar as ``step(*previous_outputs, *inputs)``.

    ``step`` receives arrays with one element per ticker, with nulls represented as NaN. On a
    ticker's first bar the previous outputs are all NaN.
    """
    sorted_bars = bars.select("ticker", "date", *inputs).repartition("ticker")
    sorted_bars = sorted_bars.sortWithinPartitions("ticker", "date")
    batch_size = BARS_AT_ONCE

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_ticker(batches, batch_size):
            lengths = _history_lengths(table)
            # Sort by descending history length so that the active tickers always form a prefix.
            start_offsets = (lengths.cumsum() - lengths)[np.argsort(-lengths)]
            active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
            values = np.array([table[name].to_numpy() for name in inputs], float)
            results = np.empty((len(outputs), len(table)))
            state = np.full((len(outputs), len(start_offsets)), np.nan)
            for bar_index, active_count in enumerate(active_counts):
                row_indices = start_offsets[:active_count] + bar_index
                state = results[:, row_indices] = np.array(
                    step(*state[:, :active_count], *values[:, row_indices])
                )
            for name, result in zip(outputs, results):
                table = table.append_column(name, pa.array(result, from_pandas=True))
            yield from table.to_batches()

    output_fields = [StructField(name, DoubleType()) for name in outputs]
    return sorted_bars.mapInArrow(
        scan_partition, StructType(sorted_bars.schema.fields + output_fields)
    )


def _update_ema(ema: np.ndarray, value: np.ndarray, alpha: float) -> np.ndarray:
    updated_ema = ema + (value - ema) * alpha
    return np.where(np.isnan(updated_ema), np.fmax(ema, value), updated_ema)


def _smoothed_channel_step(
    length: int, ema: np.ndarray, atr: np.ndarray, close: np.ndarray, span: np.ndarray
):
    return _update_ema(ema, close, 2 / (length + 1)), _update_ema(atr, span, 1 / length)


def compute_smoothed_channel(bars: DataFrame, length: int = ATR_BARS) -> DataFrame:
    """Compute the standard Keltner channel from an EMA and Wilder's average true range.

    Both averages are seeded with their first value and carried forward over missing values.
    """
    smoothed = scan_histories(
        with_true_range(bars),
        ["close", "true_range"],
        partial(_smoothed_channel_step, length),
        ["ema", "smoothed_atr"],
    )
    bands = keltner_bands("ema", "smoothed_atr")
    return smoothed.select(
        "ticker",
        "date",
        "ema",
        "smoothed_atr",
        bands["kc_upper"].alias("upper_band"),
        bands["kc_lower"].alias("lower_band"),
    )


def _trailing_stop_step(sign: np.ndarray, stop: np.ndarray, _, *bar: np.ndarray):
    """Update the stop. ``sign`` is 1 in an uptrend (the initial trend) and -1 in a downtrend."""
    close, upper, lower = bar
    is_reversal = sign * (stop - close) > TOLERANCE
    is_downtrend = (sign < 0) ^ is_reversal
    prior_stop = np.where(is_reversal, np.nan, stop)
    return (
        1 - 2 * is_downtrend,
        np.where(is_downtrend, np.fmin(prior_stop, upper), np.fmax(prior_stop, lower)),
        is_reversal,
    )


def compute_atr_trailing_stop(bars: DataFrame) -> DataFrame:
    """Compute a stop that trails one band and switches to the other when the close crosses it."""
    stops = scan_histories(
        with_bands(bars).where("kc_upper IS NOT NULL"),
        ["close", "kc_upper", "kc_lower"],
        _trailing_stop_step,
        ["sign", "stop_level", "flips"],
    )
    trend_expr = "if(sign > 0, 'up', 'down') AS trend"
    return stops.selectExpr(
        "ticker", "date", "close", trend_expr, "stop_level", "flips > 0 AS flipped"
    )
