"""Estimate the market factor as the first principal component of daily returns.

The standardized return matrix has one row per ticker and only one column per trading day. The rows
therefore stay on the executors, and a block Krylov iteration operates on vectors with one entry
per day. Only these vectors are collected or broadcast.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from barwright.defaults import MIN_RETURNS
from barwright.operators.matrices import align_to_calendar
from barwright.operators.returns import collect_return_series
from barwright.sources.scratch import checkpoint

# Number of basis vectors added per pass over the data, and the maximum retained between passes.
_BLOCK_SIZE = 24
_MAX_BASIS_SIZE = 8 * _BLOCK_SIZE
_MAX_PASSES = 200
_RESIDUAL_TOLERANCE = 1e-9

# Maximum number of matrix entries that a task holds in memory at a time.
_MAX_CHUNK_CELLS = 2_000_000


def _iter_standardized_chunks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of tickers and their standardized returns, with missing values set to 0."""
    rows_per_chunk = max(1, _MAX_CHUNK_CELLS // max(1, len(calendar)))
    for batch in batches:
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            matrix = align_to_calendar(
                chunk["days"], chunk["returns"], calendar, np.nan
            )
            matrix -= np.nanmean(matrix, axis=1, keepdims=True)
            matrix /= np.nanstd(matrix, axis=1, ddof=1, keepdims=True)
            yield chunk["ticker"], np.nan_to_num(matrix, copy=False)


def _sum_over_chunks(
    series: DataFrame, calendar: np.ndarray, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``map_fn(chunk)``, which has one row per day, within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(
                (
                    map_fn(chunk)
                    for _, chunk in _iter_standardized_chunks(batches, calendar)
                ),
                0.0,
            )
        )
        yield pa.record_batch({"entry": np.arange(total.size), "value": total})

    partial_sums = series.mapInArrow(sum_partition, "entry bigint, value double")
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return np.asarray(totals.sort_by("entry")["value"]).reshape(len(calendar), -1)


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against an orthonormal ``basis`` and return the new vectors."""
    return np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]


def _compute_leading_component(
    series: DataFrame, calendar: np.ndarray, initial_guess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest squared singular value and its right singular vector."""
    random_vectors = np.random.default_rng(0).standard_normal(
        (len(calendar), _BLOCK_SIZE - 1)
    )
    block = np.column_stack([initial_guess, random_vectors])
    basis = products = np.empty((len(calendar), 0))
    for _ in range(_MAX_PASSES):
        new_vectors = _orthonormalize_block(block, basis)
        product = _sum_over_chunks(
            series, calendar, lambda chunk: chunk.T @ (chunk @ new_vectors)
        )
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, product])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:_MAX_BASIS_SIZE]
        eigvecs = eigvecs[:, ::-1][:, :_MAX_BASIS_SIZE]
        basis = basis @ eigvecs
        products = products @ eigvecs
        block = (products - basis * eigvals)[:, :_BLOCK_SIZE]
        if np.linalg.norm(block[:, 0]) <= _RESIDUAL_TOLERANCE * eigvals[0]:
            return eigvals[0], basis[:, 0]
    raise ArithmeticError(f"the market factor did not converge in {_MAX_PASSES} passes")


def compute_market_factor(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the first principal component's per-ticker ``loading`` and its ``explained_share``.

    The squared loadings sum to 1, and the sign is chosen so the loadings have a non-negative sum.
    """
    series = checkpoint(collect_return_series(returns, min_returns))
    days = series.select(explode("days")).distinct().toArrow()
    calendar = np.sort(np.asarray(days[0]))
    if not len(calendar):
        return series.selectExpr("ticker", "0D AS loading", "0D AS explained_share")

    daily_sums, daily_sum_squares = _sum_over_chunks(
        series,
        calendar,
        lambda chunk: np.column_stack([chunk.sum(axis=0), (chunk**2).sum(axis=0)]),
    ).T
    variance, component = _compute_leading_component(series, calendar, daily_sums)
    weights = component * np.copysign(variance**-0.5, daily_sums @ component)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tickers, chunk in _iter_standardized_chunks(batches, calendar):
            yield pa.record_batch({"ticker": tickers, "loading": chunk @ weights})

    return series.mapInArrow(
        compute_loadings, "ticker string, loading double"
    ).withColumn("explained_share", lit(float(variance / daily_sum_squares.sum())))
