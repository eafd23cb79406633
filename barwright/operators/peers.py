"""Pairwise return correlations between tickers in the same sub-industry.

The full set of pairs is never materialized as rows. Each sub-industry is hashed into blocks of
tickers, and each block pair forms a tile. A task computes a tile's correlations with a few matrix
products and emits only the requested results. A small sub-industry is a single tile; a large one
is distributed across many tasks without approximation.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from barwright.defaults import MIN_RETURNS, RANK_DECIMALS
from barwright.operators.companies import profiles
from barwright.operators.graph import find_component_roots, with_component
from barwright.operators.matrices import top_k_indices, align_to_calendar, elements
from barwright.operators.ranking import top_n_per_group
from barwright.operators.returns import collect_return_series
from barwright.operators.skew import with_group_aggregate
from barwright.sources.scratch import checkpoint

BLOCK_TICKERS = 256

# A variance this small relative to the sum of squares has lost precision to catastrophic
# cancellation, so the correlation is recomputed.
_CANCELLATION_TOLERANCE = 1e-5


class _Correlations(NamedTuple):
    """Ticker-by-peer correlation results. The correlation is NaN for excluded pairs."""

    tickers: np.ndarray
    peers: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


def _group_by_block_pair(
    returns: DataFrame, tickers: DataFrame, min_days: int, block_size: int
) -> GroupedData:
    members = profiles(tickers, "gics_sub_industry").toDF("ticker", "industry").dropna()
    block_assignments = with_group_aggregate(
        members, ["industry"], "size", F.sum, lit(1), "ticker"
    ).selectExpr(
        "ticker",
        "industry",
        f"ceil(size / {block_size}) AS blocks",
        "pmod(xxhash64(ticker), blocks) AS block",
    )
    series = collect_return_series(returns, min_days).join(block_assignments, "ticker")
    replicated = series.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    return replicated.selectExpr(
        "* EXCEPT (blocks, other)",
        "least(block, other) * blocks + greatest(block, other) AS tile",
        "block = other AS within_block",
    ).groupBy("industry", "tile")


def _exact_correlation(x: np.ndarray, y: np.ndarray) -> float:
    valid_mask = ~np.isnan(x + y)
    x, y = x[valid_mask], y[valid_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of common days and the Pearson correlation over them for all row pairs."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    common_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y - sum_x * sum_y / common_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_valid = (common_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = (sum_sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sum_sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in np.argwhere(is_valid & is_unstable):
        correlation[i, j] = _exact_correlation(left[i], right[j])
    return common_days.astype(np.int64), np.where(
        is_valid, np.clip(correlation, -1, 1), np.nan
    )


def _correlate_block_pair(tile: pa.Table, min_days: int) -> Iterator[_Correlations]:
    """Yield a tile's correlations once per block, with that block's tickers as the rows."""
    tile = tile.sort_by("ticker")
    tickers = np.asarray(tile["ticker"])
    block_ids = np.asarray(tile["block"])
    matrix = align_to_calendar(
        tile["days"], tile["returns"], np.unique(elements(tile["days"])), np.nan
    )
    if tile["within_block"][0].as_py():
        common_days, correlation = _pairwise_correlations(matrix, matrix, min_days)
        np.fill_diagonal(correlation, np.nan)
        yield _Correlations(
            tickers, tickers, common_days, (correlation + correlation.T) / 2
        )
    else:
        left_mask = block_ids == block_ids[0]
        common_days, correlation = _pairwise_correlations(
            matrix[left_mask], matrix[~left_mask], min_days
        )
        yield _Correlations(
            tickers[left_mask], tickers[~left_mask], common_days, correlation
        )
        yield _Correlations(
            tickers[~left_mask], tickers[left_mask], common_days.T, correlation.T
        )


def find_correlated_peers(
    returns: DataFrame,
    tickers: DataFrame,
    max_peers: int = 5,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return each ticker's most correlated peers within its sub-industry."""

    def find_top_peers_in_tile(tile: pa.Table) -> pa.Table:
        tables = []
        for result in _correlate_block_pair(tile, min_days):
            row_indices, col_indices = top_k_indices(
                result.correlation.round(RANK_DECIMALS), max_peers
            )
            data = {
                "ticker": pa.array(result.tickers[row_indices], pa.string()),
                "peer": pa.array(result.peers[col_indices], pa.string()),
                "common_days": result.common_days[row_indices, col_indices],
                "correlation": result.correlation[row_indices, col_indices],
            }
            tables.append(pa.table(data))
        return pa.concat_tables(tables)

    candidates = _group_by_block_pair(
        returns, tickers, min_days, block_size
    ).applyInArrow(
        find_top_peers_in_tile,
        "ticker string, peer string, common_days bigint, correlation double",
    )
    scored = candidates.withColumn("score", F.round("correlation", RANK_DECIMALS))
    top_peers = top_n_per_group(scored, ["ticker"], [desc("score"), "peer"], max_peers)
    return top_peers.select("ticker", "position", "peer", "common_days", "correlation")


def find_correlation_clusters(
    returns: DataFrame,
    tickers: DataFrame,
    everyone: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Assign each ticker in ``everyone`` to its connected component in the peer correlation graph.

    Each tile emits one edge per ticker, to the smallest ticker reachable from it within the tile.
    """

    def find_edges_in_tile(tile: pa.Table) -> pa.Table:
        edges = []
        for result in _correlate_block_pair(tile, min_days):
            row_indices, col_indices = np.nonzero(
                result.correlation.round(RANK_DECIMALS) >= threshold
            )
            edges += zip(result.tickers[row_indices], result.peers[col_indices])
        roots = find_component_roots(edges)
        degrees = Counter(ticker for ticker, _ in edges)
        return pa.table(
            {
                "ticker": pa.array(list(roots), pa.string()),
                "reaches": pa.array(list(roots.values()), pa.string()),
                "links": pa.array([degrees[ticker] for ticker in roots], pa.int64()),
            }
        )

    tile_edges = checkpoint(
        _group_by_block_pair(returns, tickers, min_days, block_size).applyInArrow(
            find_edges_in_tile, "ticker string, reaches string, links bigint"
        )
    )
    link_counts = (
        everyone.selectExpr("ticker", "0 AS links")
        .union(tile_edges.select("ticker", "links"))
        .groupBy("ticker")
        .agg(expr("sum(links) AS link_count"))
    )
    clusters = with_component(
        link_counts, tile_edges.drop("links"), "cluster_ticker", "cluster_size"
    )
    return clusters.select("ticker", "cluster_ticker", "cluster_size", "link_count")
