"""Approximate nearest neighbor search for similar price shapes across all tickers.

After mean-centering and L2 normalization, the correlation of two close price series is their dot
product. Series are only compared within groups of bounded size, so the cost per series does not
depend on the number of tickers:

1. Several random projection trees each sort the series so that similar ones are close together.
   Each ordering is split into evenly sized leaves.
2. The neighbors and reverse neighbors of each series are then compared with each other, since
   series with a common neighbor are likely neighbors (Dong, Charikar and Li, "Efficient K-Nearest
   Neighbor Graph Construction for Generic Similarity Measures", 2011). This is repeated until the
   matches converge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from barwright.defaults import ARRAY_LENGTHS
from barwright.operators.matrices import stack_arrays
from barwright.operators.ranking import top_n_per_group, with_position
from barwright.operators.skew import join_lookup, with_group_aggregate
from barwright.operators.snapshots import collect_trailing_closes
from barwright.sources.scratch import checkpoint

TREES = 6
LEAF_SHAPES = 512

# Oversampling factor: candidates retained during the search per requested neighbor.
_SPARE = 3

# Convergence threshold: stop when an iteration improves less than this fraction of the results.
_SETTLED = 0.05

# Floating-point tolerance for comparing similarities.
_NOISE = 1e-9

# Maximum number of series to broadcast (about 25 MB).
_BROADCAST_SHAPES = 50_000

# Tree depth, and the number of similarity values a task holds in memory at a time.
_LEVELS = 62
_CELLS = 1 << 20


def _center_and_normalize(closes: np.ndarray) -> np.ndarray:
    centered = closes - closes.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def similar_price_shapes(
    bars: DataFrame, count: int = 5, length: int = ARRAY_LENGTHS["one_quarter"]
) -> DataFrame:
    """Find each ticker's ``count`` most correlated tickers over the last ``length`` closes."""
    is_valid = f"size(array_compact(closes)) = {length} AND array_min(closes) < array_max(closes)"
    return find_nearest_neighbors(
        collect_trailing_closes(bars, length).filter(is_valid), count
    )


def find_nearest_neighbors(
    shapes: DataFrame, count: int, num_trees: int = TREES, leaf_size: int = LEAF_SHAPES
) -> DataFrame:
    """Find each ticker's ``count`` nearest neighbors by correlation of ``closes``.

    All ``closes`` arrays must have the same length and must not be constant. Neighbor selection
    is approximate, but the returned similarities are exact.
    """
    shapes = checkpoint(shapes)
    num_candidates = _SPARE * count
    leaves = _assign_leaf_groups(
        shapes, num_trees, max(leaf_size, 2 * num_candidates + 2)
    )
    top_matches = _keep_top_matches(
        _matches_within(leaves, num_candidates), num_candidates
    )
    while True:
        new_matches = _matches_within(
            _build_neighbor_groups(shapes, top_matches, num_candidates), num_candidates
        )
        top_matches = _keep_top_matches(
            new_matches.union(
                top_matches.drop("position").withColumn("is_new", lit(0))
            ),
            num_candidates,
        )
        neighbors = top_matches.filter(f"position <= {count}")
        if (neighbors.agg(avg("is_new")).first()[0] or 0) < _SETTLED:
            return neighbors.select("ticker", "position", "neighbour", "similarity")


def _assign_leaf_groups(shapes: DataFrame, num_trees: int, leaf_size: int) -> DataFrame:
    """Assign each series to one ``group`` of at most ``leaf_size`` rows per tree.

    Series with identical tree paths may be split across groups.
    """

    @arrow_udf("array<bigint>")
    def compute_tree_paths(closes: pa.Array) -> pa.Array:
        vectors = _center_and_normalize(stack_arrays(closes))
        hyperplanes = np.random.default_rng(0).normal(
            size=(num_trees, vectors.shape[1], _LEVELS)
        )
        # The cumulative sum makes the directions as smooth as prices, so they ignore daily noise.
        paths = [
            (vectors @ tree > 0) @ (1 << np.arange(_LEVELS))
            for tree in hyperplanes.cumsum(axis=1)
        ]
        return pa.array(list(np.column_stack(paths)))

    with_paths = shapes.select(
        "*", posexplode(compute_tree_paths("closes")).alias("tree", "path")
    )
    ranked = with_position(with_paths, ["tree"], ["path", xxhash64("ticker", "tree")])
    leaf_expr = (
        f"(position - 1) * ceil(group_size / {leaf_size}) DIV group_size AS leaf"
    )
    return ranked.selectExpr(
        f"struct(tree, {leaf_expr}) AS group", "ticker", "closes", "-2D AS floor"
    )


def _build_neighbor_groups(
    shapes: DataFrame, top_matches: DataFrame, kept: int
) -> DataFrame:
    """Group each series with its neighbors and reverse neighbors.

    ``floor`` is the similarity that a member's new matches must exceed. A series with many reverse
    neighbors has them salted across several groups, each containing all its forward neighbors.
    """
    with_in_degree = with_group_aggregate(
        top_matches, ["neighbour"], "choosers", F.sum, lit(1), spread_by="ticker"
    )
    bucket_expr = (
        f"pmod(xxhash64(ticker, neighbour), ceil(choosers / {2 * kept})) AS lane"
    )
    reverse_neighbors = checkpoint(
        with_in_degree.selectExpr("neighbour AS centre", bucket_expr, "ticker")
    )
    neighbors_and_self = expr("array_append(collect_list(neighbour), ticker) AS own")
    neighbor_lists = (
        top_matches.groupBy("ticker")
        .agg(neighbors_and_self)
        .withColumnRenamed("ticker", "centre")
    )
    buckets = neighbor_lists.join(
        reverse_neighbors.drop("ticker").distinct(), "centre", "left"
    ).fillna({"lane": 0})
    members = reverse_neighbors.union(
        buckets.select("centre", "lane", explode("own"))
    ).distinct()

    thresholds = top_matches.filter(f"position = {kept}").selectExpr(
        "ticker", "similarity AS floor"
    )
    shape_lookup = shapes.join(thresholds, "ticker", "left").fillna({"floor": -2.0})
    with_closes = join_lookup(
        members, shape_lookup, ["ticker"], "inner", "centre", _BROADCAST_SHAPES
    )
    return with_closes.withColumn("group", struct("centre", "lane"))


def _matches_within(members: DataFrame, kept: int) -> DataFrame:
    """Return each member's top ``kept`` matches within its group that exceed its ``floor``.

    Members are passed to Python as individual rows, so the Arrow batch size limits the number of
    series rather than the number of groups.
    """

    def compute_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in _rebatch_by_group(batches):
            _, tickers, closes, thresholds = batch.columns
            vectors = _center_and_normalize(stack_arrays(closes))
            thresholds = thresholds.to_numpy()
            for size in np.unique(sizes[sizes > 1]).tolist():
                group_indices = (sizes.cumsum() - sizes)[
                    sizes == size, None
                ] + np.arange(size)
                chunk_size = _CELLS // (size * max(size, vectors.shape[1])) + 1
                for rows in np.split(
                    group_indices, range(chunk_size, len(group_indices), chunk_size)
                ):
                    source_idx, neighbor_idx, similarity = _top_k_pairs(
                        vectors, rows, min(kept, size - 1)
                    )
                    is_better = similarity > thresholds[source_idx] + _NOISE
                    columns = [
                        tickers.take(source_idx[is_better]),
                        tickers.take(neighbor_idx[is_better]),
                        similarity[is_better],
                    ]
                    yield pa.record_batch(
                        columns, ["ticker", "neighbour", "similarity"]
                    )

    group_cols = [f"group.{name}" for name in members.schema["group"].dataType.names]
    value_cols = ("ticker", "closes", "floor")
    partitioned = (
        members.select("group", *value_cols)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *value_cols)
    )
    matches = partitioned.mapInArrow(
        compute_matches, "ticker string, neighbour string, similarity double"
    )
    return matches.withColumn("is_new", lit(1))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by ``group`` to group boundaries, yielding each with its group sizes."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        codes = [
            field.dictionary_encode("encode").indices
            for field in batch["group"].flatten()
        ]
        boundaries = np.flatnonzero(np.diff(codes).any(axis=0)) + 1
        if len(boundaries):
            yield batch[: boundaries[-1]], np.diff(boundaries, prepend=0)
        pending = [batch[boundaries.max(initial=0) :]]
    for batch in pending:
        yield batch, np.array([len(batch)])


def _top_k_pairs(
    vectors: np.ndarray, rows: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return source indices, neighbor indices and similarities of each row's top matches.

    ``rows`` is a matrix of indices into ``vectors``, with one equally sized group per row.
    """
    group_vectors = vectors[rows]
    diagonal = np.arange(rows.shape[1])
    similarity = np.clip(group_vectors @ group_vectors.transpose(0, 2, 1), -1, 1)
    similarity[:, diagonal, diagonal] = -np.inf
    top_idx = np.argpartition(-similarity, count - 1)[..., :count]
    neighbor_idx = np.take_along_axis(rows[:, None, :], top_idx, axis=2)
    return (
        rows.repeat(count),
        neighbor_idx.ravel(),
        np.take_along_axis(similarity, top_idx, 2).ravel(),
    )


def _keep_top_matches(matches: DataFrame, kept: int) -> DataFrame:
    deduplicated = matches.groupBy("ticker", "neighbour").agg(
        expr("max(similarity) AS similarity"), expr("min(is_new) AS is_new")
    )
    order_by = [desc("similarity"), "neighbour"]
    return checkpoint(top_n_per_group(deduplicated, ["ticker"], order_by, kept))
