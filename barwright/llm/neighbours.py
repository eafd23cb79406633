"""Approximate nearest neighbours: an inverted file whose lists get an adaptive dimension scan.

Every vector is listed under its nearest centre, and a long list is cut into shards. A query scans
its nearest list first. That gives it a radius, against which the :mod:`dimension_scan` of its
other lists abandons most candidates early. How many lists it probes is tuned for a target recall.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.batches import bounded_sample, broadcast_model
from barwright.llm.dimension_scan import (
    Vectors,
    split_column_blocks,
    scan,
    squared_distances,
)
from barwright.operators.matrices import stack_arrays
from barwright.operators.ranking import top_n_per_group
from barwright.sources.scratch import checkpoint_to_parquet

# The margin of the hypothesis tests. It wrongly abandons under one true neighbour in 100.
PRUNING_MARGIN = 2.1

_BATCH_ROWS = 1_024
_TUNING_QUERIES = 400
_SAMPLE_ROWS_PER_LIST = 16

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class IndexConfig(NamedTuple):
    """How an index is built.

    Centres and probes are fitted on a sample of at most ``sample_values`` numbers, which also
    bounds the centres that are broadcast; every vector is indexed. A shard of a list, and a block
    of queries that visits it, hold about ``shard_values`` numbers.
    """

    neighbours: int = 10
    target_recall: float = 0.97
    block_width: int = 16
    sample_values: int = 4_000_000
    shard_values: int = 250_000
    seed: int = 0


class IVFIndex(NamedTuple):
    """A stored row per ``list`` and ``shard``, with the number of vectors in each list."""

    shards: DataFrame
    list_sizes: np.ndarray
    centres: np.ndarray
    rotation: np.ndarray
    probes: int
    settings: IndexConfig


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a finite vector that is not zero."""
    vectors = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return vectors.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
    return np.concatenate(
        [squared_distances(part, centres).argmin(axis=1) for part in parts]
    )


def _fit_centroids(sample: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    centres = np.unique(sample[:count], axis=0)
    for _ in range(steps):
        nearest = _find_nearest_centroids(sample, centres)
        sizes = np.bincount(nearest)
        sums = np.column_stack([np.bincount(nearest, column) for column in sample.T])
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _tune_probe_count(
    sample: np.ndarray, centres: np.ndarray, settings: IndexConfig
) -> int:
    """How many nearest lists hold the target share of true neighbours, found by brute force.

    Neighbours lie closer in the whole table than in a sample of it, so this errs on the safe side.
    """
    lists = _find_nearest_centroids(sample, centres)
    needed = [np.zeros(1, np.int64)]
    for queries in np.array_split(sample[:_TUNING_QUERIES], 16):
        nearest = squared_distances(queries, sample).argsort(axis=1)[
            :, 1 : settings.neighbours + 1
        ]
        list_ranks = squared_distances(queries, centres).argsort(axis=1).argsort(axis=1)
        needed.append(np.take_along_axis(list_ranks, lists[nearest], axis=1).ravel())
    return (
        int(
            np.quantile(np.concatenate(needed), settings.target_recall, method="higher")
        )
        + 1
    )


def _shards_per_list(
    sizes: np.ndarray, dimensions: int, settings: IndexConfig
) -> np.ndarray:
    return np.minimum(-(-sizes * dimensions // settings.shard_values), sizes)


def _count_by_list(rows: DataFrame, lists: int) -> np.ndarray:
    counts = rows.groupBy("list").count().toArrow()
    return np.bincount(
        counts["list"].to_numpy(), counts["count"].to_numpy(), lists
    ).astype(int)


def build_index(rows: DataFrame, settings: IndexConfig = IndexConfig()) -> IVFIndex:
    """Index the :func:`usable_vectors` that have the commonest length, of equals the shorter.

    A repeated ``vec_id`` is indexed once, with its least vector. Other columns are ignored.
    """
    vectors = filter_valid_vectors(rows)
    lengths = vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, total = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = checkpoint_to_parquet(
        _deduplicate_vectors(vectors, dimensions), "vectors"
    )

    drawn = bounded_sample(
        vectors, max(2, settings.sample_values // dimensions), total, "vec_id"
    )
    sample = (
        stack_arrays(drawn.toArrow()["embedding"])
        if total
        else np.zeros((1, dimensions))
    )
    fitting, tuning = sample[::2], sample[1::2]
    lists = max(1, min(math.isqrt(total), len(fitting) // _SAMPLE_ROWS_PER_LIST))
    centres = _fit_centroids(fitting, lists)
    gaussian = np.random.default_rng(settings.seed).normal(
        size=(dimensions, dimensions)
    )
    rotation = np.linalg.qr(gaussian).Q
    load_model = broadcast_model(rows.sparkSession, (centres, rotation))

    @arrow_udf("int")
    def nearest_list(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own_centres, _ = load_model()
        for embeddings in batches:
            yield pa.array(
                _find_nearest_centroids(stack_arrays(embeddings), own_centres),
                pa.int32(),
            )

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        original = stack_arrays(shard["embedding"])
        blocks = split_column_blocks(original, load_model()[1], settings.block_width)
        packed = {
            "ids": [shard["vec_id"].to_numpy()],
            "original": [original.tobytes()],
            "blocks": [[block.tobytes() for block in blocks]],
        }
        return pa.table(
            {"list": shard["list"][:1], "shard": shard["shard"][:1], **packed}
        )

    listed = vectors.withColumn("list", nearest_list("embedding"))
    sizes = _count_by_list(listed, len(centres))
    shard_counts = lit(_shards_per_list(sizes, dimensions, settings))
    shards = (
        listed.withColumn("shard", pmod(xxhash64("vec_id"), shard_counts[col("list")]))
        .groupBy("list", "shard")
        .applyInArrow(
            pack,
            "list int, shard long, ids array<long>, original binary, blocks array<binary>",
        )
    )
    probes = _tune_probe_count(tuning, centres, settings)
    return IVFIndex(
        checkpoint_to_parquet(shards, "index"),
        sizes,
        centres,
        rotation,
        probes,
        settings,
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    fitting = vectors.where(size("embedding") == dimensions)
    return fitting.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search(
    index: IVFIndex, queries: DataFrame, margin: float = PRUNING_MARGIN
) -> DataFrame:
    """Each query's nearest indexed vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    The score is the exact Euclidean distance of the original vectors, and ties go to the lesser
    id. A query never finds its own id, and finds all others if there are too few. Queries are
    chosen from ``queries`` as the index chooses its vectors; the rest give no rows.
    """
    count = index.settings.neighbours
    routed = _route_queries(
        index, _deduplicate_vectors(filter_valid_vectors(queries), len(index.rotation))
    )
    routed = checkpoint_to_parquet(
        routed.withColumnRenamed("vec_id", "query_id"), "queries"
    )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], ["score", "vec_id"], count)

    unbounded = lit(math.inf)
    at_home = routed.withColumns({"lists": F.slice("lists", 1, 1), "radius": unbounded})
    first = checkpoint_to_parquet(best(_scan_shards(index, at_home, margin)), "nearest")
    radii = first.where(f"position = {count}").selectExpr("query_id", "score AS radius")
    abroad = routed.join(radii, "query_id", "left").withColumns(
        {
            "lists": F.slice("lists", 2, size("lists")),
            "radius": coalesce("radius", unbounded),
        }
    )
    found = best(first.drop("position").union(_scan_shards(index, abroad, margin)))
    return found.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _route_queries(index: IVFIndex, queries: DataFrame) -> DataFrame:
    """Add the ``lists`` to probe, nearest first: as many as tuned, or more to fill an answer."""
    load_model = broadcast_model(
        queries.sparkSession, (index.centres, index.list_sizes)
    )
    probes = index.probes
    count = index.settings.neighbours

    @arrow_udf("array<int>")
    def probed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centres, sizes = load_model()
        for embeddings in batches:
            chosen = []
            for start in range(0, len(embeddings), _BATCH_ROWS):
                vectors = stack_arrays(embeddings.slice(start, _BATCH_ROWS))
                order = squared_distances(vectors, centres).argsort(
                    axis=1, kind="stable"
                )
                needed = np.maximum(
                    probes, (sizes[order].cumsum(axis=1) <= count).sum(axis=1) + 1
                )
                chosen += [
                    lists[:end].astype(np.int32) for lists, end in zip(order, needed)
                ]
            yield pa.array(chosen, pa.list_(pa.int32()))

    return queries.withColumn("lists", probed("embedding"))


def _scan_shards(index: IVFIndex, queries: DataFrame, margin: float) -> DataFrame:
    """Scan each shard once for each block of the queries that probe its list."""
    settings = index.settings
    dimensions = len(index.rotation)
    visits = queries.withColumn("list", explode("lists")).drop("lists")
    visitors = _count_by_list(visits, len(index.centres))
    blocks, shards = (
        lit(_shards_per_list(sizes, dimensions, settings))[col("list")]
        for sizes in (visitors, index.list_sizes)
    )
    visits = visits.where(shards > 0).withColumn(
        "block", pmod(xxhash64("query_id"), blocks)
    )
    visits = visits.withColumn("shard", explode(sequence(lit(0), shards - 1)))
    visited = index.shards.where(blocks > 0)
    visited = visited.withColumn("block", explode(sequence(lit(0), blocks - 1)))
    load_rotation = broadcast_model(queries.sparkSession, index.rotation)

    def scan_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _RESULT_SCHEMA.empty_table()
        original = stack_arrays(block["embedding"])
        rotated = split_column_blocks(original, load_rotation(), settings.block_width)
        asking = Vectors(block["query_id"].to_numpy(), original, rotated)
        listed = _unpack_shard(shard)
        found = scan(
            asking, block["radius"].to_numpy(), listed, settings.neighbours, margin
        )
        columns = [
            asking.ids[found.queries],
            listed.ids[found.candidates],
            found.distances,
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)

    key = ["list", "shard", "block"]
    tiles = visits.groupBy(*key).cogroup(visited.groupBy(*key))
    return tiles.applyInArrow(scan_shard, from_arrow_schema(_RESULT_SCHEMA))


def _unpack_shard(shard: pa.Table) -> Vectors:
    ids = shard["ids"][0].values.to_numpy()
    cells = (shard["original"][0], *shard["blocks"][0].values)
    original, *blocks = (
        np.frombuffer(cell.as_py()).reshape(len(ids), -1) for cell in cells
    )
    return Vectors(ids, original, blocks)
