import math

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import queries
from barwright.llm.dimension_scan import Vectors, split_column_blocks, scan
from barwright.llm.neighbours import PRUNING_MARGIN, IndexConfig, build_index, search


def compute_recall(results, vectors_by_id: dict, query_ids) -> float:
    """Return recall@10, also asserting that ranks are contiguous and scores are exact distances."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), float)
    hits = 0
    for query_id in query_ids:
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        distances = dict(
            zip(
                ids,
                np.linalg.norm(
                    matrix - np.array(vectors_by_id[query_id], float), axis=1
                ),
            )
        )
        nearest = sorted(
            (distances[vec_id], vec_id) for vec_id in ids if vec_id != query_id
        )[:10]
        assert [rank for rank, *_ in ranked] == list(range(1, 11))
        assert ranked == sorted(ranked, key=lambda row: row[1:])
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for _, score, vec_id in ranked
        )
        hits += len(
            {vec_id for *_, vec_id in ranked} & {vec_id for _, vec_id in nearest}
        )
    return hits / (10 * len(query_ids))


def test_meets_target_recall_when_one_third_of_vectors_are_duplicates(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(6_000, 40)) + 2 * rng.choice(
        rng.normal(size=(30, 40)), 6_000
    )
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6_000), "embedding": list(matrix)})
    )
    index = build_index(
        vectors_df, IndexConfig(sample_values=100_000, shard_values=2_000)
    )
    results = search(index, vectors_df.filter("vec_id % 20 = 0")).collect()
    assert index.list_sizes.sum() == 6_000 and index.probes < len(index.centres)
    assert index.shards.selectExpr("max(size(ids))").first()[0] < 100
    assert compute_recall(results, dict(enumerate(matrix)), range(0, 6_000, 20)) >= 0.95
    assert sorted(row.vec_id for row in results if row.query_id == 60) == list(
        range(0, 30, 3)
    )


def test_query_meets_target_recall_on_sample_data(spark, sample_dir):
    vectors_df = queries.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    results = queries.nearest_neighbours(spark, sample_dir, query_every=20).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.9
    )


def test_scan_prunes_most_dimensions_and_preserves_recall():
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(3_000, 6)) @ rng.normal(size=(6, 128))
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    vectors = Vectors(
        np.arange(3_000), matrix, split_column_blocks(matrix, rotation, 16)
    )
    result = scan(
        vectors.rows(slice(50)), np.full(50, np.inf), vectors, 10, PRUNING_MARGIN
    )
    nearest = np.linalg.norm(matrix[:50, None] - matrix, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    assert (
        np.mean([vec_id in nearest[query_id] for query_id, vec_id in zip(*result[:2])])
        >= 0.99
    )
    assert (
        len(result.queries) == 500 and result.dimensions_read < 0.2 * 50 * matrix.size
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (3, [3.0, 0.0]),
        (2, [3.0, 8.0]),
        (None, [3.0, 4.0]),
    ]
    rows += list(enumerate(invalid, 10))
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.selectExpr("*", "'extra' AS list", "'extra' AS score")
    assert sorted(
        map(tuple, search(build_index(vectors_df), vectors_df).collect())
    ) == [
        (1, 1, 2, 4.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 8.0),
    ]
    assert search(build_index(vectors_df.limit(0)), vectors_df).count() == 0
