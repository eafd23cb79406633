import zlib
from collections import Counter

import numpy as np

from barwright.llm import queries
from barwright.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import collect_by_id, documents, get_physical_plan


def assert_balanced_and_contiguous(rows, num_shards):
    shard_slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots)
    assert (
        sum(map(len, shard_slots)) == len(rows)
        and np.ptp(list(map(len, shard_slots))) <= 1
    )


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(
        tuple(fisher_yates(4, seed=-1, bucket=bucket)) for bucket in range(4_800)
    )
    assert (
        len(counts) == 24
        and sum((count - 200) ** 2 / 200 for count in counts.values()) < 50
    )


def test_shuffle_order_is_random_and_reproducible_from_seed(spark):
    docs_df = documents(spark, ["copy" if i < 1_000 else str(i) for i in range(3_001)])

    def get_shuffled_ids(df, seed):
        rows = (
            shuffle_into_shards(df, 7, seed, bucket_bytes=20_000)
            .orderBy("shard", "slot")
            .collect()
        )
        assert_balanced_and_contiguous(rows, 7)
        return [row.doc_id for row in rows]

    shuffled_ids = get_shuffled_ids(docs_df, seed=1)
    assert sorted(shuffled_ids) == list(range(3_001))
    assert (
        shuffled_ids
        == get_shuffled_ids(docs_df.repartition(5), seed=1)
        != get_shuffled_ids(docs_df, seed=2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(3_001))[0, 1]) < 0.06
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06


def test_records_are_shuffled_once(spark):
    plan = get_physical_plan(shuffle_into_shards(documents(spark, ["a", "b"]), 2))
    # One exchange shuffles the records; the other two shuffle only the bucket counts.
    assert plan.count("Exchange hashpartitioning") == 3


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "é"),
        (1, "é"),
        (None, None),
        (None, None),
        (2, ""),
        (3, "long " * 300_000),
    ]
    docs_df = documents(spark, rows, "shard", "bucket", "record", "count")
    actual = write_shards(
        docs_df, str(tmp_path / "some"), 8, bucket_bytes=100_000
    ).collect()
    assert_balanced_and_contiguous(actual, 8)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.bucket, row.record, row["odd.name"]) for row in actual} == {
        ("extra",) * 3
    }
    assert write_shards(docs_df.limit(0), str(tmp_path / "none"), 8).count() == 0


def test_query_preserves_all_documents(spark, sample_dir):
    actual = collect_by_id(queries.shuffled_shards(spark, sample_dir))
    assert_balanced_and_contiguous(actual.values(), 8)
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        text_bytes = doc.text.encode()
        assert actual[doc.doc_id][1:4] == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
        )
