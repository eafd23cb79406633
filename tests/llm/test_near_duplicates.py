import random
from collections import Counter
from itertools import combinations, count, islice

import numpy as np
import pytest

from barwright.llm import forest, near_duplicates, overlaps, queries
from barwright.llm.batches import lengths_to_offsets
from barwright.llm.near_duplicates import (
    SimilarityJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barwright.llm.words import Hashes
from barwright.operators.graph import find_component_roots
from tests.llm.corpora import documents, apply_random_edits, generate_text


def brute_force(texts_by_id: dict) -> dict:
    shingle_sets = {}
    for doc_id, text in texts_by_id.items():
        if words := (text or "").lower().split():
            shingle_sets[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
            }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 0.8 <= len(left) / len(right) <= 1.25
        and (overlap := len(left & right)) / (len(left) + len(right) - overlap) >= 0.8
    ]
    roots = find_component_roots(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (roots.get(doc_id, doc_id), degrees[doc_id]) for doc_id in texts_by_id
    }


def collect_as_dict(clusters_df) -> dict:
    return {row.doc_id: (row.class_id, row.n_links) for row in clusters_df.collect()}


def test_skewed_groups_split_across_tiles_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)],
        *[base_text] * 150,
        *[
            f"{boilerplate} {generate_text(rng, rng.randint(2, 40))}"
            for _ in range(100)
        ],
        *edit_chain,
        *[
            long_text,
            apply_random_edits(rng, long_text, 300),
            apply_random_edits(rng, long_text, 1500),
        ],
        *["two words", "Two\nWORDS", "words two", "", "", " ", None, None],
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts, "digest", "set_id", "links", "bytes")
    actual = collect_as_dict(
        cluster_near_duplicates(docs_df, SimilarityJoinConfig(block_sets=25))
    )
    assert actual == brute_force(dict(enumerate(texts)))
    assert len({actual[texts.index(text)][0] for text in edit_chain}) == 1


@pytest.fixture
def visitors(monkeypatch):
    """Record the IDs of shingle sets assigned to a tile for pairwise verification."""
    original_verified = near_duplicates._verified
    candidate_ids = set()

    def verified_spy(assignments_df, config):
        candidate_ids.update(row.set_id for row in assignments_df.collect())
        return original_verified(assignments_df, config)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    return candidate_ids


def test_shared_boilerplate_does_not_generate_candidates(spark, visitors):
    rng = random.Random(11)
    boilerplate = generate_text(rng, 100)
    texts = [f"{boilerplate} {generate_text(rng, 40)}" for _ in range(300)]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*texts, f"{texts[7]} more"])
    )
    assert collect_as_dict(clusters_df.filter("n_links > 0")) == {
        7: (7, 1),
        300: (7, 1),
    }
    assert visitors == {7, 300}


def test_verifies_one_representative_per_template_group(spark, visitors):
    rng = random.Random(12)
    serial_numbers = map(str, count())

    def make_pages(template, num_fields):
        return [
            " ".join([template, *islice(serial_numbers, num_fields)])
            for _ in range(150)
        ]

    similar, transitive, dissimilar = (generate_text(rng, 100) for _ in range(3))
    # Pages with 12 fields are exactly at the Jaccard threshold. Pages with 13 fall below it and
    # are only connected transitively, through the unfilled template.
    texts = [
        *make_pages(similar, 12),
        *make_pages(similar, 1),
        *make_pages(transitive, 13),
        transitive,
        *make_pages(dissimilar, 13),
    ]
    texts += rng.sample(texts, 60)
    rng.shuffle(texts)
    actual = collect_as_dict(cluster_near_duplicates(documents(spark, texts, "family")))
    assert actual == brute_force(dict(enumerate(texts)))
    assert len(visitors) == 5


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    expected = brute_force(dict(docs_df.select("doc_id", "text").collect()))
    assert collect_as_dict(queries.jaccard_join(spark, sample_dir)) == expected


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d e f g h i"),
        (5, "a b c d e f g h"),
        (5, "a b c d e f g h"),
        (9, "a b c d e f g"),
        (None, "a b c d e f g"),
        (1, None),
        (2, ""),
    ]
    docs_df = documents(spark, rows, "class_id", "unwanted_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [5, 9, None, 1, 2]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_prefix_depths_are_reduced_only_until_target_recall_is_met(threshold):
    collision_counts = np.zeros((forest.NUM_TREES, forest.MAX_DEPTH + 1))
    collision_counts[3] = 1e6 * 0.5 ** np.arange(forest.MAX_DEPTH + 1)
    depths = forest.tune_prefix_depths(collision_counts, threshold, 0.999)
    assert forest.estimate_recall(depths, threshold) >= 0.999
    assert depths[3] == depths.max()
    if depths.min() < forest.MAX_DEPTH:
        depths[depths.argmin()] += 1
        assert forest.estimate_recall(depths, threshold) < 0.999


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        forest.tune_prefix_depths(forest.count_collisions([]), 0.05, 0.999)


def test_count_collisions_counts_pairs_sharing_each_prefix():
    paths = (
        np.random.default_rng(0)
        .integers(0, 2, (30, forest.NUM_TREES, forest.MAX_DEPTH))
        .astype("<u2")
    )
    collision_counts = forest.count_collisions([path.tobytes() for path in paths])
    for depth in range(forest.MAX_DEPTH + 1):
        prefix_matches = [
            (a[5, :depth] == b[5, :depth]).all() for a, b in combinations(paths, 2)
        ]
        assert collision_counts[5, depth] == sum(prefix_matches)


def test_intersections_across_two_blocks_are_exact():
    rng = np.random.default_rng(2)
    hash_sets = [
        np.unique(rng.integers(0, 2_000, 700)).astype(np.uint64) for _ in range(9)
    ]
    packed = Hashes(
        np.concatenate(hash_sets),
        lengths_to_offsets(np.array([len(s) for s in hash_sets])),
    )
    expected = [
        [len(np.intersect1d(a, b)) for b in hash_sets[4:]] for a in hash_sets[:4]
    ]
    assert overlaps.count_intersections(packed, 4).tolist() == expected
