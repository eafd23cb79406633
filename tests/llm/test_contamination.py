import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import queries
from barwright.llm.contamination import (
    MatchConfig,
    _shingle_items,
    contamination_report,
    decontaminate,
    find_matches,
)
from barwright.llm.simhash import FINGERPRINT_BITS, HammingIndex
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_text,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force(texts, items):
    bags = {
        i: Counter(shingles(item)) for i, item in enumerate(items) if shingles(item)
    }
    item_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def sum_idf(bag):
        idf = (
            round(256 * math.log1p(len(bags) / (item_freq[s] or 1)))
            for s in bag.elements()
        )
        return sum(idf)

    matches = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, bag in bags.items():
            if not bag.keys().isdisjoint(doc_shingles):
                starts = range(max(1, len(doc_shingles) - bag.total() + 1))
                windows = (
                    Counter(doc_shingles[start : start + bag.total()])
                    for start in starts
                )
                scores = [
                    sum_idf(window & bag) / sum_idf(window | bag) for window in windows
                ]
                if max(scores) >= 0.8:
                    matches[doc_id, item_id] = (scores.index(max(scores)), max(scores))
    return matches


@pytest.mark.parametrize(
    "matching, pass_shingles",
    [(MatchConfig(), 10_000), (MatchConfig(skip_foreign=False), 150)],
)
def test_matches_equal_brute_force(spark, matching, pass_shingles):
    rng = random.Random(3)
    template = generate_text(rng, 25)
    items = [generate_text(rng, num_words) for num_words in (5, 14, 30, 30, 59, 90)]
    items += [f"{template} {generate_text(rng, 8)}" for _ in range(3)] + [
        "too short",
        "",
        None,
    ]
    texts = [
        f"{generate_text(rng, 40)} {item}\n{generate_text(rng, 9)}"
        for item in items[:10]
    ]
    texts += [
        f"{generate_text(rng, 9)} {apply_random_edits(rng, items[5], num_edits)}"
        for num_edits in (1, 1, 2, 3, 6)
    ]
    texts += [items[2].upper().replace(" ", ", "), " ".join(items[4].split()[3:])]
    texts += [
        f"{items[1]} {items[3]} {items[1]}",
        f"{template} {generate_text(rng, 30)}",
        "",
        None,
    ]
    texts += [f"{generate_text(rng, 8_180)} {items[2]}"]

    docs_df = documents(spark, texts, "item_id", "similarity")
    matches_df = find_matches(
        docs_df, benchmark(spark, list(enumerate(items))), matching, pass_shingles
    )
    actual = {
        (m.doc_id, m.item_id): (m.start_word, m.similarity)
        for m in matches_df.collect()
    }
    assert actual == brute_force(texts, items)
    assert 0.8 < min(similarity for _, similarity in actual.values()) < 1
    assert "Exchange" not in get_physical_plan(matches_df)


def test_idf_weights_are_global_across_passes(spark):
    rng = random.Random(9)
    template = generate_text(rng, 14)
    long_items = [generate_text(rng, 104) for _ in range(4)]
    candidates = [
        *long_items,
        *(f"{template} {generate_text(rng, 2)}" for _ in range(40)),
    ]
    shingled_df = _shingle_items(benchmark(spark, list(enumerate(candidates))), 5)
    pass_ids = dict(
        shingled_df.selectExpr(
            "item_id", "pmod(xxhash64(item_id, shingles), 2)"
        ).collect()
    )
    items = [
        item if i < 4 or pass_ids[i] != pass_ids[0] else ""
        for i, item in enumerate(candidates)
    ]
    two_pass_budget = sum(len(shingles(item)) for item in items)
    texts = [f"{' '.join(item.split()[:90])} {template}" for item in long_items]

    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, list(enumerate(items)))
    matches = find_matches(
        docs_df, benchmark_df, MatchConfig(), two_pass_budget
    ).collect()
    actual = {(m.doc_id, m.item_id): (m.start_word, m.similarity) for m in matches}
    assert actual == brute_force(texts, items) and all(
        (i, i) in actual for i in range(4)
    )
    assert sorted(matches) == sorted(find_matches(docs_df, benchmark_df).collect())
    assert (
        decontaminate(docs_df, benchmark_df, MatchConfig(), two_pass_budget).count()
        == 0
    )


@pytest.mark.parametrize("radius", [0, 15, 16, 35, 47])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((200, FINGERPRINT_BITS)) < 0.5
    # Bit flips spread evenly across the blocks are the worst case for the index.
    flip_order = np.arange(FINGERPRINT_BITS).reshape(8, -1).T.ravel()
    noisy_bits = bits ^ (flip_order < rng.integers(radius - 2, radius + 3, (200, 1)))
    noisy_bits[::2] = bits[::2] ^ rng.permuted(bits[::2] ^ noisy_bits[::2], axis=1)
    index = HammingIndex(np.packbits(bits, axis=1), radius)
    actual = index.within_radius(np.packbits(noisy_bits, axis=1))
    distances = (noisy_bits[:, None] != bits).sum(axis=2)
    matches = np.nonzero(distances <= radius)
    assert [arr.tolist() for arr in actual] == [
        arr.tolist() for arr in (*matches, distances[matches])
    ]


def test_handles_duplicates_nulls_and_empty_inputs(spark):
    item = "one two three four five six"
    rows = [(1, item), (1, item), (None, item), (2, "clean"), (3, None)]
    docs_df = documents(spark, rows, "contaminated", "unwanted_id")
    benchmark_df = benchmark(spark, [(8, item), (8, item), (7, item)])
    report = contamination_report(
        docs_df, find_matches(docs_df, benchmark_df)
    ).collect()
    flagged = (True, 2, 7, 1.0)
    clean = (False, 0, None, None)
    expected = [
        (1, *flagged),
        (1, *flagged),
        (None, *flagged),
        (2, *clean),
        (3, *clean),
    ]
    assert Counter(map(tuple, report)) == Counter(expected)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and set(collect_by_id(clean_df)) == {
        2,
        3,
    }
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 5
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0


@pytest.mark.parametrize("pass_shingles", [10_000, 40])
def test_decontaminate_filters_rows_by_text_without_join(spark, pass_shingles):
    rng = random.Random(8)
    items = [generate_text(rng, 20) for _ in range(6)]
    clean_rows = [
        (1, generate_text(rng, 120_000)),
        (None, generate_text(rng, 30)),
        (None, None),
        (2, ""),
    ]
    contaminated_rows = [
        (doc_id, f"{generate_text(rng, 9)} {item}")
        for doc_id in (1, None)
        for item in items
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows).coalesce(1)
    clean_df = decontaminate(
        docs_df, benchmark(spark, list(enumerate(items))), MatchConfig(), pass_shingles
    )
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)
    assert "Exchange" not in get_physical_plan(clean_df)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    docs_df, items = (
        queries.read_table(spark, sample_dir, t) for t in ("documents", "benchmark")
    )
    items = [row.text for row in items.collect()]
    expected = {
        doc.doc_id
        for doc in docs_df.collect()
        if any(item in doc.text for item in items)
    }
    flagged = collect_by_id(
        queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
    )
    assert expected and set(flagged) == expected
