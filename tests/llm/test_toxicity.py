import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import queries, toxicity
from barwright.llm.kneser_ney import ANY_WORD, _count_batches, count_ngrams
from tests.llm.corpora import collect_by_id, documents, get_physical_plan, generate_text

# Synthetic insults. The words in "go kwix" are only toxic as a bigram.
INSULTS = ["blorgnik", "Blorgniks!", "snarfhead", "go kwix"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts = random.Random(4), []
    labels = [int(doc_id % 6 == 0) for doc_id in range(1_500)]
    for label in labels:
        words = generate_text(rng, rng.randint(20, 120)).split()
        for phrase in ["go", "kwix ba", *(rng.choices(INSULTS, k=2) if label else [])]:
            words.insert(
                rng.randrange(len(words)), f"{generate_text(rng, 1)}x {phrase}"
            )
        texts.append(" ".join(words))
    docs = documents(spark, texts, "score", "toxic", "fit")
    return (
        docs,
        labels,
        toxicity.fit(docs, make_labels_df(spark, list(enumerate(labels))[:1_100])),
    )


def test_held_out_documents_are_classified(corpus):
    docs, labels, model = corpus
    scored = toxicity.score(docs, model)
    held_out = collect_by_id(scored.filter("doc_id >= 1100"))
    assert (
        np.mean([row.predicted == labels[doc_id] for doc_id, row in held_out.items()])
        > 0.98
    )
    assert "Exchange" not in get_physical_plan(scored)
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert set(collect_by_id(filtered)) == set(
        collect_by_id(scored.filter("predicted = 0"))
    )


def test_scores_depend_on_word_order_and_length_but_not_repetition(spark, corpus):
    model = corpus[2]
    filler = generate_text(random.Random(5), 30)
    texts = [
        f"{filler} go kwix",
        f"{filler} kwix go",
        f"{filler} go kwix " * 5_000,
        None,
        "",
        "?!",
    ]
    scored = collect_by_id(toxicity.score(documents(spark, texts), model))
    assert [scored[doc_id].predicted for doc_id in range(6)] == [1, 0, 1, 0, 0, 0]
    assert scored[2].toxic_loglik == pytest.approx(scored[0].toxic_loglik, abs=0.05)
    assert [scored[doc_id].score for doc_id in (3, 4, 5)] == [
        pytest.approx(184 / 1_100)
    ] * 3


@pytest.mark.parametrize("max_entries", [0, 1, 500])
def test_results_are_unchanged_when_model_exceeds_max_entries(
    spark, corpus, max_entries
):
    docs, labels, baseline_model = corpus
    labels_df = make_labels_df(spark, list(enumerate(labels))[:1_100])
    split_model = toxicity.fit(docs, labels_df, max_entries=max_entries)
    edge_cases = [
        (None, "ba go kwix"),
        (None, "ba go kwix"),
        (1, "ba go kwix"),
        (1, None),
        (2, "?!"),
    ]
    docs = docs.union(documents(spark, edge_cases, "score", "toxic", "fit"))
    for transform in (toxicity.score, toxicity.drop_toxic):
        actual = transform(docs, split_model)
        expected = transform(docs, baseline_model)
        assert actual.columns == expected.columns
        assert (
            not Counter(actual.collect()).items() ^ Counter(expected.collect()).items()
        )


def test_both_models_are_probability_distributions(corpus):
    models = corpus[2].language_models
    word_ids = np.arange(len(models.vocabulary) + 1)
    probs_by_context = models.probabilities(word_ids, np.zeros_like(word_ids))[1]
    contexts = np.flatnonzero(probs_by_context != probs_by_context[-1])
    assert len(contexts)
    for previous in [*contexts, word_ids[-1]]:
        probs = models.probabilities(np.full_like(word_ids, previous), word_ids)
        assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx([1, 1])


def test_continuations_count_distinct_predecessors_and_duplicates_add_no_contrast(
    spark,
):
    rows = [("a x b x a x", False), *[("c x", True)] * 50]
    examples = spark.createDataFrame(rows, "text string, toxic boolean")
    counts = count_ngrams(examples, [0.1], toxicity.MIN_G_STATISTIC).collect()
    assert {row.previous for row in counts} == {ANY_WORD}
    assert max(row.contrast for row in counts) < 5
    assert sorted(row[3:] for row in counts) == [
        (0, 50, 0, 1),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 50, 2, 1),
    ]


def test_ngram_counts_are_packed_losslessly_for_shuffle(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(80_000)]
    batch = pa.record_batch({"text": [" ".join(words)], "toxic": [False]})
    bigrams = set(zip([None, *words], words))
    assert sum(map(len, _count_batches([batch]))) < len(bigrams) / 20

    examples = spark.createDataFrame(pa.table(batch))
    counts = count_ngrams(examples, [0.1], toxicity.MIN_G_STATISTIC).collect()
    word_counts = Counter(words)
    continuations = Counter(word for _, word in bigrams)
    actual = sorted((row.ordinary_uses, row.ordinary_continuations) for row in counts)
    assert actual == sorted(
        (word_counts[word], continuations[word]) for word in word_counts
    )


def test_learns_word_repeated_in_several_documents_but_not_in_only_one(spark):
    rng = random.Random(6)

    def make_text(word, repeats):
        return " ".join(
            f"{generate_text(rng, 80 // repeats)} {word}" for _ in range(repeats)
        )

    toxic_texts = [
        *(make_text("blorgnik", 4) for _ in range(3)),
        make_text("teapot", 4),
    ]
    toxic_texts += [make_text("snarfhead", 4) for _ in range(16)]
    texts = toxic_texts + [generate_text(rng, 84) for _ in range(140)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = toxicity.fit(documents(spark, texts), make_labels_df(spark, labels))
    unseen = documents(
        spark,
        [make_text("blorgnik", 8), make_text("teapot", 8), generate_text(rng, 84)],
    )
    assert [row.predicted for row in toxicity.score(unseen, model).collect()] == [
        1,
        0,
        0,
    ]


def test_only_out_of_vocabulary_words_fall_back_to_stems(spark):
    rng = random.Random(7)

    def make_text(word, repeats):
        return " ".join(
            f"{generate_text(rng, 48 // repeats)} {word}" for _ in range(repeats)
        )

    toxic_texts = [
        make_text(word, 3) for word in ("blorgnik", "snarfhead") for _ in range(20)
    ]
    texts = toxic_texts + [make_text("blorgette", 1) for _ in range(20)]
    texts += [generate_text(rng, 50) for _ in range(260)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = toxicity.fit(documents(spark, texts), make_labels_df(spark, labels))
    unseen = [
        make_text("blorgnik", 3),
        make_text("blorgette", 12),
        make_text("snarfheads", 12),
    ]
    scored = toxicity.score(documents(spark, unseen), model)
    assert [row.predicted for row in scored.collect()] == [1, 0, 1]


@pytest.mark.parametrize("copies", [6, 1_000])
def test_learns_duplicated_message_without_degrading_insult_detection(
    spark, corpus, copies
):
    docs, labels, _ = corpus
    # Synthetic abusive message whose words are harmless in any other order.
    message = generate_text(random.Random(8), 15)
    duplicates = [(doc_id, message) for doc_id in range(2_000, 2_000 + copies)]
    unseen = [(-1, message), (-2, " ".join(reversed(message.split())))]
    docs = docs.union(documents(spark, duplicates + unseen, "score", "toxic", "fit"))
    train_labels = list(enumerate(labels))[:1_100] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    scored = collect_by_id(
        toxicity.score(docs, toxicity.fit(docs, make_labels_df(spark, train_labels)))
    )
    assert (scored[-1].predicted, scored[-2].predicted) == (1, 0)
    assert (
        np.mean([scored[i].predicted == labels[i] for i in range(1_100, 1_500)]) > 0.98
    )


@pytest.mark.parametrize(
    "marks, expected",
    [
        ([], 0),
        ([(0, 0), (1, None), (None, 1)], 0),
        ([(0, 0), (0, 1)], 1),
        ([(2, 1), (3, 0)], 0.5),
    ],
)
def test_insufficient_training_data_falls_back_to_base_rate(spark, marks, expected):
    docs = documents(spark, ["some text", "some text", None, ""])
    model = toxicity.fit(docs, make_labels_df(spark, marks))
    assert [row.score for row in toxicity.score(docs, model).collect()] == [
        expected
    ] * 4
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.predicted, row.toxic) for row in scored.collect()]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 9 * outcomes.count(
        (1, 0)
    ) and true_positives > outcomes.count((0, 1))
