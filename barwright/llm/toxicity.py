"""Scores toxicity by the per-word log-likelihood ratio of toxic and ordinary language models.

The models come from :mod:`kneser_ney`. Logistic calibration converts the difference between their
length-normalised log-likelihoods into a probability. The text is the only input feature.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from barwright.llm.batches import (
    bounded_sample,
    select_id_and_text,
    broadcast_model,
    spans,
    unique_column_name,
    sanitize_text,
)
from barwright.llm.kneser_ney import (
    CLASSES,
    ClassLanguageModels,
    count_ngrams,
    build_key_filters,
    compute_model_terms,
)
from barwright.operators.skew import broadcast_if_small
from barwright.sources.scratch import checkpoint_to_parquet

THRESHOLD = 0.3

# Maximum number of labelled training documents. Also bounds the size of the label broadcast.
MAX_EXAMPLES = 1_000_000

# Maximum unigram terms, and separately bigram terms, in memory per scoring task. The rest are joined.
MAX_ENTRIES = 200_000

# An n-gram that is equally likely in both classes reaches this G statistic about once in 40,000.
MIN_G_STATISTIC = 17.5

# An n-gram seen in only one context is learned if it is in this many toxic texts and no ordinary ones.
MIN_COPIES = 5


class ToxicityModel(NamedTuple):
    """The language models, their calibration parameters, and the fraction of toxic examples.

    ``further_terms`` holds any overflow terms that exceed the per-task limit.
    """

    language_models: ClassLanguageModels
    further_terms: DataFrame | None
    slope: float
    intercept: float
    base_rate: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    min_g_statistic: float = MIN_G_STATISTIC,
) -> ToxicityModel:
    """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    If there are more than ``max_examples`` labels, they are sampled by a hash of ``doc_id``. Null
    labels and IDs are ignored, and conflicting labels resolve to 1. Unless both classes are
    present, every text scores the base rate, which is 0 for an empty training set.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(int(toxic) = 1) AS toxic")
    )
    sample = checkpoint_to_parquet(
        bounded_sample(valid_labels, max_examples, valid_labels.count(), "doc_id"),
        "labels",
    )
    examples = select_id_and_text(docs).join(broadcast(sample), "doc_id")
    base_rate, toxic_byte_fraction, *class_counts = examples.selectExpr(
        "coalesce(avg(double(toxic)), 0)",
        "(coalesce(sum(int(toxic) * octet_length(text)), 0) + 1)"
        " / (coalesce(sum(octet_length(text)), 0) + 2)",
        "count_if(NOT toxic)",
        "count_if(toxic)",
    ).first()

    counts = count_ngrams(
        examples, (base_rate, toxic_byte_fraction), min_g_statistic, MIN_COPIES
    )
    terms, oov_terms = compute_model_terms(
        checkpoint_to_parquet(counts, "expressions"),
        class_counts,
        min_g_statistic,
        MIN_COPIES,
    )
    models, overflow_terms = _split_model_terms(terms, oov_terms, max_entries)
    if base_rate in (0, 1):
        return ToxicityModel(
            models, overflow_terms, 0.0, np.inf if base_rate else -np.inf, base_rate
        )

    likelihoods = _with_likelihoods(examples, "fit", models, overflow_terms)
    # A filter on `fit` would be pushed down below the join, causing every document to be scored.
    log_ratio = expr(
        "if(fit.has_words, round(fit.toxic - fit.ordinary, 4), NULL) AS ratio"
    )
    bins = (
        likelihoods.groupBy(log_ratio)
        .agg(count_if("toxic"), count("*"))
        .toArrow()
        .drop_null()
    )
    columns = (column.to_numpy() for column in bins.sort_by("ratio").columns)
    return ToxicityModel(
        models, overflow_terms, *_fit_platt_scaling(*columns), base_rate
    )


def _split_model_terms(
    terms: DataFrame, oov_terms: np.ndarray, max_entries: int
) -> tuple[ClassLanguageModels, DataFrame | None]:
    """Return in-memory models of the most frequent terms, and a DataFrame of the rest, if any."""
    unigrams, bigrams = (
        terms.filter(predicate).orderBy(desc("uses"), "key").limit(max_entries)
        for predicate in ("kind IN ('stem', 'word')", "kind IN ('context', 'pair')")
    )
    top_terms = checkpoint_to_parquet(
        unigrams.union(bigrams).select("key", *CLASSES), "terms"
    )
    overflow_terms = checkpoint_to_parquet(
        terms.join(broadcast(top_terms), "key", "left_anti").drop("uses"), "terms"
    )
    overflow_filters = build_key_filters(overflow_terms)
    models = ClassLanguageModels(top_terms.toArrow(), oov_terms, overflow_filters)
    return models, (
        broadcast_if_small(overflow_terms.drop("kind")) if overflow_filters else None
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, toxic_counts: np.ndarray, doc_counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep the fit finite on separable data."""
    positives = toxic_counts.sum()
    negatives = (doc_counts - toxic_counts).sum()
    targets = toxic_counts * (positives + 1) / (positives + 2) + (
        doc_counts - toxic_counts
    ) / (negatives + 2)
    design = np.column_stack([log_ratios, np.ones(len(log_ratios))])

    def loss(coefs: np.ndarray) -> float:
        return doc_counts @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (
            doc_counts * probs * (1 - probs)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - doc_counts * probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    return float(coefs[0]), float(coefs[1])


def _compute_likelihoods(docs: DataFrame, models: ClassLanguageModels) -> Column:
    load_models = broadcast_model(docs.sparkSession, models)

    @arrow_udf("ordinary double, toxic double, n_words long, pending array<long>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_models = load_models()
        for texts in batches:
            yield pa.concat_arrays(
                [loaded_models.log_likelihoods(texts[span]) for span in spans(texts)]
            )

    return score_batches(sanitize_text())


def _average_per_word(sums: Column) -> Column:
    means = (
        (sums[name] / greatest(sums["n_words"], lit(1))).alias(name) for name in CLASSES
    )
    return struct(*means, (sums["n_words"] > 0).alias("has_words"))


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def _compute_likelihoods_by_join(
    docs: DataFrame, models: ClassLanguageModels, overflow_terms: DataFrame
) -> DataFrame:
    """Return each distinct text's ``digest`` and likelihoods (``fit``), joining in overflow terms.

    Duplicate texts scale the sums and the word count equally, so per-word averages are unaffected.
    """
    fields = (*CLASSES, "n_words")
    partial_sums = docs.select(
        _text_digest().alias("digest"), _compute_likelihoods(docs, models).alias("sums")
    )
    pending_keys = partial_sums.select("digest", "sums.*").select(
        "*", posexplode_outer("pending")
    )
    pending_keys = pending_keys.selectExpr(
        "digest",
        "col AS key",
        *(f"if(pos > 0, NULL, {name}) AS held_{name}" for name in fields),
    )
    totals = (
        pending_keys.join(overflow_terms, "key", "left")
        .groupBy("digest")
        .agg(
            *(
                expr(f"sum(held_{name}) + coalesce(sum({name}), 0) AS {name}")
                for name in CLASSES
            ),
            F.sum("held_n_words").alias("n_words"),
        )
    )
    return totals.select("digest", _average_per_word(struct(*fields)).alias("fit"))


def _with_likelihoods(
    docs: DataFrame,
    output_col: str,
    models: ClassLanguageModels,
    overflow_terms: DataFrame | None,
) -> DataFrame:
    if overflow_terms is None:
        sums = docs.withColumn(output_col, _compute_likelihoods(docs, models))
        return sums.withColumn(output_col, _average_per_word(col(output_col)))
    join_key = unique_column_name(docs, "digest")
    likelihoods = broadcast_if_small(
        _compute_likelihoods_by_join(docs, models, overflow_terms).toDF(
            join_key, output_col
        )
    )
    return (
        docs.withColumn(join_key, _text_digest())
        .join(likelihoods, join_key, "left")
        .drop(join_key)
    )


def _calibrated_score(model: ToxicityModel, loglik: Column) -> Column:
    log_odds = model.slope * (loglik["toxic"] - loglik["ordinary"]) + model.intercept
    return when(loglik["has_words"], 1 / (1 + exp(-log_odds))).otherwise(
        model.base_rate
    )


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= threshold``.

    Also adds the per-word log-likelihoods ``toxic_loglik`` and ``ordinary_loglik``. Text that is
    null or has no words scores the base rate. Each input row produces one output row, and existing
    columns with these four names are overwritten. No shuffle is needed unless the model has
    ``further_terms``.
    """
    loglik_col = unique_column_name(docs, "fit")
    loglik = col(loglik_col)
    return (
        _with_likelihoods(docs, loglik_col, model.language_models, model.further_terms)
        .withColumn("score", _calibrated_score(model, loglik))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .withColumns(
            {f"{class_name}_loglik": loglik[class_name] for class_name in CLASSES}
        )
        .drop(loglik_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, unchanged."""
    if model.further_terms is None:
        loglik = _average_per_word(_compute_likelihoods(docs, model.language_models))
        return docs.filter(_calibrated_score(model, loglik) < threshold)
    join_key = unique_column_name(docs, "digest")
    likelihoods = _compute_likelihoods_by_join(
        docs, model.language_models, model.further_terms
    )
    toxic_digests = likelihoods.filter(
        _calibrated_score(model, col("fit")) >= threshold
    ).select(col("digest").alias(join_key))
    return docs.join(
        broadcast_if_small(toxic_digests), _text_digest() == col(join_key), "left_anti"
    )
