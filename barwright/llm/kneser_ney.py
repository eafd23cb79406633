"""Two interpolated Kneser-Ney bigram models, one for ordinary text and one for toxic text.

Each class uses its own discounted counts to the extent that an n-gram's frequency differs
significantly between classes. Rare and non-discriminative n-grams back off to shared continuation
counts, so they affect both likelihoods equally instead of adding noise to the likelihood ratio.

Words are counted and scored unstemmed. Stems form an intermediate backoff level, used for unseen
or rare words to the extent that the word's own counts are consistent with those of its stem.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    tanh,
    when,
)

from barwright.llm.batches import (
    lengths_to_offsets,
    places,
    run_start_mask,
    split_batches,
)
from barwright.llm.words import Hashes, hash_words_and_stems
from barwright.sources.scratch import checkpoint_to_parquet

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75

# Rare words back off to a prefix of this length, so that inflected forms pool their counts.
STEM_LENGTH = 5

# Sentinel IDs for the previous word: start of text, and a wildcard for any word.
_START, ANY_WORD = 0, 1

# Mask for the full-word bits of an ID. If they equal ``ANY_WORD``, the ID denotes a stem.
_WORD_MASK = (1 << 32) - 1

# Bigrams ending in the same word are salted across this many tasks.
_NUM_SALTS = 16

# Counts are shuffled as packed arrays in this many buckets, each aggregated by a single task.
_NUM_BUCKETS = 1_021

# The 32-bit fields stored for each n-gram in a packed row.
_COUNT_FIELDS = ("stem", "uses", "texts", "settings")

# Size of the bitset that tracks the words preceding an n-gram.
_CONTEXT_BITS = 32

# Maximum amount that within-document repeats can add to an n-gram's document frequency.
_MAX_REPEATS = 4

# Fixed-point scale for log probabilities, so that their sums are exact in any order.
_QUANTIZATION_SCALE = 1 << 24

# Size of the per-kind membership filter that tasks receive for terms that are not broadcast.
_FILTER_BITS = 1 << 24

_COUNT_BATCH_BYTES = 4 << 20


def word_ids(texts: pa.Array) -> Hashes:
    """Encode words as IDs, with the stem hash in the high 32 bits and the word hash in the low 32.

    The word hash is greater than both sentinels. The stem hash is 0 for words shorter than a stem.
    """
    words, stems = hash_words_and_stems(texts, STEM_LENGTH)
    ids = stems >> 33 << 32 | np.maximum(words.values >> 33, ANY_WORD + 1)
    return words._replace(values=ids.astype(np.int64))


def _stem_ids(ids: np.ndarray) -> np.ndarray:
    return ids & ~_WORD_MASK | ANY_WORD


def _lag_ids(ids: np.ndarray, words: Hashes) -> np.ndarray:
    lagged = np.roll(ids & _WORD_MASK, 1)
    lagged[words.bounds[:-1][words.lengths > 0]] = _START
    return lagged


def _pack_buckets(
    is_toxic: bool, ngrams: np.ndarray, **counts: np.ndarray
) -> pa.RecordBatch:
    """Pack counts into one row of arrays per bucket. One row per n-gram would be mostly padding."""
    buckets = (
        ((ngrams >> 32) * _NUM_SALTS + ngrams % _NUM_SALTS) % _NUM_BUCKETS
    ).astype(np.int16)
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    fields = {"gram": ngrams} | {
        name: counts[name].astype(np.int32) for name in _COUNT_FIELDS
    }
    list_columns = {
        name: pa.ListArray.from_arrays(lengths_to_offsets(sizes), values[order])
        for name, values in fields.items()
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "toxic": np.full(len(bucket_ids), is_toxic),
            **list_columns,
        }
    )


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        for is_toxic in (False, True):
            words = word_ids(
                batch["text"].filter(np.asarray(batch["toxic"]) == is_toxic)
            )
            word_hashes = words.values & _WORD_MASK
            stems = words.values >> 32
            text_indices = words.owners
            previous = _lag_ids(word_hashes, words)
            # Stems are counted as negative word IDs. Bigrams make up most rows, so omit their stem.
            for ngrams, ngram_stems, left_contexts in (
                (word_hashes << 32 | ANY_WORD, stems, previous),
                (-stems << 32 | ANY_WORD, stems, previous),
                (
                    word_hashes << 32 | previous,
                    np.zeros_like(stems),
                    _lag_ids(previous, words),
                ),
            ):
                order = np.argsort(ngrams, kind="stable")
                is_new_ngram = run_start_mask(ngrams[order])
                starts = np.flatnonzero(is_new_ngram)
                is_first_in_text = is_new_ngram | run_start_mask(text_indices[order])
                context_bits = 1 << left_contexts[order] % _CONTEXT_BITS
                yield _pack_buckets(
                    is_toxic,
                    ngrams[order[starts]],
                    stem=np.maximum.reduceat(ngram_stems[order], starts),
                    uses=np.diff(starts, append=len(order)),
                    texts=np.add.reduceat(is_first_in_text, starts, dtype=np.int64),
                    settings=np.bitwise_or.reduceat(context_bits, starts),
                )


def _sightings(class_name: str) -> Column:
    """Return an n-gram's effective count: its document frequency, capped by distinct left contexts.

    A passage duplicated a thousand times therefore counts once. From the second document on, a few
    within-document repeats also count. These matter when training data is sparse, but counting
    more would make common words in long documents look discriminative.
    """
    doc_freq = col(f"{class_name}_texts")
    repeats = least(
        col(f"{class_name}_uses") - doc_freq, 2 * (doc_freq - 1), lit(_MAX_REPEATS)
    )
    unset_fraction = 1 - bit_count(f"{class_name}_settings") / _CONTEXT_BITS
    return least(
        doc_freq + greatest(repeats, lit(0)), -_CONTEXT_BITS * log(unset_fraction)
    )


def _with_g_statistic(ngrams: DataFrame, toxic_fractions: Sequence[float]) -> DataFrame:
    """Add ``contrast``, the G statistic for effective counts being proportional to class sizes.

    Under the null hypothesis, rare n-grams follow each class's fraction of bytes and common ones
    its fraction of documents. The test therefore uses the value closest to the observed fraction
    within the range of ``toxic_fractions``.
    """
    ngrams = ngrams.withColumns(
        {f"{name}_sightings": _sightings(name) for name in CLASSES}
    )
    observed = [col(f"{name}_sightings") for name in CLASSES]
    expected = col("expected")
    lower = lit(min(toxic_fractions))
    upper = lit(max(toxic_fractions))
    ngrams = ngrams.withColumn(
        "expected", least(greatest(observed[1] / sum(observed), lower), upper)
    )
    terms = (
        when(count > 0, count * log(count / (fraction * sum(observed)))).otherwise(0)
        for count, fraction in zip(observed, (1 - expected, expected))
    )
    return ngrams.withColumn("contrast", 2 * sum(terms))


def count_ngrams(
    examples: DataFrame,
    toxic_fractions: Sequence[float],
    min_contrast: float,
    min_copies: float = np.inf,
) -> DataFrame:
    """Count all words, stems and discriminative bigrams by class, over each full ``text``.

    Each row has the ``word``, the ``previous`` word or ``ANY_WORD``, the G statistic ``contrast``,
    and per-class ``uses`` and ``continuations`` (distinct preceding words, or 0 for a stem).

    Duplicates do not increase the G statistic, so a bigram is also kept if it occurs in no ordinary
    documents and at least ``min_copies`` toxic ones, provided that it would reach ``min_contrast``
    if each of those documents were an independent observation.
    """
    count_schema = ", ".join(f"{name} array<int>" for name in _COUNT_FIELDS)
    packed_counts = examples.select("text", "toxic").mapInArrow(
        _count_batches, f"bucket short, toxic boolean, gram array<long>, {count_schema}"
    )
    word = F.expr("gram >> 32")
    previous = F.expr("gram & 2147483647")
    # Explode n-grams into rows only after repartitioning, to keep the shuffle small.
    ngram_rows = inline(arrays_zip("gram", *_COUNT_FIELDS))
    exploded = (
        packed_counts.repartition("bucket")
        .select("bucket", "toxic", ngram_rows)
        .filter(word != 0)
    )
    unsigned_bits = col("settings").bitwiseAND((1 << _CONTEXT_BITS) - 1)
    exploded = exploded.withColumns(
        {"word": word, "previous": previous, "settings": unsigned_bits}
    )
    agg_funcs = {"uses": "sum", "texts": "sum", "settings": "bit_or"}
    ngrams = exploded.groupBy("word", "bucket", "previous").agg(
        F.max("stem").alias("stem"),
        *(
            F.expr(
                f"{agg_func}(if(toxic = {name == 'toxic'}, {field}, 0)) AS {name}_{field}"
            )
            for name in CLASSES
            for field, agg_func in agg_funcs.items()
        ),
    )
    is_bigram = col("previous") != ANY_WORD
    is_insignificant = F.pow(lit(max(toxic_fractions)), "toxic_texts") > np.exp(
        -min_contrast / 2
    )
    is_toxic_only = (
        (col("ordinary_texts") == 0)
        & (col("toxic_texts") >= min_copies)
        & ~is_insignificant
    )
    keep_bigram = is_bigram & ((col("contrast") >= min_contrast) | is_toxic_only)
    targets = when(keep_bigram, array(lit(ANY_WORD), "previous")).otherwise(
        lit([ANY_WORD])
    )
    contributions = _with_g_statistic(ngrams, toxic_fractions).withColumn(
        "target", explode(targets)
    )
    totals = contributions.groupBy("word", "target").agg(
        F.max("stem").alias("stem"),
        F.expr("sum(if(previous = target, contrast, 0)) AS contrast"),
        *(
            F.expr(f"sum(if(previous = target, {c}_uses, 0)) AS {c}_uses")
            for c in CLASSES
        ),
        *(
            count_if(is_bigram & F.expr(f"{name}_uses > 0")).alias(
                f"{name}_continuations"
            )
            for name in CLASSES
        ),
    )
    ids = F.expr(f"shiftleft(bigint(stem), 32) | greatest(word, {ANY_WORD})")
    return (
        totals.withColumn("word", ids)
        .drop("stem")
        .withColumnRenamed("target", "previous")
    )


def _per_class_columns(**templates: str) -> dict[str, Column]:
    """Build ``CLASS_FIELD`` columns from SQL templates, replacing ``@`` with each class name."""
    return {
        f"{name}_{field}": F.expr(template.replace("@", name))
        for field, template in templates.items()
        for name in CLASSES
    }


def _with_totals(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    totals = df.agg(*aggs.values()).first()
    return df.withColumns(
        {name: lit(float(value)) for name, value in zip(aggs, totals)}
    )


def _with_stem_totals(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    stem_totals = df.groupBy("stem").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return df.join(stem_totals, "stem")


def _estimate_unigrams(counts: DataFrame, min_contrast: float) -> DataFrame:
    """Estimate the per-class probability of each word (``chance``) and of its backoff entry.

    A stem's row represents unseen words with that stem. ``ANY_WORD`` covers all other unseen words.
    """
    unknown_row = counts.sparkSession.range(
        ANY_WORD, ANY_WORD + 1, numPartitions=1
    ).toDF("word")
    words = (
        counts.filter(f"previous = {ANY_WORD}").unionByName(unknown_row, True).fillna(0)
    )
    words = words.withColumns(
        {
            # A word without a stem forms its own group.
            "stem": F.expr(
                f"if(word > {_WORD_MASK}, (word & ~{_WORD_MASK}) | {ANY_WORD}, word)"
            ),
            "seen": F.expr("ordinary_continuations + toxic_continuations"),
            # Probability that the word is equally frequent in both classes: 0.5 at ``min_contrast``.
            "alike": 0.5 + 0.5 * tanh((min_contrast - col("contrast")) / 4),
        }
    )
    class_totals = _per_class_columns(total="greatest(sum(@_continuations), 1)")
    words = _with_totals(words, class_totals | {"total": F.expr("sum(seen + 1)")})
    stem_differs = F.expr(f"max(if(word = stem AND word > {_WORD_MASK}, 1 - alike, 0))")
    stem_fractions = _per_class_columns(
        in_stem="(sum(@_continuations) + 0.5D) / (sum(seen) + 1)"
    )
    words = _with_stem_totals(words, stem_fractions | {"stem_differs": stem_differs})
    words = words.withColumns(
        _per_class_columns(
            own=f"greatest(@_continuations - {DISCOUNT}D, 0) / @_total",
            spare=f"{DISCOUNT}D * least(@_continuations, {DISCOUNT}D) / @_total",
            support="@_continuations * ln(@_in_stem * (ordinary_total + toxic_total) / @_total)",
        )
    )
    # Probability that a word follows its stem's class distribution, adjusted by its own counts.
    stem_weight = F.expr(
        "stem_differs * (1 + tanh((ordinary_support + toxic_support) / 2)) / 2"
    )
    words = words.withColumns(
        {
            "follows": stem_weight,
            "alike": F.expr("if(seen = 0, 1, alike)"),
            "shared": F.expr("(seen + 1) / total"),
        }
    )
    words = words.withColumns(
        _per_class_columns(
            kept="@_own * (1 - alike)",
            to_stem="(@_own * alike + @_spare) * follows",
            to_even="@_own * alike * (1 - follows)",
        )
        | {
            "stem_claim": F.expr("shared * alike * follows"),
            "even_claim": F.expr("shared * alike * (1 - follows)"),
        }
    )
    fields = (
        f"{c}_{field}"
        for c in CLASSES
        for field in ("uses", "kept", "to_stem", "to_even")
    )
    words = words.select("word", "stem", "shared", "stem_claim", "even_claim", *fields)
    rates = _per_class_columns(
        even_rate="coalesce(try_divide(sum(@_to_even), sum(even_claim)), 0)",
        shared_rate="1 - sum(@_kept + @_to_stem + @_to_even)",
    )
    words = _with_totals(checkpoint_to_parquet(words, "words"), rates).withColumns(
        _per_class_columns(
            chance="@_kept + @_even_rate * even_claim + @_shared_rate * shared"
        )
    )
    stem_rate_sql = "coalesce(try_divide(sum(@_to_stem), sum(stem_claim)), 0)"
    unseen_sql = f"sum(if(word = stem, @_chance, 0)) + sum(if(word = stem, stem_claim, 0)) * {stem_rate_sql}"
    words = _with_stem_totals(
        words, _per_class_columns(stem_rate=stem_rate_sql, unseen=unseen_sql)
    )
    output_columns = _per_class_columns(
        uses="@_uses",
        chance="@_chance + @_stem_rate * stem_claim",
        unseen="if(word = stem, NULL, @_unseen)",
    )
    return checkpoint_to_parquet(
        words.withColumns(output_columns).select("word", *output_columns), "unigrams"
    )


def _terms(df: DataFrame, kind_sql: str, key_sql: str, factor_sql: str) -> DataFrame:
    return df.selectExpr(
        f"{kind_sql} AS kind",
        f"{key_sql} AS key",
        "ordinary_uses + toxic_uses AS uses",
        *(
            f"rint(ln({factor_sql.replace('@', c)}) * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE} AS {c}"
            for c in CLASSES
        ),
    )


def compute_model_terms(
    counts: DataFrame, class_sizes: Sequence[int], min_contrast: float, min_copies: int
) -> tuple[DataFrame, np.ndarray]:
    """Return both models' terms and unknown-word log probabilities from :func:`count_ngrams`.

    A word's conditional log probability is that of an unknown word plus one term of each ``kind``:
    ``stem``, ``word``, ``context`` (the previous word) and ``pair`` (the bigram). Each row has a
    term's ``key``, its value for each class and its ``uses``. Missing terms default to 0.

    ``class_sizes`` are the document counts per class. A bigram kept only because of duplicates
    counts as ``min_copies`` occurrences, so one heavily duplicated message cannot dominate the
    toxic model.
    """
    unigrams = _estimate_unigrams(counts, min_contrast)
    is_unknown = col("word") == ANY_WORD
    unknown_probs = (
        unigrams.filter(is_unknown)
        .select(*(f"{name}_chance" for name in CLASSES))
        .first()
    )
    unigrams = unigrams.filter(~is_unknown).fillna(
        {f"{c}_unseen": p for c, p in zip(CLASSES, unknown_probs)}
    )

    word_hash = col("word").bitwiseAND(_WORD_MASK)
    known_words = unigrams.withColumn("word", word_hash).filter(~is_unknown)
    context_counts = known_words.selectExpr(
        "word AS previous", *(f"{c}_uses AS {c}_before" for c in CLASSES)
    )
    start_row = counts.sparkSession.range(1, numPartitions=1).select(
        *map(lit, (_START, *class_sizes))
    )
    excess_count = F.expr(
        f"if(contrast < {min_contrast}, toxic_uses - {min_copies}, 0)"
    )
    bigrams = counts.filter(f"previous != {ANY_WORD}")
    excess_by_context = bigrams.groupBy("previous").agg(
        F.sum(excess_count).alias("surplus")
    )
    context_counts = context_counts.union(start_row).join(excess_by_context, "previous")
    context_counts = context_counts.withColumn(
        "toxic_before", F.expr("toxic_before - surplus")
    )
    bigrams = bigrams.withColumn("toxic_uses", col("toxic_uses") - excess_count).join(
        context_counts, "previous"
    )
    bigrams = bigrams.join(
        known_words.select("word", *(f"{name}_chance" for name in CLASSES)), "word"
    )
    discounted_probs = _per_class_columns(
        direct=f"greatest(@_uses - {DISCOUNT}D, 0) / greatest(@_before, 1)"
    )
    # Most bigrams in duplicated text are benign alone, so cap them: it takes several to score toxic.
    toxic_cap = F.expr(f"if(contrast < {min_contrast}, {min_copies} * toxic_chance, 1)")
    bigrams = bigrams.withColumns(discounted_probs).withColumn(
        "toxic_direct", least("toxic_direct", toxic_cap)
    )
    bigrams = checkpoint_to_parquet(bigrams, "pairs")
    contexts = bigrams.groupBy("previous").agg(
        *(F.expr(f"sum({c}_uses) AS {c}_uses") for c in CLASSES),
        *(F.expr(f"1 - sum({c}_direct) AS {c}_backoff") for c in CLASSES),
    )
    bigrams = bigrams.join(
        contexts.select("previous", *(f"{c}_backoff" for c in CLASSES)), "previous"
    )

    unigram_kind = f"if((word & {_WORD_MASK}) = {ANY_WORD}, 'stem', 'word')"
    bigram_key = "~(shiftleft(word, 32) | previous)"
    terms = (
        _terms(unigrams, unigram_kind, "word", "@_chance / @_unseen")
        .union(_terms(contexts, "'context'", "~previous", "@_backoff"))
        .union(
            _terms(
                bigrams, "'pair'", bigram_key, "1 + @_direct / (@_backoff * @_chance)"
            )
        )
    )
    return (
        terms,
        np.rint(np.log(unknown_probs) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE,
    )


def _keys(previous: np.ndarray, word: np.ndarray) -> dict[str, np.ndarray]:
    bigram = (word & _WORD_MASK) << 32 | previous
    return {
        "stem": _stem_ids(word),
        "word": word,
        "context": ~previous,
        "pair": ~bigram,
    }


def build_key_filters(terms: DataFrame) -> dict[str, np.ndarray]:
    """Build a single-hash Bloom filter for each term kind, which rejects most absent keys."""
    slots = terms.selectExpr(
        "kind", f"int((key ^ (key >> 32)) & {_FILTER_BITS - 1}) AS slot"
    )
    cells = slots.groupBy("kind", F.expr("slot >> 6 AS cell"))
    cells = cells.agg(F.expr("bit_or(shiftleft(1L, slot & 63)) AS bits")).toArrow()
    filters = {}
    for kind in cells["kind"].unique().to_pylist():
        kind_cells = cells.filter(pc.field("kind") == kind)
        filters[kind] = np.zeros(_FILTER_BITS // 64, np.int64)
        filters[kind][kind_cells["cell"].to_numpy()] = kind_cells["bits"].to_numpy()
    return filters


def _might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = (keys ^ keys >> 32) & (_FILTER_BITS - 1)
    return (bitset[slots >> 6] >> (slots & 63) & 1).astype(bool)


class ClassLanguageModels:
    """The ordinary and toxic language models, built from :func:`compute_model_terms` output.

    If ``terms`` is a subset, ``key_filters`` is the :func:`build_key_filters` output for the rest.
    """

    def __init__(
        self,
        terms: pa.Table,
        unknown_log_probs: np.ndarray,
        key_filters: dict[str, np.ndarray],
    ):
        terms = terms.sort_by("key")
        self._keys = terms["key"].to_numpy()
        self._unknown = unknown_log_probs
        self._elsewhere = key_filters
        self._terms = np.array(
            [np.append(terms[name].to_numpy(), 0) for name in CLASSES]
        )

    @property
    def vocabulary(self) -> np.ndarray:
        """Word and stem IDs. Each stem ID represents the unseen words with that stem."""
        return self._keys[self._keys > 0]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        return places(self._keys, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]

    def probabilities(
        self, previous_idx: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return P(word | previous word) for each class. Both arguments are vocabulary indices."""
        ids = np.append(self.vocabulary, ANY_WORD)
        keys = _keys(ids[previous_idx] & _WORD_MASK, ids[word_idx])
        keys["stem"][keys["stem"] == keys["word"]] = ANY_WORD
        log_terms = sum(
            self._terms[:, self._places(kind_keys)] for kind_keys in keys.values()
        )
        return np.exp(self._unknown[:, None] + log_terms)

    def log_likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-class log-likelihood, ``n_words`` and unresolved term keys."""
        words = word_ids(texts)
        scores = np.outer(self._unknown, words.lengths)
        all_text_indices = words.owners
        pending = [np.empty((2, 0), np.int64)]
        bigram_mask = slice(None)
        for kind, keys in _keys(_lag_ids(words.values, words), words.values).items():
            selection = bigram_mask if kind == "pair" else slice(None)
            keys, text_indices = keys[selection], all_text_indices[selection]
            positions = self._places(keys)
            scores += [
                np.bincount(text_indices, row[positions], len(texts))
                for row in self._terms
            ]
            may_exist = positions < len(self._keys)
            if kind in self._elsewhere:
                misses = np.flatnonzero(~may_exist)
                misses = misses[_might_contain(self._elsewhere[kind], keys[misses])]
                pending.append(np.array([text_indices[misses], keys[misses]]))
                may_exist[misses] = True
            if kind == "context":
                bigram_mask = may_exist
        text_indices, keys = np.hstack(pending)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        pending_keys = pa.ListArray.from_arrays(
            offsets, keys[np.argsort(text_indices, kind="stable")]
        )
        return pa.StructArray.from_arrays(
            [*scores, words.lengths, pending_keys], [*CLASSES, "n_words", "pending"]
        )
