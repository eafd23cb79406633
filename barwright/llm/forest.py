"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the shingle sets of texts.

A signature encodes one path per tree, with one MinHash value per level. Sorting a tree's paths
flattens its prefix trie so that each node is a contiguous range. Two sets with Jaccard similarity
``s`` collide at depth ``d`` with probability ``s ** d``, so shorter prefixes increase recall at
the cost of more false positives.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, octet_length

from barwright.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    split_batches,
    spans,
)
from barwright.llm.words import Hashes, is_visible, mix64, hash_shingles, hash_words

NUM_TREES = 32
MAX_DEPTH = 8

# Each level is labelled with the low 16 bits of its MinHash value. Below this depth, unrelated
# texts in a very large corpus would collide by chance.
MIN_DEPTH = 3
_LABEL_BYTES = 2

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_TREES * MAX_DEPTH + 1, dtype=np.uint64)) | 1
).astype(np.uint32)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return each text's sorted, distinct shingle hashes, lowercasing and splitting on whitespace.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    chunks = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for span in spans(texts):
        words = hash_words(texts[span], is_visible)
        shingles = hash_shingles(words, shingle_words, keep_short=True)
        for text_idx in range(span.stop - span.start):
            shingles.of(text_idx).sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.bounds[:-1][shingles.lengths > 0]] = True
        chunks.append(shingles.values[is_first])
        lengths.append(np.diff(lengths_to_offsets(is_first)[shingles.bounds]))
    return Hashes(np.concatenate(chunks), lengths_to_offsets(np.concatenate(lengths)))


def _minhash_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures, permuting the 32-bit hashes with one odd multiplier per level."""
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    minhashes = np.empty((len(_MULTIPLIERS), len(starts)), np.uint32)
    for multiplier, row in zip(_MULTIPLIERS, minhashes):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    return minhashes.T.astype("<u2", order="C")


def compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's ``doc_id``, size in ``bytes``, shingle-set ``digest`` and ``signature``.

    Texts with no words are dropped.
    """

    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = shingle_sets(batch["text"], shingle_words)
            nonempty_idx = np.flatnonzero(shingles.lengths)
            digests = [
                hashlib.sha256(shingles.of(i)).digest()[:16] for i in nonempty_idx
            ]
            signatures = map(
                bytes,
                _minhash_signatures(shingles.values, shingles.bounds[nonempty_idx]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(nonempty_idx),
                    "bytes": batch["bytes"].take(nonempty_idx),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    docs_with_size = docs.withColumn("bytes", octet_length("text"))
    return docs_with_size.mapInArrow(
        minhash_batches, "doc_id long, bytes int, digest binary, signature binary"
    )


def count_collisions(signatures: Sequence[bytes]) -> np.ndarray:
    """Count the signature pairs that share a node, for each tree and each depth starting at 0."""
    paths = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, NUM_TREES, MAX_DEPTH)
    collisions = np.zeros((NUM_TREES, MAX_DEPTH + 1))
    for tree in range(NUM_TREES):
        trie = paths[np.lexsort(paths[:, tree, ::-1].T), tree]
        common_prefix = np.cumprod(trie[1:] == trie[:-1], axis=1).sum(axis=1)
        for depth in range(MAX_DEPTH + 1):
            sizes = np.diff(
                np.flatnonzero(common_prefix < depth), prepend=-1, append=len(trie) - 1
            )
            collisions[tree, depth] = sizes @ (sizes - 1) / 2
    return collisions


def estimate_recall(depths: np.ndarray, similarity: float) -> float:
    """Return the probability that two sets with this similarity collide in at least one tree."""
    return 1 - np.prod(1 - similarity**depths)


def tune_prefix_depths(
    collisions: np.ndarray, threshold: float, target_recall: float
) -> np.ndarray:
    """Choose each tree's prefix depth from the corpus's :func:`count_collisions` output.

    Starting from full depth, greedily shorten the prefix with the highest recall gain per added
    candidate pair until recall at ``threshold`` reaches ``target_recall``. A tree with a hot node
    caused by boilerplate therefore stays deep while the others are shortened.
    """
    depths = np.full(NUM_TREES, MAX_DEPTH)
    trees = np.arange(NUM_TREES)
    while estimate_recall(depths, threshold) < target_recall:
        min_depth = min(MIN_DEPTH, depths.max() - 1)
        if min_depth < 1:
            raise ValueError(
                f"{NUM_TREES} trees cannot reach {target_recall} at {threshold}"
            )
        next_depths = np.maximum(depths - 1, min_depth)
        gain = np.log1p(-(threshold**depths)) - np.log1p(-(threshold**next_depths))
        cost = collisions[trees, next_depths] - collisions[trees, depths]
        # Assume that collisions too rare to appear in a sample double with each level removed.
        depths[np.argmax(gain / (cost + 2.0 ** (MAX_DEPTH - depths)))] -= 1
    return depths


def nodes(depths: np.ndarray) -> Column:
    """Return an array column with the hash of the node that ``signature`` maps to in each tree."""
    prefix_hashes = (
        f"xxhash64({tree}, substring(signature, {1 + tree * MAX_DEPTH * _LABEL_BYTES}, {size}))"
        for tree, size in enumerate(_LABEL_BYTES * depths)
    )
    return expr(f"array({', '.join(prefix_hashes)})")
