from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.batches import bounded_sample, spans
from barwright.llm.words import is_visible, is_wordlike, hash_shingles, hash_words

TEXTS = st.lists(
    st.text("ab É字😀,\n\0\xa0", max_size=40) | st.text(max_size=20), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([is_visible, is_wordlike]), st.sampled_from([None, 2]))
def test_hashes_are_equal_iff_words_are_equal(texts, is_word_char, stem_length):
    array = pa.array(["skipped", *texts])[1:]
    hashed, seen = hash_words(array, is_word_char, stem_length), set()
    for i, text in enumerate(pc.utf8_lower(array).to_pylist()):
        words = [
            "".join(chars)[:stem_length]
            for is_word, chars in groupby(text, is_word_char)
            if is_word
        ]
        seen |= set(zip(words, hashed.of(i).tolist(), strict=True))
    assert len(seen) == len(dict(seen)) == len({word_hash for _, word_hash in seen})


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


def test_shingles_respect_word_order_and_document_boundaries():
    words = hash_words(pa.array(["a b c d", "", "b c d", "d c b", "a b"]))
    shingles = hash_shingles(words, 3)
    assert shingles.lengths.tolist() == [2, 0, 1, 1, 0]
    assert shingles.of(0)[1] == shingles.of(2)[0] != shingles.of(3)[0]
    assert hash_shingles(words, 3, keep_short=True).lengths.tolist() == [2, 0, 1, 1, 1]


def test_oversized_text_gets_its_own_span():
    batch_spans = spans(pa.array(["ab", "cd", "efghij", "", "k"]), max_bytes=4)
    assert [(span.start, span.stop) for span in batch_spans] == [(0, 2), (2, 3), (3, 5)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 900, 1, n), 50, 900, "id") for n in (1, 5)
    )
    assert first.collect() == second.collect() and first.count() == 50
    assert bounded_sample(spark.range(20), 50, 20, "id").count() == 20
