import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm import bpe, queries
from tests.llm.corpora import collect_by_id, documents, get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85　.,!?'_-01aAbeéİıΣßª字😀́\0",
    "'s",
    "'LL",
    "the",
    "ing",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "ΟΔΟΣ"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()
)


def vocabulary(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    tokenizer_json = vocabulary(request.param).read_text(encoding="utf-8")
    return bpe.ArrowTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(seq, False) for seq in expected
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_matches_reference_tokenizer_on_arbitrary_text(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_merges_match_reference_around_short_word_limit(pair, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 0)
    for size in (1, 2, 63, 64, 65, 20_001):
        assert_tokenizers_match(
            pair, [(unit * size)[:size] for unit in ("a", "ha", "thereisno", "=", "é")]
        )


def test_decode_skips_unknown_and_null_ids(pair):
    tokenizer, reference = pair
    ids = pa.array([[300, None, 10**6, -1, 400], []], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [reference.decode([300, 400]), ""]


@pytest.mark.parametrize(
    "part, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(part, change):
    config = json.loads(vocabulary("byte_bpe_50k.json").read_bytes())
    config[part] |= change
    with pytest.raises(ValueError):
        bpe.ArrowTokenizer(json.dumps(config))


def test_byte_level_bpe_round_trip_is_lossless(spark):
    vocab_path = str(vocabulary("byte_bpe_50k.json"))
    texts = ["Grüße,  世界\n", "", None, "word " * 200_000]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x")], "n_tokens", "decoded"
    )
    encoded_df = bpe.encode_texts(
        docs_df, vocab_path, keep=["doc_id", "text", "n_tokens", "decoded"]
    )
    rows = bpe.decode_tokens(encoded_df, vocab_path).collect()
    assert len(rows) == 6 and "Exchange" not in get_physical_plan(encoded_df)
    assert all(
        (row.text or "", row.n_tokens) == (row.decoded, len(row.token_ids))
        for row in rows
    )
    assert bpe.encode_texts(docs_df.limit(0), vocab_path).count() == 0


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(queries.get_tokenizer_path())
    actual = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert tuple(actual.pop(doc.doc_id)) == (doc.doc_id, len(ids), *digests)
    assert not actual
