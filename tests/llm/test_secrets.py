"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import queries
from barwright.llm.secrets import FORMAT_RULES, RULES, find_secrets, redact_secrets
from barwright.llm.trigrams import (
    MATCH_ALL,
    candidates,
    build_postings,
    build_trigram_query,
)
from tests.llm.corpora import collect_by_id, documents, uses_python_udf

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
    *FORMAT_RULES,
]
TEXT_FRAGMENTS = [
    *[
        "token",
        "API_KEY",
        "apikey",
        "PassWord",
        "passwd",
        "secret",
        "pass",
        "ſecret",
        "AKIA",
    ],
    *[*"=:'\" \n😀é", " = ", ": ", "abc12", "hunter22", "Q" * 8, "0f" * 6],
    *[
        " ghp_" + "x" * 36,
        " xoxb-" + "1" * 10,
        " sk_live_" + "x" * 16,
        " AIza" + "x" * 35,
    ],
    *[" " + ".".join(["eyJ" + "x" * 8] * 3), "db://me:sesame@host"],
    "Authorization: Bearer " + "x" * 16,
    "\nAAAA\n".join(
        f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END")
    ),
]

ATOMS = st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?!b)"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds("(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}"])),
    max_leaves=8,
)


def brute_force(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.start(group), match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return [(start, *rest) for start, _, *rest in matches]


@settings(deadline=None, max_examples=300)
@given(
    PATTERNS, st.lists(st.lists(st.sampled_from([*"abB ", "abc", "cab"]), max_size=5))
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    for text in map("".join, texts):
        if re.search(pattern, text):
            assert any(
                all(trigram in text.lower() for trigram in clause) for clause in query
            )


def test_builds_expected_trigram_query_from_regex():
    assert build_trigram_query("AKIA[A-Z]+") == {frozenset({"aki", "kia"})}
    assert build_trigram_query(r"ab(c|de)\d+xyz") == {
        frozenset({"abc", "xyz"}),
        frozenset({"abd", "bde", "xyz"}),
    }
    assert build_trigram_query(r"abc\p{L}") == build_trigram_query("abc|d") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_only_documents_on_all_posting_lists_are_candidates(spark):
    postings_df = build_postings(
        documents(spark, ["a TOKEN", "tok ken", "ken oke tok", "akia", None])
    )
    candidates_df = candidates(
        postings_df,
        {"t": build_trigram_query("token"), "a": build_trigram_query("AKIA")},
    )
    assert dict(candidates_df.collect()) == {0: ["t"], 2: ["t"], 3: ["a"]}


def test_spans_match_brute_force_with_and_without_index(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    texts += [
        "token=token: abcdefgh",
        "AKIA" + "Q" * 16,
        "😀 secret=abcdef\n" * 20_000,
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        (None, "token=abcdef"),
        (0, "token=abcdef"),
        (0, "token=abcdef"),
    ]
    docs_df = documents(spark, rows, "secrets", "trigram", "secrets_doc")
    for postings_df in (None, build_postings(docs_df)):
        scanned_df = find_secrets(docs_df, index=postings_df)
        actual = scanned_df.collect()
        assert len(actual) == len(rows) and not uses_python_udf(scanned_df)
        assert all(
            list(map(tuple, row.secrets)) == brute_force(row.text) for row in actual
        )
    assert {span.kind for row in actual for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert (
        not uses_python_udf(build_postings(docs_df))
        and find_secrets(docs_df.limit(0)).count() == 0
    )


def test_redaction_masks_values_and_merges_overlapping_spans(spark):
    expected = {
        f"é token = '{'0f' * 12}' 😀 passwd:hunter22": "é token = '#' 😀 passwd:#",
        f"{'0f' * 12}AKIA{'Q' * 16} end": "# end",
        f"secret=x{'0f' * 12}x{'0f' * 12}x.": "secret=#",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(expected), "secrets")
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.secret_scan(spark, sample_dir))
    base_kinds = ("assign", "access", "hex")
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        spans = [
            f"{kind}:{start}:{end}" for start, kind, _, end in brute_force(doc.text)
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in base_kinds)
        digest = hashlib.sha256(
            ",".join(s for s in spans if s.startswith(base_kinds)).encode()
        )
        assert actual[doc.doc_id][1:] == (*counts, digest.hexdigest(), ",".join(spans))
