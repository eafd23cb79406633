"""Detects and redacts credentials using built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigrams, such as a plain run of hex digits, scans every document.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    get,
    greatest,
    ifnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from barwright.llm import trigrams
from barwright.llm.batches import unique_column_name, sanitize_text
from barwright.operators.skew import broadcast_if_small


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret, using leftmost non-overlapping regex matches.

    ``pattern`` must never match an empty string. ``value_group`` captures the secret value and
    must end where the match ends. A match whose value is shorter than ``min_length`` is dropped,
    and the text it consumed is not rescanned.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials identified by a documented prefix or delimiters.
FORMAT_RULES = (
    SecretRule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([\w.~+/-]{16,}=*)", value_group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})(?=@)", value_group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets in each full ``text``, sorted by start offset, then rule order.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match, and the
    ``value_start`` of its value. Offsets are zero-based code points. Different kinds may overlap.
    ``index`` is the stored output of :func:`trigrams.build_postings` for these documents; if it is
    omitted, the required postings are built on the fly.

    Null or empty text has no secrets. Each input row produces one output row, even if its
    ``doc_id`` is null or duplicated. An existing column named by ``output`` is overwritten.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("rules must be given, each with a kind of its own")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    join_key = unique_column_name(docs, f"{output}_doc")
    kinds_col = unique_column_name(docs, f"{output}_kinds")
    if index_queries:
        index = trigrams.build_postings(docs) if index is None else index
        candidates = broadcast_if_small(
            trigrams.candidates(index, index_queries).toDF(join_key, kinds_col)
        )
        docs = docs.join(candidates, col("doc_id").eqNullSafe(col(join_key)), "left")

    def get_search_text(rule: SecretRule) -> Column:
        is_candidate = (
            array_contains(kinds_col, rule.kind)
            if rule.kind in index_queries
            else lit(True)
        )
        return when(is_candidate, sanitize_text()).otherwise("")

    matches = concat(
        *(
            _find_rule_matches(get_search_text(rule), rule, order)
            for order, rule in enumerate(rules)
        )
    )
    secrets = transform(sort_array(matches), lambda match: match.dropFields("order"))
    return docs.withColumn(output, secrets).drop(join_key, kinds_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret value in ``text`` with ``mask``, keeping all rows.

    Overlapping or adjacent secrets share one mask. Text that is null or has no secrets is unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    value_spans = transform(
        secrets_col, lambda secret: struct(secret["value_start"], secret["end"])
    )
    spans = sort_array(value_spans.cast("array<struct<start: long, end: long>>"))
    masked = _let(
        lambda text, spans: _mask_spans(text, spans, mask), sanitize_text(), spans
    )
    text = when(F.size(secrets_col) > 0, masked).otherwise(col("text"))
    return (
        find_secrets(docs, rules, output=secrets_col)
        .withColumn("text", text)
        .drop(secrets_col)
    )


def _find_rule_matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Find a rule's matches. Spark reports no offsets, so derive them from match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: length(s).cast("long"))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_match_struct(match: Column) -> Column:
        return struct(
            (match["end"] - match["size"]).alias("start"),
            lit(order).alias("order"),
            lit(rule.kind).alias("kind"),
            (match["end"] - match["value"]).alias("value_start"),
            match["end"].alias("end"),
        )

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_scan(
            zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size),
            lambda a, b: a + b,
        )
        value_lengths = (
            get_group_lengths(rule.value_group) if rule.value_group else match_lengths
        )
        matches = arrays_zip(
            match_lengths.alias("size"), value_lengths.alias("value"), ends.alias("end")
        )
        valid_matches = F.filter(
            matches, lambda match: match["value"] >= rule.min_length
        )
        return when(
            F.size(match_lengths) > 0, transform(valid_matches, build_match_struct)
        ).otherwise(array())

    return _let(locate_matches, get_group_lengths(0))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap_text = substring(text, prev_end + 1, span["start"] - prev_end)
            return when(
                (i == 0) | (span["start"] > prev_end), concat(gap_text, lit(mask))
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return _let(build_masked_text, _prefix_scan(spans["end"], greatest))


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, ifnull(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(F.size(values) + 1)))
        return aggregate(exponents, values, scan_step)

    return _let(scan, numbers)


def _let(body: Callable[..., Column], value: Column, *other_values: Column) -> Column:
    """Return ``body(value, ...)``, evaluating each value once even if a lambda references it."""

    def bind(first: Column) -> Column:
        return (
            _let(lambda *rest: body(first, *rest), *other_values)
            if other_values
            else body(first)
        )

    return transform(array(value), bind)[0]
