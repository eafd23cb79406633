"""A trigram inverted index that prefilters documents for regular expression search.

Each regex is compiled to a Boolean query over trigrams that every matching text must satisfy (Cox,
"Regular Expression Matching with a Trigram Index", 2012). Trigrams are lower-cased, so one index
supports both case-sensitive and case-insensitive patterns. No Python runs on the executors.
"""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    lit,
    lower,
    size,
    when,
)

from barwright.llm.batches import sanitize_text

# A text satisfies a query if it contains every trigram of at least one alternative (an OR of ANDs).
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

# Subpatterns with more alternatives are omitted from the query, which never causes false negatives.
_MAX_ALTERNATIVES = 8
_MAX_QUERY_ALTERNATIVES = 64

_SEGMENT_BYTES = 1024

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)

# Spark and Python differ on nested character classes, class intersections, \v and the u and x flags.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*[ux]")


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every match satisfies, or ``MATCH_ALL`` if no required trigram is known."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a node sequence. Trigrams can span nodes that expand to few literals."""
    query, run = MATCH_ALL, {""}
    for node in nodes:
        literals = _spellings([node])
        if literals is None:
            query = _and_queries(
                _and_queries(query, _alternatives_query(run)), _subpattern_query(*node)
            )
            run = {""}
        elif (extended_run := _concat_alternatives(run, literals)) is None:
            query = _and_queries(query, _alternatives_query(run))
            run = literals
        else:
            run = extended_run
    return _and_queries(query, _alternatives_query(run))


def _subpattern_query(op, value) -> TrigramQuery:
    if op is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if op is syntax.BRANCH:
        return _simplify_query(
            {clause for branch in value[1] for clause in _sequence_query(branch)}
        )
    if op in _REPEAT_OPS and value[0] > 0:
        return _sequence_query(value[2])
    return MATCH_ALL


def _spellings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return every ASCII string the nodes can match, lower-cased, or None if there are too many."""
    strings = {""}
    for op, value in nodes:
        if op is syntax.LITERAL and value < 128:
            alternatives = [{chr(value).lower()}]
        elif op in _ZERO_WIDTH_OPS:
            alternatives = [{""}]
        elif op is syntax.IN:
            alternatives = [_spellings([member]) for member in value]
        elif op is syntax.SUBPATTERN:
            alternatives = [_spellings(value[-1])]
        elif op is syntax.BRANCH:
            alternatives = [_spellings(branch) for branch in value[1]]
        elif op in _REPEAT_OPS and value[1] <= _MAX_ALTERNATIVES:
            min_repeats, max_repeats, body = value
            alternatives = [
                _spellings(list(body) * repeats)
                for repeats in range(min_repeats, max_repeats + 1)
            ]
        else:
            return None
        if (
            None in alternatives
            or (strings := _concat_alternatives(strings, set().union(*alternatives)))
            is None
        ):
            return None
    return strings


def _concat_alternatives(prefixes: set[str], suffixes: set[str]) -> set[str] | None:
    concatenated = {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return concatenated if len(concatenated) <= _MAX_ALTERNATIVES else None


def _alternatives_query(strings: set[str]) -> TrigramQuery:
    return _simplify_query(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    if len(left) * len(right) > _MAX_QUERY_ALTERNATIVES:
        return max(left, right, key=lambda query: min(map(len, query)))
    return _simplify_query(
        {left_clause | right_clause for left_clause in left for right_clause in right}
    )


def _simplify_query(clauses: set[frozenset[str]]) -> TrigramQuery:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the index: one (``trigram``, ``doc_id``) row per three-byte window of each full text.

    Store the deduplicated rows to search a corpus repeatedly. If the result is queried directly,
    the scan outputs only the posting lists that the queries reference.
    """
    texts = docs.select("doc_id", lower(sanitize_text()).cast("binary").alias("bytes"))
    # Split into overlapping segments to keep the exploded rows small, regardless of text length.
    starts_expr = f"sequence(1, greatest(length(bytes) - 2, 1), {_SEGMENT_BYTES})"
    segments_expr = f"transform({starts_expr}, start -> substring(bytes, start, {_SEGMENT_BYTES + 2}))"
    segments = texts.selectExpr("doc_id", f"explode_outer({segments_expr}) AS segment")
    positions = segments.filter("length(segment) >= 3").selectExpr(
        "*", "explode_outer(sequence(1, length(segment) - 2)) AS place"
    )
    return positions.selectExpr(
        "string(substring(segment, place, 3)) AS trigram", "doc_id"
    )


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the matching query names in ``queries``.

    Posting lists are intersected by aggregating them into a bitset per document, so common
    trigrams do not cause partition skew. No query may be ``MATCH_ALL``.
    """
    trigrams = sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
    bit_positions = {trigram: divmod(i, 63) for i, trigram in enumerate(trigrams)}
    word_indices = range(len(trigrams) // 63 + 1)
    bit_index = array_position(lit(trigrams), col("trigram")) - 1
    postings = index.filter(col("trigram").isin(trigrams)).select(
        "doc_id", bit_index.alias("bit")
    )
    agg_template = (
        "bit_or(if(bit DIV 63 = {0}, shiftleft(1L, int(bit % 63)), 0L)) AS held_{0}"
    )
    bitsets = postings.groupBy("doc_id").agg(
        *(expr(agg_template.format(w)) for w in word_indices)
    )

    def contains_all(clause: frozenset[str]) -> Column:
        masks = [
            sum(1 << bit_positions[t][1] for t in clause if bit_positions[t][0] == w)
            for w in word_indices
        ]
        return expr(
            " AND ".join(f"(held_{w} & {m}L) = {m}L" for w, m in enumerate(masks))
        )

    matched_names = (
        when(reduce(operator.or_, map(contains_all, query)), name)
        for name, query in queries.items()
    )
    matches = bitsets.select(
        "doc_id", array_compact(array(*matched_names)).alias("queries")
    )
    return matches.filter(size("queries") > 0)
