"""Allows or blocks URLs using a broadcast trie of reversed host labels and path segments."""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from barwright.llm.batches import broadcast_model, unique_column_name, sanitize_text
from barwright.sources.scratch import checkpoint

Verdict = Literal["allow", "block"]

# Maximum number of rules plus edges in a broadcast trie. Each uses about 250 bytes of task memory.
MAX_TRIE_SIZE = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""


def parse_rules(lines: Iterable[str]) -> list[UrlRule]:
    """Parse rules from lines such as ``block example.com/ads/``, skipping blank and ``#`` lines."""
    rules = []
    for line in map(str.strip, lines):
        if match := re.fullmatch(r"(allow|block)\s+([^/\s]+)(\S*)", line):
            rules.append(UrlRule(*match.groups()))
        elif line and not line.startswith("#"):
            raise ValueError(f"not a URL rule: {line!r}")
    return rules


class RuleTrie:
    """A trie of URL rules whose lookup cost depends on URL length, not on the number of rules.

    Nodes are integer IDs, with the root at 0. An edge is a host label or a path segment with its
    trailing slash. Each node stores the rules that end there, keyed by the text after their last
    slash.
    """

    def __init__(self, rules: Iterable[UrlRule], max_size: int = MAX_TRIE_SIZE):
        """Consume ``rules`` until the combined rule and edge count reaches ``max_size``."""
        self._edges: dict[tuple[int, str], int] = {}
        self._entries: dict[int, dict[str, tuple[str, Verdict]]] = {}
        for count, rule in enumerate(rules, 1):
            self._add(*rule)
            if count + len(self._edges) >= max_size:
                break

    def _add(self, verdict: Verdict, host: str, path: str) -> None:
        if (
            verdict not in ("allow", "block")
            or not host
            or "/" in host
            or path[:1] not in "/"
        ):
            raise ValueError(f"not a URL rule: {(verdict, host, path)}")
        host = host.translate(_LOWER_CASE)
        *segments, last_segment = path.split("/")
        node = 0
        for edge in [
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = self._edges.setdefault((node, edge), len(self._edges) + 1)
        entries = self._entries.setdefault(node, {})
        if verdict == "block" or last_segment not in entries:
            entries[last_segment] = (host + path, verdict)

    def longest_match(self, host: str, path: str) -> tuple[str, Verdict] | None:
        """Return the text and verdict of the matching rule with the longest host, then path."""
        best_match, node = None, 0
        for label in reversed(host.split(".")):
            if (node := self._edges.get((node, label))) is None:
                break
            best_match = self._along_path(node, path) or best_match
        return best_match

    def _along_path(self, node: int, path: str) -> tuple[str, Verdict] | None:
        best_match = None
        for segment in path.split("/"):
            if entries := self._entries.get(node):
                scan_entries = len(entries) <= len(segment)
                prefixes = (
                    entries
                    if scan_entries
                    else (segment[:end] for end in range(len(segment) + 1))
                )
                matches = [
                    prefix
                    for prefix in prefixes
                    if prefix in entries and segment.startswith(prefix)
                ]
                best_match = entries[max(matches, key=len)] if matches else best_match
            if (node := self._edges.get((node, f"{segment}/"))) is None:
                break
        return best_match


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: Verdict = "allow",
    bare_hosts: bool = False,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://`` and has its ASCII letters lower-cased; ``bare_hosts`` also
    strips any userinfo, port and trailing dot. The longest matching rule applies, compared by host
    first, and block overrides allow on a tie. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Each input row produces one
    output row, with no shuffle, and existing columns with these four names are overwritten. Rule
    sets that exceed ``max_trie_size`` are split across multiple tries, each applied in its own pass.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if bare_hosts:
        host = regexp_replace(host, _USERINFO_AND_PORT_PATTERN, "")
    match_col = unique_column_name(pages, "decision")
    remaining_rules = iter(rules)
    classified = pages.withColumns({"host": host, "path": path})
    classified = classified.withColumn(
        match_col, _match_rule(pages, RuleTrie(remaining_rules, max_trie_size))
    )
    for rule in remaining_rules:
        match = _match_rule(
            pages, RuleTrie(chain([rule], remaining_rules), max_trie_size)
        )
        best_match = when(
            _precedence(match) > _precedence(col(match_col)), match
        ).otherwise(col(match_col))
        classified = checkpoint(classified).withColumn(match_col, best_match)
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return classified.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _match_rule(pages: DataFrame, trie: RuleTrie) -> Column:
    load_trie = broadcast_model(pages.sparkSession, trie)

    @arrow_udf("rule string, verdict string")
    def look_up_rules(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        loaded_trie = load_trie()
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        for hosts, paths in batches:
            matches = map(
                loaded_trie.longest_match, hosts.to_pylist(), paths.to_pylist()
            )
            yield pa.array([match or (None, None) for match in matches], result_type)

    return look_up_rules("host", "path")


def _precedence(match: Column) -> Column:
    host_length = length(substring_index(match["rule"], "/", 1))
    return struct(host_length, length(match["rule"]), match["verdict"] == "block")
