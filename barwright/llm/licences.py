"""Detect licences by the digest of their normalized text, using built-in Spark functions.

Texts match if they differ only in case, punctuation, layout, list numbers, copyright lines
and equivalent spellings. Any other change, such as an added "not", produces a different digest.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from barwright.llm.batches import sanitize_text
from barwright.llm.licence_texts import CATEGORIES, iter_known_texts
from barwright.operators.skew import broadcast_if_small

# Maps variant spellings of word stems to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# (preceding word, variant, canonical form). The second rule stops "a GPL" from matching "AGPL".
PHRASES = (("copyright", "owner", "holder"), ("under", r"an?\b", "the"))

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright:?\h*(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)\h*[0-9]{4})[^\n]*"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved\.?\h*$)?"
)
_LIST_NUMBER_PATTERN = r"\(?[0-9]{1,2}[.)](?=\h)"
_IGNORED_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, numbers and line breaks, with canonical spellings."""
    text = regexp_replace(lower(text), r"\r\n?", "\n")
    text = replace(regexp_replace(text, _IGNORED_PATTERN, ""), lit("&"), lit(" and "))
    for variant, canonical in SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    for prefix, variant, canonical in PHRASES:
        text = regexp_replace(
            text, rf"({prefix}[^\p{{L}}\p{{N}}]+){variant}", f"$1{canonical}"
        )
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n"), lit("")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with ``licence``, ``category`` and ``text`` per variant."""
    entries = from_json(
        lit(json.dumps(list(iter_known_texts()))), "array<array<string>>"
    )
    entries_df = spark.range(1, numPartitions=1).select(explode(entries).alias("entry"))
    return entries_df.selectExpr(
        "entry[0] AS licence", "entry[1] AS category", "entry[2] AS text"
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full ``text``, and each of its paragraphs and lines, against a catalogue.

    ``catalogue`` defaults to :func:`known_licences` and must have the same columns. For each
    document, return the ``text_digest`` of its normalized text, the ``text_licence`` matching the
    full text, all ``licences`` matched at any of the three levels, and their most restrictive
    ``category``, or ``unknown``. If several licences have the same text, all are listed and the
    first in sort order is used as ``text_licence``.

    Null text is treated as empty and matches nothing. Rows with the same ``doc_id`` (including
    null) and normalized text are deduplicated. Other columns are ignored, and no text is shuffled.
    """
    if catalogue is None:
        catalogue = known_licences(docs.sparkSession)
    lines = normalize_lines(sanitize_text())
    lookup = catalogue.select(
        "licence", "category", _digest(lines).alias("digest")
    ).distinct()
    lookup = broadcast_if_small(lookup).filter(col("digest") != _digest(lit("")))

    segments = array_union(split("lines", r"\n{2,}"), split("lines", "\n"))
    digests = (
        docs.select("doc_id", lines.alias("lines"))
        .withColumn("text_digest", _digest(col("lines")))
        .select("doc_id", "text_digest", posexplode(concat(array("lines"), segments)))
        .withColumns({"is_whole": col("pos") == 0, "digest": _digest(col("col"))})
    )
    matches = digests.join(lookup, "digest", "left").filter(
        "is_whole OR licence IS NOT NULL"
    )
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    strictest_category = F.max(struct(category_rank, "category"))["category"]
    return matches.groupBy("doc_id", "text_digest").agg(
        F.min(when(col("is_whole"), col("licence"))).alias("text_licence"),
        sort_array(collect_set("licence")).alias("licences"),
        coalesce(strictest_category, lit("unknown")).alias("category"),
    )
