"""Queries that run each corpus operator with production settings on a directory of input tables."""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from barwright.llm import (
    bpe,
    contamination,
    licences,
    near_duplicates,
    neighbours,
    secrets,
    sharding,
    toxicity,
    urls,
    warc,
)
from barwright.queries.common import RUN_TIME
from barwright.sources.inputs import read_input
from barwright.sources.scratch import new_scratch_path, checkpoint_to_parquet

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema of its files."""
    return read_input(spark, data_dir, name, declared=False)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the count and closest match."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.contamination_report(
        docs, contamination.find_matches(docs, items)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    classified = urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.parse_rules(URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their most restrictive category."""
    matches = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return matches.withColumn("licences", array_join("licences", ","))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, train_toxicity_model(spark, data_dir, docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "toxic_loglik",
        "ordinary_loglik",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokens = bpe.encode_texts(
        docs, get_tokenizer_path(tokenizer_dir), packed=True, round_trip=True
    )
    return tokens.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Write documents to shuffled shards of equal row counts and return per-record metadata."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), num_shards
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write pages to WARC, read them back, and return each page's record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, new_scratch_path(spark, "warc"), run_time)
    )
    metadata = records.select(
        "record_id",
        "record_type",
        "refers_to",
        warc.page_id().alias("page_id"),
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    resolved = warc.resolve_revisits(
        checkpoint_to_parquet(metadata, "records"), ["page_id", "bytes", "digest"]
    )
    return resolved.selectExpr(
        "page_id",
        "coalesce(bytes, original.bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
