"""Turns raw documents into training tokens.

Toxic documents, near duplicates and documents that leak a benchmark are dropped, secrets are
redacted, and the rest is encoded. Each stage is written as Parquet and read back by the next.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barwright.llm import bpe, contamination, near_duplicates, secrets, toxicity
from barwright.llm.batches import unique_column_name
from barwright.llm.queries import read_table, get_tokenizer_path, train_toxicity_model
from barwright.session import build_session
from barwright.sources.files import FileSystemClient
from barwright.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir, docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return contamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text has changed."""
    original_col = unique_column_name(docs, "before")
    redacted = secrets.redact_secrets(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token IDs and the text decoded from them."""
    return bpe.encode_texts(
        docs, get_tokenizer_path(), ("doc_id", "lang", "source"), round_trip=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a new subdirectory of ``folder`` (in shared scratch space by default), then
    records its name in a ``STAGE.done`` marker. Pass the ``folder`` of an interrupted run to resume
    it, skipping completed stages.

    Null and empty texts pass every stage and produce no tokens, unless the base rate of toxic
    labels is high enough to classify them as toxic. Duplicate rows that contain words are
    deduplicated. Empty input produces empty output.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    fs = FileSystemClient(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker = f"{folder}/{name}.done"
        attempt_dir = f"{name}-{uuid.uuid4().hex[:8]}"
        if not fs.exists(marker):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{attempt_dir}")
            fs.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(f"{folder}/{fs.read_text(marker)}")
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "inputs", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the stages; name it again to resume")
    args = parser.parse_args()
    tokens = run(build_session("corpus-pipeline"), args.inputs, args.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
