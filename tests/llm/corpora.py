"""Helpers for building small synthetic test corpora and inspecting results."""

import random

from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa zé ño".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] += rng.choice("xyq")
    return " ".join(words)


def documents(spark, texts, *extra_cols):
    """Build a documents DataFrame from texts or (doc_id, text) pairs.

    Adds a placeholder column for each name in ``extra_cols`` to test column name collisions.
    """
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.withColumns(
        {name: lit("extra") for name in (*extra_cols, "odd.name")}
    )


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
