import random

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from barwright.llm.queries import get_tokenizer_path
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def write_inputs(spark, input_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows, "lang", "source", "before", "score")
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(10)
    clean = {doc_id: generate_text(rng, 80) for doc_id in range(300)}
    item = generate_text(rng, 30)
    # The toxic term and the password are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 40)} blorgnik {generate_text(rng, 40)}"
        for doc_id in range(300, 350)
    }
    duplicates = {400: clean[1], 401: apply_random_edits(rng, clean[2], 1)}
    contaminated = {500: f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}"}
    edge_cases = {600: "my password = hunter22 is safe", 601: "", 602: None}
    texts = clean | toxic | duplicates | contaminated | edge_cases
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(340)]
    input_dtypes = write_inputs(
        spark, tmp_path, [*texts.items(), (3, clean[3])], labels, [(0, item)]
    )

    output_dir = str(tmp_path / "out")
    tokens_by_id = collect_by_id(corpus_pipeline.run(spark, str(tmp_path), output_dir))
    remaining_ids = set(texts)
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, contaminated, {})
    ):
        remaining_ids -= set(dropped)
        stage_df = spark.read.parquet(f"{output_dir}/{name}-*")
        assert (
            stage_df.dtypes == input_dtypes
            and set(collect_by_id(stage_df)) == remaining_ids
        )
    expected = (clean | edge_cases) | {600: "my password = [REDACTED] is safe"}
    assert (
        stage_df.count() == len(expected)
        and stage_df.filter("n_chars != length(text)").isEmpty()
    )
    reference = Tokenizer.from_file(get_tokenizer_path())
    assert {doc_id: row.token_ids for doc_id, row in tokens_by_id.items()} == {
        doc_id: reference.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in expected.items()
    }

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert (
        collect_by_id(corpus_pipeline.run(spark, str(tmp_path), output_dir))
        == tokens_by_id
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
