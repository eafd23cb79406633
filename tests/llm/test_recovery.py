"""Test that file writes are idempotent when tasks fail partway through and are retried."""

from datetime import UTC, datetime

from pyspark import TaskContext

from barwright.llm import warc
from barwright.llm.sharding import shuffle_into_shards, write_shards


def fail_first_attempts(df):
    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_write_shards_is_idempotent_under_task_retries(spark, tmp_path):
    docs_df = spark.range(0, 500, 1, 2).selectExpr(
        "id AS doc_id", "string(id % 7) AS text"
    )
    written_df = write_shards(
        fail_first_attempts(docs_df), f"{tmp_path}/shards", 3, bucket_bytes=9_000
    )
    assert sorted(written_df.collect()) == sorted(
        shuffle_into_shards(docs_df, 3, bucket_bytes=9_000).collect()
    )


def test_pages_are_archived_exactly_once_under_task_retries(spark, configure, tmp_path):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    html_expr = "repeat(string(id % 100), 2000) AS html"
    pages_df = spark.range(0, 500, 1, 2).selectExpr(
        "id AS page_id", "'about:blank' AS url", html_expr
    )
    archive_dir = f"{tmp_path}/archives"
    now = datetime.now(UTC)
    records_df = warc.read_archives(
        warc.write_archives(fail_first_attempts(pages_df), archive_dir, now)
    )
    actual = sorted(records_df.select(warc.page_id(), "record_type").collect())
    assert actual == [(n, "response" if n < 100 else "revisit") for n in range(500)]
