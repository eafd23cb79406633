"""Tests for the table store, landing zone and scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from barwright import schemas
from barwright.plans import loads
from barwright.sources import catalog, scratch
from barwright.sources.catalog import Table
from barwright.sources.files import FileSystemClient
from barwright.sources.landed import FORMAT_OPTIONS, write_deliveries, read_landing_zone
from barwright.sources.store import EmptyOverwriteError, MissingTableError, Store
from tests.builders import RUN_AT, at, companies, make_daily_row, make_df, prices, rows

COUNTS_TABLE = Table("analytics", "counts", key=("name",))


def counts(**values):
    return make_df("name string, value bigint", values.items())


def test_missing_fact_table_reads_as_empty_and_other_missing_tables_raise(store):
    assert store.read(catalog.PRICES).dtypes == prices().dtypes
    assert store.read(catalog.PRICES).isEmpty()
    with pytest.raises(MissingTableError):
        store.read(catalog.INDICATORS)


def test_overwrite_from_same_table_preserves_reader_snapshot(store):
    store.replace(COUNTS_TABLE, counts(a=1))
    snapshot_df = store.read(COUNTS_TABLE)
    assert (
        store.replace(
            COUNTS_TABLE, snapshot_df.selectExpr("name", "value + 1 AS value")
        ).row_count
        == 1
    )
    assert rows(store.scan("analytics", "counts")) == [("a", 2)]
    assert rows(snapshot_df) == [("a", 1)]
    assert len(store.superseded(COUNTS_TABLE)) == 1


@pytest.mark.parametrize("write", [Store.replace, Store.append, Store.upsert])
def test_partial_write_failure_leaves_table_unchanged(spark, store, write):
    store.replace(COUNTS_TABLE, counts(a=1))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "string(id) AS name", "if(id = 7, raise_error('disk full'), id) AS value"
    )
    with pytest.raises(PySparkException):
        write(store, COUNTS_TABLE, failing_df)
    assert rows(store.read(COUNTS_TABLE)) == [("a", 1)]


def test_retried_tasks_write_and_count_rows_exactly_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 100_000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert store.append(COUNTS_TABLE, df).row_count == 100_000
    assert (
        store.read(COUNTS_TABLE).count()
        == store.read(COUNTS_TABLE).distinct().count()
        == 100_000
    )


def test_latest_version_is_resolved_after_each_commit(store):
    for version in range(10):
        assert store.version(COUNTS_TABLE).number == version
        store.append(COUNTS_TABLE, counts(a=version))
    assert store.consolidate(COUNTS_TABLE).row_count == 10
    assert len(store.version(COUNTS_TABLE).folders) == 1


def test_uncommitted_files_are_not_visible_to_readers(store, monkeypatch):
    def fail_publish(*_):
        raise ConnectionError

    store.replace(COUNTS_TABLE, counts(a=1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystemClient, "publish_text", fail_publish)
        store.append(COUNTS_TABLE, counts(b=2))
    assert store.superseded(COUNTS_TABLE) == []
    store.append(COUNTS_TABLE, counts(b=2))
    assert len(store.superseded(COUNTS_TABLE)) == 1
    assert rows(store.read(COUNTS_TABLE)) == [("a", 1), ("b", 2)]


def test_conflicting_commit_of_same_version_is_rejected(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    fs.publish_text(f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(f"{tmp_path}/1.json", "second")
    assert fs.read_text(f"{tmp_path}/1.json") == "first"


def test_preexisting_directory_is_never_deleted(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_folder(str(tmp_path))
    with pytest.raises(KeyError):
        fs.release_folder(str(tmp_path), keep=False)
    assert tmp_path.exists()


def test_empty_overwrite_raises_only_when_disallowed(store):
    store.replace(COUNTS_TABLE, counts(a=1))
    with pytest.raises(EmptyOverwriteError):
        store.replace(COUNTS_TABLE, counts(), allow_empty=False)
    assert rows(store.read(COUNTS_TABLE)) == [("a", 1)]
    store.replace(COUNTS_TABLE, counts())
    assert rows(store.read(COUNTS_TABLE)) == []


def test_empty_append_leaves_no_files(store):
    store.append(catalog.PRICES, prices(A=[1.0]))
    paths_before = sorted(Path(store.root).rglob("*"))
    assert store.append(catalog.PRICES, prices()).row_count == 0
    assert sorted(Path(store.root).rglob("*")) == paths_before


def test_incremental_read_returns_rows_appended_after_version(store):
    store.append(COUNTS_TABLE, counts(a=1))
    base_version = store.version(COUNTS_TABLE).number
    store.append_unseen(COUNTS_TABLE, counts(a=5, b=2))
    assert rows(store.read(COUNTS_TABLE, after=base_version)) == [("b", 2)]


def test_upsert_keeps_latest_value_per_key_without_rewriting_table(store):
    store.upsert(COUNTS_TABLE, counts(a=0, b=0))
    initial_files = set(store.read(COUNTS_TABLE).inputFiles())
    for value in (9, 5, None, 3):
        store.upsert(COUNTS_TABLE, counts(a=value))
        assert rows(store.read(COUNTS_TABLE)) == [("a", value), ("b", 0)]
        assert initial_files < set(store.read(COUNTS_TABLE).inputFiles())
    assert rows(store.consolidate(COUNTS_TABLE).rows) == [("a", 3), ("b", 0)]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_text_round_trips_through_landing_zone(spark, tmp_path, file_format):
    # Synthetic strings that commonly break CSV parsing.
    texts = [" a ", '"', 'x,"y"\nz', "a\r\nb", "\r", "\\", '\\"']
    texts += ["#", "NaN", "null", "商", " ", None]
    arrival_times = [at("2025-03-09 07:00:00.000001"), at("2025-04-05 14:30")]
    records = [
        make_daily_row(n, text, text, text, arrival_times[n % 2])
        for n, text in enumerate(texts)
    ]
    feed_df = make_df(
        schemas.DAILY_FEED, [*records, records[0], make_daily_row(99, "", None, "")]
    )
    write_deliveries(feed_df, str(tmp_path), file_format)
    expected = [records[0], *records, make_daily_row(99, None, None, None)]
    assert rows(read_landing_zone(spark, str(tmp_path))) == [
        (*r, None, file_format) for r in expected
    ]


def test_malformed_line_is_quarantined_once_with_raw_text(spark, store, tmp_path):
    # Synthetic lines, deliberately truncated.
    malformed_lines = {
        "json": ['{"row_id": 7, "ticker": "A", "da', '{"ro'],
        "csv": ["8,A,2025-03-11,1,2"],
    }
    valid_df = make_df(schemas.DAILY_FEED, [make_daily_row(1, "A", "2025-03-10")])
    for file_format, lines in malformed_lines.items():
        write_deliveries(valid_df, f"{tmp_path}/landed", file_format)
        header = [",".join(valid_df.columns)] if file_format == "csv" else []
        (tmp_path / "landed" / file_format / "cut").write_text(
            "\n".join([*header, *lines])
        )
    for _ in range(3):
        feed_df = read_landing_zone(spark, f"{tmp_path}/landed")
        loads.load_daily_prices(store, feed_df, companies("A"), RUN_AT)
    rejected_rows = rows(
        store.read(catalog.REJECTED_DAILY_ROWS), "reject_reason", "malformed.*"
    )
    assert [
        (reason, file.split("/")[-2], text) for reason, file, text in rejected_rows
    ] == sorted(
        ("malformed", file_format, line)
        for file_format, lines in malformed_lines.items()
        for line in lines
    )
    assert store.read(catalog.PRICES).count() == 1


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing_zone(spark, f"{tmp_path}/mistyped")


def session_without_checkpoints(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_path_uses_configured_checkpoint_directory():
    session = session_without_checkpoints("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.new_scratch_path(session, "run").startswith(
        "hdfs:///shared/barwright/run-"
    )
    assert session.sparkContext.folder == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session_without_checkpoints(master))
