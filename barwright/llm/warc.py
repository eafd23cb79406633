"""Read and write ``.warc.zst`` web archives. Tasks stream the files, so file size is not limited.

Archives can be on any file system that PyArrow supports by URI: a shared mount, HDFS, S3 or GCS.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    nullif,
    sha2,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.batches import bounded_sample, sanitize_text
from barwright.llm.warc_format import (
    MAX_RECORD_BYTES,
    FrameReader,
    build_dictionary_frame,
    format_record,
    parse_record,
    extract_payload,
)
from barwright.operators.skew import broadcast_if_small, salted_join
from barwright.sources.files import FileSystemClient
from barwright.sources.scratch import checkpoint_to_parquet

ARCHIVE_BYTES = 256 << 20

# Below this size, storing a duplicate payload takes less space than the extra revisit headers.
MIN_REVISIT_BYTES = 100

# The compression dictionary is trained on prefixes of sampled pages. It only affects file sizes.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_PAGES = 500
_SAMPLE_PREFIX_BYTES = 8 << 10

_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. The id is stored in the
    ``Page-ID`` header. Null html becomes an empty payload, a null URL becomes ``about:blank``, a
    page without an id is always a response, and duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces no archive.

    Returns the manifest, with each archive's ``path``, ``records`` and ``bytes``. Spark commits it
    only for successful tasks, so orphaned files from a lost executor are never listed.
    """
    folder = folder if urlsplit(folder).scheme else os.path.abspath(folder)
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumns({"size": length("payload"), "digest": sha2("payload", 256)})

    candidates = payloads.where(f"size >= {min_revisit_bytes} AND page_id IS NOT NULL")
    digests = checkpoint_to_parquet(
        candidates.select("page_id", "digest"), "payload-digests"
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    )
    duplicate_digests = digest_groups.where("pages > 1").drop("pages")
    revisits = salted_join(digests, duplicate_digests, ["digest"], "inner", "page_id")
    revisits = broadcast_if_small(revisits.where("page_id > first_id").distinct())

    records = payloads.join(revisits, ["page_id", "digest"], "left")
    records = records.withColumn("payload", expr("if(first_id IS NULL, payload, X'')"))
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, folder, _train_dictionary(payloads), date, archive_bytes
    )
    manifest = records.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return list_archives(pages.sparkSession, folder)


def _train_dictionary(payloads: DataFrame) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if there is too little training data."""
    prefixes = payloads.select(
        "page_id", "url", substring("payload", 1, _SAMPLE_PREFIX_BYTES)
    )
    sample_df = bounded_sample(
        prefixes, DICTIONARY_PAGES, payloads.count(), "page_id", "url"
    )
    samples = [bytes(prefix) for *_, prefix in sample_df.collect()]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(page_id: int | None, digest: str) -> str:
    deterministic_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {digest}")
    return f"<{(uuid.uuid4() if page_id is None else deterministic_id).urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["first_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + page["payload"]
    )


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch.slice(start, 256).to_pylist()
    )
    frames = (compressor.compress(_format_page_record(page, date)) for page in pages)
    fs, root = _resolve_file_system(folder)
    for first_frame in frames:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{filename}", None, _BUFFER_BYTES
        ) as archive:
            bytes_written = archive.write(build_dictionary_frame(dictionary))
            for count, frame in enumerate(chain([first_frame], frames), 1):
                bytes_written += archive.write(frame)
                if bytes_written >= max_bytes:
                    break
        yield pa.record_batch(
            {"path": [filename], "records": [count], "bytes": [bytes_written]}
        )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a path's file system. Hadoop paths look like URIs but are not percent-encoded."""
    if urlsplit(path).scheme:
        return FileSystem.from_uri(quote(path, ":/@"))
    return LocalFileSystem(), path


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each archive in a folder.

    Reads the manifest if there is one. Otherwise, searches the folder recursively for
    ``.warc.zst`` files and returns null record counts.
    """
    folder = folder if urlsplit(folder).scheme else os.path.abspath(folder)
    if FileSystemClient(spark, folder).exists(f"{folder}/{_MANIFEST}"):
        manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
        return manifest.withColumn("path", concat(lit(f"{folder}/"), "path"))
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    files = reader.load(folder, "binaryFile")
    return files.selectExpr("path", "CAST(NULL AS long) AS records", "length AS bytes")


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives from :func:`list_archives` into one row per record.

    Each row has the file ``path``, frame ``offset``, ``record_id``, ``record_type``, ``url``,
    ``refers_to``, all ``headers`` keyed by lowercase name, and a ``payload`` (null for revisits).
    Checksums, required headers, lengths, digests and record counts are validated.

    If ``strict``, a validation error fails the job. Otherwise it produces a row with ``error`` set:
    reading continues after an invalid record, but the rest of a file is skipped after a corrupt
    frame. An empty file produces no rows.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_file(
                archive["path"], archive["records"], max_record_bytes
            ):
                if strict and "error" in row:
                    raise ValueError(
                        f"{row['path']} at byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    num_files, total_bytes = archives.agg(F.count("*"), F.sum("bytes")).first()
    cores = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, max(2 * cores, (total_bytes or 0) // ARCHIVE_BYTES))
    )
    partitioned = archives.select("path", "records").repartitionByRange(
        num_partitions, "path"
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _read_file(
    path: str, expected_count: int | None, max_record_bytes: int
) -> Iterator[dict]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_stream(fs_path, None, _BUFFER_BYTES) as stream:
        reader, count = FrameReader(stream, max_record_bytes), 0
        try:
            for count, frame in enumerate(reader, 1):
                yield {
                    "path": path,
                    "offset": reader.offset,
                    **_parse_record_fields(frame),
                }
            if expected_count not in (None, count):
                raise ValueError(
                    f"{expected_count} records were written but {count} found"
                )
        except ValueError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}


def _parse_record_fields(frame: bytes) -> dict:
    try:
        headers, block = parse_record(frame)
        return {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "headers": headers,
            "payload": extract_payload(headers, block),
        }
    except ValueError as error:
        return {"error": str(error)}


def page_id() -> Column:
    """Return the id from a record's ``Page-ID`` header, or null if it is missing or invalid."""
    return col("headers")["page-id"].try_cast("long")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to the record it refers to, adding ``columns`` as the struct ``original``.

    The struct is null for other record types and when the referenced record is missing.
    ``records`` is scanned three times, so pass a materialized table.
    """
    originals = records.where("record_type != 'revisit'").select(
        col("record_id").alias("_target"), struct(*columns).alias("original")
    )
    keyed_records = records.drop("original").withColumn(
        "_target", expr("if(record_type = 'revisit', refers_to, NULL)")
    )
    deduped = originals.dropDuplicates(["_target"])
    return salted_join(keyed_records, deduped, ["_target"], "left", "record_id").drop(
        "_target"
    )
