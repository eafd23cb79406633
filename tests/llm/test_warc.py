"""Tests for WARC I/O. Pages are synthetic, and some archives are intentionally corrupted."""

import base64
import hashlib
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from barwright.llm import queries, queries_sql, warc
from barwright.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    parse_record,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import generate_text

NOW = datetime(2025, 1, 2, tzinfo=UTC)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-02",
}
RECORD = format_record(HEADERS, b"hello")


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'extra' AS digest", "'extra' AS payload")


def test_pages_round_trip_through_dictionary_compressed_archives(spark, tmp_path):
    rng = random.Random(9)
    output_dir = tmp_path / "two words"
    bodies = [
        f"<html><body>{generate_text(rng, 60)}</body></html>" for _ in range(200)
    ] + ["x" * 100] * 100
    rows = [
        (page_id, f"http://a.example/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    archives = warc.write_archives(
        pages(spark, rows), str(output_dir), NOW, archive_bytes=40_000
    )
    files = list(output_dir.glob("*.warc.zst"))
    assert len(files) == archives.count() > 4
    assert {file.read_bytes()[:4] for file in files} == {bytes.fromhex("5d2a4d18")}

    (output_dir / "left by a lost task.warc.zst").write_bytes(
        files[0].read_bytes()[:-9]
    )
    records = warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, str(output_dir)))
    )
    actual = records.withColumn("page_id", warc.page_id()).orderBy("page_id").collect()
    assert [
        (r.page_id, r.url, (r.original or r).payload.decode()) for r in actual
    ] == rows
    assert [r.page_id for r in actual if r.record_type == "revisit"] == list(
        range(201, 300)
    )


def test_query_handles_edge_case_pages(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000
    rows = [(5, "http://a/\r\nWARC-Type: x", large), (3, None, large), (3, None, large)]
    rows += [
        (None, "", large),
        (6, "u", small),
        (7, "u", small),
        (8, "u", None),
        (9, "ü", warc_like),
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", 3) if page_id == 5 else ("response", None))
        for page_id, _, html in rows
        for payload in [(html or "").encode()]
    ]
    actual = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.WARC_ROUND_TRIP, sample_dir)
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    archives = warc.write_archives(pages(spark, []), str(tmp_path / "none"), NOW)
    assert warc.read_archives(archives).count() == 0


def test_reads_external_archives_and_reports_errors(spark, tmp_path):
    samples = [format_record(HEADERS, b"%d" % i * 30) for i in range(300)]
    dictionary = zstandard.train_dictionary(2_000, samples)
    dict_compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    dictionary_frame = build_dictionary_frame(zstandard.compress(dictionary.as_bytes()))
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    wrong_digest = format_record(
        HEADERS | {"WARC-Payload-Digest": "sha256:00"}, b"hello"
    )
    cases = {
        "packed": (
            dictionary_frame + dict_compressed + extension_frame + dict_compressed,
            [None] * 2,
        ),
        "no dictionary": (dict_compressed, ["damaged frame"]),
        "late dictionary": (
            valid_frame + dictionary_frame,
            [None, "must open the file"],
        ),
        "cut": (valid_frame + valid_frame[:-3], [None, "ends inside a frame"]),
        "flipped": (
            valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame,
            ["damaged frame"],
        ),
        "two in one": (
            zstandard.compress(RECORD * 2) + valid_frame,
            ["content-length is 5", None],
        ),
        "digest": (zstandard.compress(wrong_digest), ["warc-payload-digest"]),
        "bomb": (zstandard.compress(bytes(10**6)), ["more than 10000 bytes"]),
        "plain": (RECORD, ["not a Zstandard frame"]),
        "empty": (b"", []),
    }
    for name, (content, _) in cases.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    archives = warc.list_archives(spark, str(tmp_path))
    rows = (
        warc.read_archives(archives, False, max_record_bytes=10_000)
        .orderBy("offset")
        .collect()
    )
    for name, (_, expected_errors) in cases.items():
        archive_rows = [row for row in rows if row.path.endswith(f"/{name}.warc.zst")]
        for row, error in zip(archive_rows, expected_errors, strict=True):
            assert (
                error in row.error
                if error
                else (row.payload, row.error) == (b"hello", None)
            )
    with pytest.raises(PythonException, match="at byte"):
        warc.read_archives(archives.filter("path LIKE '%cut%'")).collect()


@pytest.mark.parametrize(
    "old, new",
    [
        (b"WARC/1.1", b"WARC/9.9"),
        (b"WARC-Type: resource\r\n", b""),
        (b"WARC-Type: resource", b"WARC-Type: resource\r\nwarc-type: response"),
        (b"WARC-Type:", b"WARC-Type"),
        (b"2025-01-02", b"yesterday"),
        (b"<urn:x:1>", b"1"),
        (b"Length: 5", b"Length: 4"),
        (b"Length: 5", b"Length: 6"),
        (b"Length: 5", b"Length: -5"),
        (b"hello\r\n\r\n", b"hello"),
    ],
)
def test_rejects_invalid_record(old, new):
    with pytest.raises(ValueError):
        parse_record(RECORD.replace(old, new))


def test_parses_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    extra_headers = {"WARC-Block-Digest": f"sha1:{digest}", "Note": "one\r\n\ttwo"}
    record = format_record(HEADERS | extra_headers, b"hello")
    assert parse_record(record)[0]["note"] == "one two"
    with pytest.raises(ValueError, match="warc-block-digest"):
        parse_record(record.replace(b"hello", b"jello"))
