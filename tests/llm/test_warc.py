"""Tests for WARC archives: lossless round trips, revisit records and multi-chunk records. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import desc

from tests.llm.samples import sort_records, prose, table, with_conflicting_columns
from tests.samples import rows
from tremorlake.llm import warc
from tremorlake.llm.warc_records import (
    CorruptArchiveError,
    Record,
    read_chunks,
    write_record,
)
from tremorlake.schemas import LONG, TEXT, build_schema

PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)
CAPTURE_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)
LONG_PAGE = "<p>" + prose(1, 3000)
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🌋"

# Crawler-style output with a folded header, a non-HTTP record and a response that declares no digest.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID:\r\n <urn:a>\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 26\r\n\r\n"
    b"HTTP/1.0 404 Gone\r\n\r\nsorry\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, output_dir, chunks_df, **options):
    warc.write_archives(chunks_df, str(output_dir), **options)
    return warc.read_archives(
        warc.list_written_archives(spark, str(output_dir)), chunk_bytes=700
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    expected = [
        (1, "http://example.org/a", LONG_PAGE, "revisit", 3),
        (3, "http://example.org/é", LONG_PAGE, "response", None),
        (None, "http://example.org/b", LONG_PAGE, "revisit", 3),
        (4, None, None, "revisit", 5),
        (5, "", "", "response", None),
        (
            6,
            "http://example.org/\r\nWARC-Type: x",
            RECORD_LIKE_PAYLOAD,
            "response",
            None,
        ),
        *[(-7, "http://example.org/twice", "x" * 1000, "response", None)] * 2,
        (None, None, "unnamed", "response", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, expected, PAGES_SCHEMA), "payload_digest", "original", "data"
    ).repartition(2)
    chunks_df = warc.build_page_chunks(pages_df, CAPTURE_TIME, chunk_bytes=500)
    result_df = round_trip(
        spark, tmp_path / "with space", chunks_df, in_order=True, file_bytes=1000
    )
    records_df = warc.summarize_records(result_df)
    assert rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == sort_records(
        (
            page_id,
            len((html or "").encode()),
            digest((html or "").encode()),
            record_type,
            refers_to,
        )
        for page_id, _, html, record_type, refers_to in expected
    )
    assert rows(records_df.where("page_id = 6"), "url", "intact") == [
        ("http://example.org/%0D%0AWARC-Type: x", True)
    ]
    assert rows(records_df.where("page_id = 1"), "refers_to_record") == rows(
        records_df.where("page_id = 3"), "record_id"
    )

    payload = b""
    for _, offset, running_digest, data in rows(
        result_df.where("page_id = 3"),
        "chunk_no",
        "chunk_start",
        "running_digest",
        "data",
    ):
        assert offset == len(payload) and len(data) <= 700
        payload += data
        assert running_digest == digest(payload)
    assert payload == LONG_PAGE.encode()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    chunks_df = warc.build_page_chunks(pages_df, CAPTURE_TIME, min_revisit_bytes=3)
    expected = [(1, None, b"ab"), (2, None, b"ab"), (3, 4, b""), (4, None, b"abc")]
    assert rows(chunks_df, "page_id", "refers_to", "data") == expected


def test_third_party_archives_round_trip_with_out_of_order_chunks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "in" / "same.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    chunks_df = warc.read_archives(
        warc.find_archives(spark, str(tmp_path / "in")), chunk_bytes=2
    )
    assert chunks_df.count() == 10
    result_df = round_trip(spark, tmp_path / "out", chunks_df.orderBy(desc("chunk_no")))
    assert rows(result_df, "record_id", "http_status", "data") == [
        ("<urn:a>", None, b"info"),
        ("<urn:b>", "HTTP/1.0 404 Gone", b"sorry"),
    ]


def test_write_fails_on_record_with_missing_chunk(spark, tmp_path):
    chunks_df = warc.build_page_chunks(
        table(spark, [(1, "u", LONG_PAGE)], PAGES_SCHEMA), CAPTURE_TIME, chunk_bytes=500
    )
    with pytest.raises(Exception, match="is missing"):
        warc.write_archives(chunks_df.where("chunk_no != 2"), str(tmp_path))
    # The failed write leaves an orphan file, which is excluded from the dataset written by the retry.
    assert warc.summarize_records(round_trip(spark, tmp_path, chunks_df)).count() == 1
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))


def test_empty_table_produces_empty_dataset(spark, tmp_path):
    assert round_trip(
        spark,
        tmp_path,
        warc.build_page_chunks(table(spark, [], PAGES_SCHEMA), CAPTURE_TIME),
    ).isEmpty()


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-8],
        THIRD_PARTY_WARC[3:],
        THIRD_PARTY_WARC.replace(b"length: 4", b"length: 3"),
    ],
)
def test_corrupt_archive_raises_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 100))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_data = bytes(range(256)) * 256
    num_chunks = 1024
    record = Record(
        "<urn:huge>", "resource", *[None] * 7, len(chunk_data) * num_chunks, None
    )
    tracemalloc.start()
    try:
        with open(tmp_path / "huge.warc.gz", "wb") as stream:
            write_record(stream, record, iter([chunk_data] * num_chunks), level=1)
        with gzip.open(tmp_path / "huge.warc.gz") as stream:
            assert (
                sum(
                    chunk.data == chunk_data
                    for _, chunk in read_chunks(stream, len(chunk_data))
                )
                == num_chunks
            )
        assert tracemalloc.get_traced_memory()[1] < record.payload_bytes / 32
    finally:
        tracemalloc.stop()
