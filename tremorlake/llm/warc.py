"""Read and write WARC archives as a chunk table, with one row per record id and chunk number.

Each row contains its record's headers and a size-limited slice of the payload. Readers and writers stream these
rows and compute the digest incrementally, so a record may be larger than a task's memory.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    greatest,
    lit,
    lpad,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm import file_sets
from tremorlake.llm.tasks import (
    RUN_BYTES,
    Batches,
    split_batches_by_size,
    map_batches,
    utf8_bytes,
)
from tremorlake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    CorruptArchiveError,
    Record,
    read_chunks,
    write_record,
)
from tremorlake.operators.joins import measure
from tremorlake.sources.scratch import materialize

CHUNK_BYTES = 64 * 2**10

_MANIFEST_SCHEMA = "file string, file_bytes long, records long"
_CHUNKS_SCHEMA = """
    record_id string, record_type string, record_date string, url string, page_id long, refers_to_record string,
    refers_to long, http_status string, content_type string, payload_bytes long, payload_digest string,
    chunk_no long, chunk_start long, is_last boolean, running_digest string, data binary
"""
_ROWS_PER_BATCH = 4096

_ChunkRow = tuple[Record, int, bool, bytes]


def _base32_sha1(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 of the payload.

    Spark's ``conv`` is limited to 64 bits and uses the digits 0-9A-V, so the digest is converted 40 bits at a time
    and then translated to the standard alphabet.
    """

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return transform(array(sha1(payload)), hex_to_base32)[0]


def _record_id(page_id_col: str, record_date: str) -> Column:
    """Build a name-based UUID for a page capture, so task retries and revisit references derive the same id."""
    name_hash = md5(
        concat_ws(
            "/", lit(record_date), "payload_digest", col(page_id_col).cast("string")
        )
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (page_id, url, html) row to one record, with its chunks contiguous and in order.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id, and any duplicate of its row, becomes a
    response, and the others become revisits that refer to it and store no payload. Null ids sort lowest. A null url
    is omitted from the headers, and control characters in a url are percent-encoded there. Other columns are ignored.

    Only digests are aggregated. As long as few payloads are duplicated, the join does not shuffle the html either.
    """
    record_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), utf8_bytes("html")
    ).withColumns(
        {
            "payload_bytes": F.length("html").cast("long"),
            "payload_digest": _base32_sha1(col("html")),
        }
    )
    originals = (
        hashed_pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    last_chunk = greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    headers = {
        "record_id": _record_id("page_id", record_date),
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "record_date": lit(record_date),
        "refers_to_record": when(is_revisit, _record_id("original", record_date)),
        "refers_to": when(is_revisit, col("original")),
        "http_status": lit("HTTP/1.1 200 OK"),
        "content_type": lit("text/html; charset=utf-8"),
        "last_chunk": when(is_revisit, 0).otherwise(last_chunk).cast("int"),
    }
    length = when(is_revisit, 0).otherwise(chunk_bytes)
    chunks = transform(
        sequence(lit(0), "last_chunk"),
        lambda i: substring("html", i * chunk_bytes + 1, length),
    )
    return (
        measure(originals)
        .join_to(hashed_pages, ["payload_digest"], "left")
        .withColumns(headers)
        .select(
            *Record._fields, "last_chunk", posexplode(chunks).alias("chunk_no", "data")
        )
        .select(
            *Record._fields,
            col("chunk_no").cast("long"),
            expr("chunk_no = last_chunk AS is_last"),
            "data",
        )
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    *,
    in_order: bool = False,
    level: int = 3,
    file_bytes: int = file_sets.TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream a chunk table to gzipped WARC files of up to roughly ``file_bytes`` each and return the manifest.

    By default, chunks may arrive in any order and are deduplicated. With ``in_order``, each record's chunks must be
    consecutive within one partition, and are written as is, with no shuffle or deduplication. A missing or modified
    chunk raises ``CorruptArchiveError``. An empty table produces a file set with no files.
    """
    folder = file_sets.create_output_folder(chunks.sparkSession, folder)
    chunks = chunks.select(*Record._fields, "chunk_no", "is_last", "data")
    if not in_order:
        key_cols = ["record_id", "chunk_no"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(key_cols)
            .sortWithinPartitions(key_cols)
        )
    written_files = map_batches(
        chunks, partial(_write_files, folder, level, file_bytes), _MANIFEST_SCHEMA
    )
    return file_sets.write_manifest(materialize(written_files, "archives"), folder)


def list_written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``file_bytes`` of the files that ``write_archives`` wrote to a folder."""
    return file_sets.read_manifest(spark, folder, _MANIFEST_SCHEMA)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``file_bytes`` of all WARC files in a folder, such as crawler output."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select("path", col("length").alias("file_bytes"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the listed WARC files, gzipped or uncompressed, into a chunk table.

    Every record has at least one chunk. ``running_digest`` is the base32 SHA-1 of the payload up to the end of the
    chunk, so it can be checked against ``payload_digest`` where ``is_last`` is true. A truncated file raises
    ``CorruptArchiveError``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))
    paths = file_sets.repartition_by_file_size(archives).select("path")
    return map_batches(
        paths, partial(_read_files, chunk_bytes, arrow_schema), _CHUNKS_SCHEMA
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, without a shuffle.

    Size and digest are computed from the payload, except for revisits, which keep their header values.
    """
    has_payload = col("record_type") != REVISIT
    computed_cols = {
        "intact": when(has_payload, col("running_digest") == col("payload_digest")),
        "payload_bytes": when(
            has_payload, col("chunk_start") + F.length("data")
        ).otherwise(col("payload_bytes")),
        "payload_digest": when(has_payload, col("running_digest")).otherwise(
            col("payload_digest")
        ),
    }
    return (
        chunks.where("is_last")
        .withColumns(computed_cols)
        .select(*Record._fields, "intact")
    )


def _iter_chunk_rows(batches: Batches) -> Iterator[_ChunkRow]:
    for batch in split_batches_by_size(batches, "data"):
        for *headers, chunk_no, is_last, data in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            yield Record(*headers), chunk_no, is_last, data


def _iter_payload(
    first_row: _ChunkRow, remaining_rows: Iterator[_ChunkRow]
) -> Iterator[bytes]:
    """Consume one record's rows and yield the data of each chunk."""
    record_id = first_row[0].record_id
    for expected_chunk_no, (record, chunk_no, is_last, data) in enumerate(
        chain([first_row], remaining_rows)
    ):
        if (record.record_id, chunk_no) != (record_id, expected_chunk_no):
            break
        yield data
        if is_last:
            return
    raise CorruptArchiveError(f"a chunk of {record_id} is missing")


def _write_files(folder: str, level: int, file_bytes: int, batches: Batches) -> Batches:
    rows = _iter_chunk_rows(batches)
    for file_index, first_file_row in enumerate(rows):
        file_name = file_sets.attempt_file_name(file_index, ".warc.gz")
        size = 0
        record_count = 0
        with file_sets.open_output(f"{folder}/{file_name}") as stream:
            for first_record_row in chain([first_file_row], rows):
                size += write_record(
                    stream,
                    first_record_row[0],
                    _iter_payload(first_record_row, rows),
                    level,
                )
                record_count += 1
                if size >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "file_bytes": [size], "records": [record_count]}
        )


def _read_file_chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    with file_sets.open_input(path) as file:
        stream = io.BufferedReader(file, 2**20)
        for record, chunk in read_chunks(
            gzip.open(stream) if path.endswith(".gz") else stream, chunk_bytes
        ):
            yield *record, *chunk


def _read_files(chunk_bytes: int, layout: pa.Schema, batches: Batches) -> Batches:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    chunks = (row for path in paths for row in _read_file_chunks(path, chunk_bytes))
    for first_row in chunks:
        rows, size = [], 0
        for row in chain([first_row], chunks):
            rows.append(row)
            size += len(row[-1])
            if size >= RUN_BYTES or len(rows) == _ROWS_PER_BATCH:
                break
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), layout.types)), schema=layout
        )
