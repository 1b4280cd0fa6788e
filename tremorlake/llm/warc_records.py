"""Read and write WARC 1.1 records (ISO 28500) in chunks, without buffering entire payloads in memory."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC-Profile URI for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 * 2**20
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class CorruptArchiveError(ValueError):
    """Raised when a record or its chunks are incomplete or malformed."""


class Record(NamedTuple):
    """A record's header fields. Size and digest describe the full payload, even for a revisit, which omits it."""

    record_id: str
    record_type: str
    record_date: str | None
    url: str | None
    page_id: int | None
    refers_to_record: str | None
    refers_to: int | None
    http_status: str | None
    content_type: str | None
    payload_bytes: int | None
    payload_digest: str | None


class Chunk(NamedTuple):
    """A payload slice at offset ``chunk_start``, with the digest of the payload up to the end of the slice."""

    chunk_no: int
    chunk_start: int
    is_last: bool
    running_digest: str
    data: bytes


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _encode_header_block(first_line: str, fields: dict[str, object]) -> bytes:
    def escape(value: object) -> str:
        return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(value))

    lines = [
        escape(first_line),
        *(
            f"{name}: {escape(value)}"
            for name, value in fields.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + _END_OF_RECORD


def _encode_headers(record: Record, stored_bytes: int) -> bytes:
    http_block = b""
    if record.http_status is not None:
        entity_headers = {
            "Content-Type": record.content_type,
            "Content-Length": record.payload_bytes,
        }
        http_block = _encode_header_block(record.http_status, entity_headers)
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.record_date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": record.payload_digest
        and f"sha1:{record.payload_digest}",
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == REVISIT else None
        ),
        "WARC-Refers-To": record.refers_to_record,
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if http_block else record.content_type
        ),
        "Content-Length": len(http_block) + stored_bytes,
    }
    return _encode_header_block("WARC/1.1", fields) + http_block


def write_record(
    stream: BinaryIO, record: Record, chunks: Iterator[bytes], level: int
) -> int:
    """Write a record as a separate gzip member, validating its size and digest. Return the number of bytes written."""
    expected_size = 0 if record.record_type == REVISIT else record.payload_bytes
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    bytes_written = stream.write(
        compressor.compress(_encode_headers(record, expected_size))
    )
    digest, size = hashlib.sha1(), 0
    for data in chunks:
        digest.update(data)
        size += len(data)
        bytes_written += stream.write(compressor.compress(data))
    if (
        size != expected_size
        or size
        and record.payload_digest not in (None, _base32(digest.digest()))
    ):
        raise CorruptArchiveError(
            f"the chunks of {record.record_id} don't add up to its payload"
        )
    return bytes_written + stream.write(
        compressor.compress(_END_OF_RECORD) + compressor.flush()
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Record, Chunk]]:
    """Yield each record of an uncompressed stream as one or more chunks. Payloads exclude HTTP headers."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
        record, size = _read_headers(stream)
        digest, offset = hashlib.sha1(), 0
        for chunk_no in count():
            read_size = min(chunk_bytes, size - offset)
            data = stream.read(read_size)
            is_last = offset + read_size == size
            if (
                len(data) < read_size
                or is_last
                and stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD
            ):
                raise CorruptArchiveError(
                    f"{record.record_id} isn't as long as it says"
                )
            digest.update(data)
            yield record, Chunk(
                chunk_no, offset, is_last, _base32(digest.digest()), data
            )
            if is_last:
                break
            offset += read_size


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to an empty line or ``max_bytes``. Return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields, bytes_read


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _read_headers(stream: BinaryIO) -> tuple[Record, int]:
    """Parse a record's headers. Return the record and the number of payload bytes that follow."""
    fields, _ = _read_fields(stream, _MAX_HEADER_BYTES)
    size = _parse_int(fields.get("content-length"))
    if size is None or size < 0 or not {"warc-record-id", "warc-type"} <= fields.keys():
        raise CorruptArchiveError("a record lacks its id, type or length")
    status = None
    entity_headers = {"content-type": fields.get("content-type")}
    if size and fields.get("content-type", "").startswith("application/http"):
        first_line = stream.readline(min(size, _MAX_HEADER_BYTES))
        entity_headers, bytes_read = _read_fields(
            stream, min(size - len(first_line), _MAX_HEADER_BYTES)
        )
        status = first_line.decode(errors="replace").strip()
        size = size - len(first_line) - bytes_read
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    record = Record(
        record_id=fields["warc-record-id"],
        record_type=fields["warc-type"],
        record_date=fields.get("warc-date"),
        url=fields.get("warc-target-uri"),
        page_id=_parse_int(fields.get("page-id")),
        refers_to_record=fields.get("warc-refers-to"),
        refers_to=_parse_int(fields.get("refers-to-page-id")),
        http_status=status,
        content_type=entity_headers.get("content-type"),
        payload_bytes=(
            _parse_int(entity_headers.get("content-length"))
            if fields["warc-type"] == REVISIT
            else size
        ),
        payload_digest=digest if algorithm.lower() == "sha1" else None,
    )
    return record, size
