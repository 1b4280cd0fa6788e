"""Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table and the caller's metadata are stored in skippable frames, so any Zstandard decoder reads the file as
the concatenation of its data frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tremorlake.llm.tasks import RUN_BYTES, iter_equal_runs

# The format's magic numbers and the checksum flag of the seek table descriptor.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table is invalid or does not match its contents."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. Only the seek table (12 bytes per frame) is held in memory."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()
        self.size = 0

    def add(self, content: bytes) -> None:
        """Write one frame."""
        self._list(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._list(_SKIPPABLE.pack(_METADATA_MAGIC, len(compressed)) + compressed, b"")
        table = self._table + _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self.size += self._stream.write(
            _SKIPPABLE.pack(_TABLE_MAGIC, len(table)) + table
        )

    def _list(self, frame: bytes, content: bytes) -> None:
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += self._stream.write(frame)


class FrameReader:
    """Random-access reader that fetches only the seek table, the metadata and the requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(0, 2) - _FOOTER.size
        num_frames, descriptor, magic = _FOOTER.unpack(
            self._read(footer_start, footer_start + _FOOTER.size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file doesn't end in a seek table")
        table_start = footer_start - num_frames * _ENTRY.size
        compressed_sizes, self._sizes, self._checksums = np.frombuffer(
            self._read(table_start, footer_start), "(3,)<u4"
        ).T
        self._starts = np.append(0, np.cumsum(compressed_sizes, dtype=np.int64))
        if self._starts[-1] + _SKIPPABLE.size != table_start:
            raise CorruptFileError("the seek table doesn't match the file's size")

    @property
    def sizes(self) -> np.ndarray:
        """The decompressed size of each data frame."""
        return self._sizes[:-1].astype(np.int64)

    def metadata(self) -> bytes:
        """Return the metadata passed to ``FrameWriter.finish``."""
        compressed = self._read(self._starts[-2] + _SKIPPABLE.size, self._starts[-1])
        return self._decompress(
            zstandard.ZstdDecompressor(), compressed, "the metadata"
        )

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the checksum-verified contents of the given frames, coalescing reads of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor()
        read_groups = (
            np.cumsum(np.diff(indices, prepend=0) != 1) << 32
            | self._starts[indices] // RUN_BYTES
        )
        for group_start, group_stop in iter_equal_runs(read_groups):
            first_frame = indices[group_start]
            last_frame = indices[group_stop - 1]
            buffer = memoryview(
                self._read(self._starts[first_frame], self._starts[last_frame + 1])
            )
            offsets = (
                self._starts[first_frame : last_frame + 2] - self._starts[first_frame]
            ).tolist()
            for index, start, end in zip(
                range(first_frame, last_frame + 1), offsets, offsets[1:]
            ):
                content = self._decompress(
                    decompressor, buffer[start:end], f"frame {index}"
                )
                if _checksum(content) != self._checksums[index]:
                    raise CorruptFileError(f"frame {index} fails its checksum")
                yield content

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(int(start))
        return self._file.read(int(stop - start))

    @staticmethod
    def _decompress(
        decompressor: zstandard.ZstdDecompressor, frame: bytes, name: str
    ) -> bytes:
        try:
            return decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"{name} can't be decompressed") from error
