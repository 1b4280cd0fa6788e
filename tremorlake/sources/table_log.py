"""Transaction log that tracks which Parquet folders make up a table.

Each write goes to a new folder and becomes visible only once a JSON log entry references it. Commits are atomic and
committed folders are immutable, so a job can safely fail at any point and readers are isolated from writes.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tremorlake.sources import files


class Part(NamedTuple):
    """A data folder with at most one row per key, named after the version that wrote it."""

    number: int
    rows: int
    key_bytes: int = 0


class Snapshot(NamedTuple):
    """Table state at one version: the base part followed by its deltas, the schema as DDL, and writer metadata."""

    version: int = 0
    parts: tuple[Part, ...] = ()
    columns: str = ""
    notes: Mapping[str, Any] = {}


class ExpiredVersionError(LookupError):
    """Raised when files required by an earlier table version no longer exist."""


@dataclass(frozen=True)
class TableLog:
    """Version history of the table stored in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def data_folder(self) -> str:
        return f"{self.folder}/data"

    def part_folder(self, part_number: int) -> str:
        return f"{self.data_folder}/part={part_number}"

    def stored_parts(self) -> list[int]:
        """Return the numbers of all parts in storage, including those that no version references."""
        return sorted(
            int(name.partition("=")[2])
            for name in files.find(self.spark, self.data_folder, "part=*")
        )

    def next_version(self) -> int:
        """Return the next version number, skipping any used by committed or failed writes."""
        return max([0, *self._versions(), *self.stored_parts()]) + 1

    def latest(self) -> Snapshot:
        return self._read(max(self._versions(), default=0))

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``, or raise ``ExpiredVersionError`` if its files no longer exist."""
        if version in (0, *self._versions()):
            snapshot = self._read(version)
            if {part.number for part in snapshot.parts}.issubset(self.stored_parts()):
                return snapshot
        raise ExpiredVersionError(f"version {version} of {self.folder} is gone")

    def commit(self, snapshot: Snapshot) -> None:
        files.write_text_atomic(
            self.spark, self._entry(snapshot.version), json.dumps(snapshot._asdict())
        )

    def unused_folders(self, retain: int = 0) -> list[str]:
        """Return the part folders not referenced by the latest version or the ``retain`` versions before it."""
        if retain < 0:
            raise ValueError("retain must not be negative")
        referenced_parts = {
            part.number
            for version in self._versions()[-retain - 1 :]
            for part in self._read(version).parts
        }
        return [
            self.part_folder(part_number)
            for part_number in self.stored_parts()
            if part_number not in referenced_parts
        ]

    def expire(self, retain: int = 0) -> list[str]:
        """Delete the ``unused_folders`` written by this run and return the rest, left to storage lifecycle rules."""
        remaining_folders = [
            folder
            for folder in self.unused_folders(retain)
            if not files.remove_if_claimed(self.spark, folder)
        ]
        for version in self._versions()[: -retain - 1]:
            files.remove_if_claimed(self.spark, self._entry(version))
        return remaining_folders

    def _entry(self, version: int) -> str:
        return f"{self.folder}/log/{version:010d}.json"

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in files.find(self.spark, f"{self.folder}/log", "[0-9]*.json")
        ]

    def _read(self, version: int) -> Snapshot:
        if not version:
            return Snapshot()
        entry = json.loads(files.read_text(self.spark, self._entry(version)))
        return Snapshot(
            **entry | {"parts": tuple(Part(*part) for part in entry["parts"])}
        )
