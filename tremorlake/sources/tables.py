"""Merge-on-read Parquet tables whose upsert cost is proportional to the batch size.

Spark has no MERGE for Parquet, so an upsert only appends its rows as a *delta*. The table is exposed as a view
that selects the latest row per key: the latest delta rows, plus the *base* rows whose keys are in no delta. As deltas
accumulate they are compacted: into the base if they are large relative to it, otherwise with each other.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, first, lit, row_number, when
from pyspark.sql.types import BooleanType, StructType

from tremorlake.operators.bitmaps import filter_by_keys, with_membership
from tremorlake.operators.cleaning import conform_to_schema
from tremorlake.operators.joins import (
    BROADCAST_BYTES,
    BROADCAST_KEYS,
    SizedFrame,
    size_aggregates,
)
from tremorlake.operators.keyed import first_per_key
from tremorlake.schemas import LONG, build_schema
from tremorlake.sources import files
from tremorlake.sources.catalog import (
    create_namespace,
    location_clause,
    publish_view,
    quote_identifier,
    get_view_source,
)
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.scratch import get_observed_metrics
from tremorlake.sources.table_log import Part, Snapshot, TableLog

MAX_DELTAS = 12
MAX_DELTA_SHARE = 0.25

# Approximate target rows per file, used to cap the number of files a compaction writes.
MERGED_FILE_ROWS = 250_000

# Metadata columns on every stored row: the version that wrote it, and whether it is a tombstone for its key.
_VERSION, _DELETED = "row_version", "row_deleted"
_BOOKKEEPING = build_schema(row_version=LONG, row_deleted=BooleanType())
_IDENTITY = "identity"
_LAST_DELETION = "last_deletion"
_SHOWS = "version "


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table ``namespace.name`` with a declared schema and a non-null primary key.

    If ``time_column`` is set, each file is sorted by it so that filters on that column can skip most Parquet pages.
    """

    spark: SparkSession
    name: str
    schema: StructType
    key: tuple[str, ...]
    time_column: str | None = None

    def create(self) -> KeyedTable:
        """Create the namespace, table and columns if missing. In a new catalog, register data from earlier runs."""
        namespace, _, table = self.name.rpartition(".")
        if not namespace or not table:
            raise ValueError(f"not a namespace.table name: {self.name!r}")
        create_namespace(self.spark, namespace)
        view_source = get_view_source(self.spark, self.name)
        if view_source == "":
            raise ValueError(
                f"{self.name} is another kind of table; upsert its rows into a new one"
            )
        snapshot = self.log.latest()
        existing_schema = (
            StructType.fromDDL(snapshot.columns) if snapshot.columns else StructType()
        )
        merged_schema = build_schema(existing_schema, self.schema, _BOOKKEEPING)
        if not self.spark.catalog.tableExists(self._parts_name):
            if set(files.find(self.spark, self.log.folder, "*")) - {"data", "log"}:
                raise ValueError(
                    f"{self.log.folder} holds another kind of table; upsert its rows into a new one"
                )
            files.make_folder(self.spark, self.log.data_folder)
            storage_clause = f"USING parquet PARTITIONED BY (part BIGINT) {location_clause(self.log.data_folder)}"
            self.spark.sql(
                f"CREATE TABLE {self._parts_name} ({merged_schema.toDDL()}) {storage_clause}"
            )
        elif missing_names := set(merged_schema.names) - set(self._stored_schema.names):
            new_columns = StructType(
                [column for column in merged_schema if column.name in missing_names]
            )
            self.spark.sql(
                f"ALTER TABLE {self._parts_name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        elif view_source == f"{_SHOWS}{snapshot.version}":
            return self
        self._show(snapshot, self._stored_schema)
        return self

    @cached_property
    def log(self) -> TableLog:
        """The table's commit log, stored under its namespace's location."""
        namespace, _, table = self.name.rpartition(".")
        location = self.spark.catalog.getDatabase(
            quote_identifier(namespace)
        ).locationUri
        return TableLog(self.spark, f"{location.rstrip('/')}/{table.lower()}")

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata that writers have committed along with their rows."""
        return self.log.latest().notes

    @property
    def position(self) -> dict[str, int]:
        """The latest version keyed by table identity, for a downstream table to record in its ``notes``."""
        snapshot = self.log.latest()
        return {snapshot.notes.get(_IDENTITY, self.name): snapshot.version}

    def behind(self, source: KeyedTable) -> int | None:
        """Return the last version of ``source`` recorded by this table (0 if none), or None if it is up to date."""
        [(identity, version)] = source.position.items()
        recorded_version = self.notes.get(identity, 0)
        return recorded_version if recorded_version != version else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the declared columns at ``version`` (default: latest). Later writes don't affect the result."""
        parts = (self.log.latest() if version is None else self.log.at(version)).parts
        if version is not None:
            self._register(parts)
        return conform_to_schema(self.spark.sql(self._live_sql(parts)), self.schema)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows upserted after ``version``, without scanning older files."""
        if not version:
            return self.read()
        recent_df = self.spark.sql(
            self._newest_sql(
                [part for part in self.log.latest().parts if part.number > version]
            )
        )
        return conform_to_schema(
            recent_df.where(f"{_VERSION} > {version} AND NOT {_DELETED}"), self.schema
        )

    def has_deleted_since(self, version: int) -> bool:
        """Return whether an upsert after ``version`` deleted keys."""
        return self.notes.get(_LAST_DELETION, 0) > version

    def deleted_since(self, version: int, previous_keys: DataFrame) -> DataFrame:
        """Return the keys deleted after ``version``, given the table's ``previous_keys`` at that version.

        Uses the tombstones in the deltas, falling back to a full anti join only if the base has since been rewritten.
        """
        parts = self.log.latest().parts
        if not parts or parts[0].number > version:
            return previous_keys.join(self.read(), list(self.key), "left_anti").select(
                *self.key
            )
        recent_df = self.spark.sql(
            self._newest_sql([part for part in parts if part.number > version])
        )
        return recent_df.where(f"{_VERSION} > {version} AND {_DELETED}").select(
            *self.key
        )

    def lookup(self, keys: SizedFrame, *, since: int = 0) -> DataFrame:
        """Return the current rows for ``keys``. Filtering happens during the scan, so few other rows are shuffled.

        If all the keys were upserted after a known version, pass it as ``since`` to skip older files.
        """
        parts = [part for part in self.log.latest().parts if part.number > since]
        matched_df = filter_by_keys(
            self.spark.sql(self._rows_sql(parts)), keys, self.key
        )
        return conform_to_schema(
            first_per_key(matched_df, self.key, [desc(_VERSION)]).where(
                f"NOT {_DELETED}"
            ),
            self.schema,
        )

    def stored_rows(self) -> DataFrame:
        """Read all retained data files, including superseded rows and uncommitted writes."""
        folders = [
            files.escape_glob(self.log.part_folder(number))
            for number in self.log.stored_parts()
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else self.read()
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        deleted: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
        regroup: bool = True,
    ) -> int:
        """Atomically upsert ``rows`` (one per key), delete a disjoint set of ``deleted`` keys, and record ``notes``.

        Returns the number of rows written. The input is evaluated once and sorted by time within partitions. Pass
        ``regroup=False`` to skip the sort for rows read directly from another ``KeyedTable``.
        """
        self._tidy()
        snapshot = self.log.latest()
        version = self.log.next_version()
        delta_df = conform_to_schema(rows, self.schema).withColumn(_DELETED, lit(False))
        if deleted is not None and snapshot.parts:
            deleted_keys = conform_to_schema(deleted, self._key_schema)
            delta_df = delta_df.unionByName(
                deleted_keys.withColumn(_DELETED, lit(True)), allowMissingColumns=True
            )
            notes = {**(notes or {}), _LAST_DELETION: version}
        part = self._write(
            delta_df.withColumn(_VERSION, lit(version).cast("long")), version, regroup
        )
        self._commit(snapshot, snapshot.parts, part, notes)
        return part.rows

    def replace(
        self, rows: DataFrame, *, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        snapshot = self.log.latest()
        version = self.log.next_version()
        metadata_columns = {_DELETED: lit(False), _VERSION: lit(version).cast("long")}
        self._commit(
            snapshot,
            (),
            self._write(
                conform_to_schema(rows, self.schema).withColumns(metadata_columns),
                version,
            ),
            notes,
        )

    def compact(self) -> None:
        """Rewrite the table as a single base of large files, dropping superseded rows. Readers are unaffected."""
        snapshot = self.log.latest()
        if len(snapshot.parts) > 1:
            compacted_part = self._write(
                self._merged(snapshot.parts).where(f"NOT {_DELETED}"),
                self.log.next_version(),
            )
            self._commit(snapshot, (), compacted_part)

    def expire(self, retain: int) -> list[str]:
        """Expire old versions and their files, keeping ``retain`` previous versions; see ``TableLog.expire``."""
        parts_before = self.log.stored_parts()
        remaining = self.log.expire(retain)
        if removed_parts := set(parts_before) - set(self.log.stored_parts()):
            partitions = ", ".join(
                f"PARTITION (part = {number})" for number in removed_parts
            )
            self.spark.sql(
                f"ALTER TABLE {self._parts_name} DROP IF EXISTS {partitions}"
            )
        return remaining

    def _tidy(self) -> None:
        """Auto-compact to keep reads cheap. The base is rewritten only once deltas exceed a fixed share of its rows."""
        snapshot = self.log.latest()
        base = snapshot.parts[:1]
        deltas = snapshot.parts[1:]
        if len(deltas) < MAX_DELTAS:
            return
        if _count_rows(deltas) > MAX_DELTA_SHARE * _count_rows(base):
            self.compact()
        else:
            # Skip leading deltas that are larger than all later ones combined, to limit write amplification.
            merge_start = next(
                i
                for i, part in enumerate(deltas)
                if part.rows <= _count_rows(deltas[i + 1 :]) or i == len(deltas) - 2
            )
            compacted_part = self._write(
                self._merged(deltas[merge_start:]), self.log.next_version()
            )
            self._commit(snapshot, base + deltas[:merge_start], compacted_part)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Drop superseded rows from ``parts`` and coalesce into large files. Only keys are shuffled to find them."""
        stored_df = self.spark.table(self._parts_name).where(
            col("part").isin([part.number for part in parts])
        )
        indexed_df = stored_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )
        newest_first = Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        window_columns = {
            "_turn": row_number().over(newest_first),
            "_newest_part": first("part").over(newest_first),
        }
        # Match the read path: a base row is superseded only by an equal key in a delta.
        in_delta = expr(
            " AND ".join(
                ["_newest_part != part", *(f"{name} IS NOT NULL" for name in self.key)]
            )
        )
        in_base = col("part") == self.log.latest().parts[0].number
        superseded_df = indexed_df.withColumns(window_columns).where(
            when(in_base, in_delta).otherwise(col("_turn") > 1)
        )
        latest_df = with_membership(
            indexed_df, superseded_df, col("_row"), ["part", "_file"]
        ).where("NOT is_member")
        return latest_df.select(*self._stored_schema.names).coalesce(
            math.ceil(_count_rows(parts) / MERGED_FILE_ROWS)
        )

    def _write(self, rows: DataFrame, version: int, regroup: bool = True) -> Part:
        if regroup and self.time_column:
            rows = rows.sortWithinPartitions(self.time_column)
        files.claim_path(self.spark, self.log.part_folder(version))
        observation = Observation()
        write_parquet(
            rows.observe(observation, *size_aggregates(self._key_schema)),
            self.log.part_folder(version),
        )
        metrics = get_observed_metrics(observation, rows=0, bytes=0)
        return Part(version, metrics["rows"], metrics["bytes"])

    def _commit(
        self,
        last: Snapshot,
        kept: Sequence[Part],
        new: Part,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        all_notes = {_IDENTITY: uuid.uuid4().hex, **last.notes, **(notes or {})}
        parts = (*kept, new) if new.rows else tuple(kept)
        stored_schema = self._stored_schema
        snapshot = Snapshot(new.number, parts, stored_schema.toDDL(), all_notes)
        self.log.commit(snapshot)
        self._show(snapshot, stored_schema)
        if not new.rows:
            files.remove_if_claimed(self.spark, self.log.part_folder(new.number))

    def _show(self, snapshot: Snapshot, stored_schema: StructType) -> None:
        """Publish ``snapshot`` as the table's catalog view."""
        self._register(snapshot.parts)
        columns = ", ".join(
            f"`{name}`"
            for name in stored_schema.names
            if name not in _BOOKKEEPING.names
        )
        query = f"SELECT {columns} FROM ({self._live_sql(snapshot.parts)})"
        publish_view(self.spark, self.name, query, f"{_SHOWS}{snapshot.version}")

    def _register(self, parts: Sequence[Part]) -> None:
        if parts:
            partitions = " ".join(f"PARTITION (part = {part.number})" for part in parts)
            self.spark.sql(
                f"ALTER TABLE {self._parts_name} ADD IF NOT EXISTS {partitions}"
            )

    @property
    def _key_schema(self) -> StructType:
        return StructType([self.schema[name] for name in self.key])

    @property
    def _parts_name(self) -> str:
        return quote_identifier(f"{self.name}_parts")

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [
                column
                for column in self.spark.table(self._parts_name).schema
                if column.name != "part"
            ]
        )

    def _rows_sql(self, parts: Sequence[Part]) -> str:
        partition_filter = (
            f"part IN ({', '.join(str(part.number) for part in parts)})"
            if parts
            else "false"
        )
        return (
            f"SELECT * EXCEPT (part) FROM {self._parts_name} WHERE {partition_filter}"
        )

    def _newest_sql(self, parts: Sequence[Part]) -> str:
        """Build a query for the latest row per key in ``parts``, including tombstones."""
        if len(parts) < 2:
            return self._rows_sql(parts)
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {_VERSION} DESC) AS turn"
        return f"SELECT * EXCEPT (turn) FROM (SELECT *, {rank_expr} FROM ({self._rows_sql(parts)})) WHERE turn = 1"

    def _live_sql(self, parts: Sequence[Part]) -> str:
        """Build a query for the current rows. The base isn't shuffled as long as the delta keys can be broadcast."""
        base, deltas = parts[:1], parts[1:]
        if not deltas:
            return self._rows_sql(base)
        if len(deltas) > 1 and not _can_broadcast_keys(deltas):
            # Shuffle all parts once; the anti join below would shuffle the deltas a second time.
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {_VERSION} DESC) AS turn"
            ranked_sql = f"SELECT *, {rank_expr} FROM ({self._rows_sql(parts)})"
            return f"SELECT * EXCEPT (turn) FROM ({ranked_sql}) WHERE turn = 1 AND NOT {_DELETED}"
        hint = "/*+ BROADCAST(newer) */" if _can_broadcast_keys(deltas) else ""
        join_condition = " AND ".join(
            f"base.{name} = newer.{name}" for name in self.key
        )
        return f"""
            SELECT {hint} base.* FROM ({self._rows_sql(base)}) AS base
            LEFT ANTI JOIN ({self._rows_sql(deltas)}) AS newer ON {join_condition}
            UNION ALL SELECT * FROM ({self._newest_sql(deltas)}) WHERE NOT {_DELETED}"""


def is_keyed_table(spark: SparkSession, name: str) -> bool:
    """Return whether ``name`` refers to a ``KeyedTable`` in the catalog."""
    return (get_view_source(spark, name) or "").startswith(_SHOWS)


def _count_rows(parts: Sequence[Part]) -> int:
    return sum(part.rows for part in parts)


def _can_broadcast_keys(parts: Sequence[Part]) -> bool:
    return (
        _count_rows(parts) <= BROADCAST_KEYS
        and sum(part.key_bytes for part in parts) <= BROADCAST_BYTES
    )
