"""Maintenance jobs for silver: quarantining reports, compacting, exporting by year and repairing ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    when,
    year,
)

from tremorlake import schemas
from tremorlake.functions.evaluation import pushdown_barrier
from tremorlake.functions.events import event_id
from tremorlake.functions.numbers import finite_or_null
from tremorlake.functions.times import parse_event_time
from tremorlake.operators.cleaning import conform_to_schema, null_non_finite
from tremorlake.sources.parquet import read_parquet, write_parquet
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import KeyedTable

YEAR_COLUMN = "event_year"


class QuarantineResult(NamedTuple):
    """The valid and quarantined reports. Every input report is in exactly one of the two."""

    valid: DataFrame
    quarantined: DataFrame


class RekeyResult(NamedTuple):
    """The repaired table, and an (old_id, new_id, outcome) mapping for each incorrect id."""

    repaired: DataFrame
    mapping: DataFrame


def report_validation_errors() -> Column:
    """Return a report's validation errors as a comma-separated string, which is empty if the report is valid."""
    magnitude = finite_or_null("magnitude")
    date_time = col("date_time")
    error_conditions = {
        "missing_magnitude": magnitude.isNull(),
        "missing_date_time": date_time.isNull(),
        "missing_latitude": finite_or_null("latitude").isNull(),
        "missing_longitude": finite_or_null("longitude").isNull(),
        "nonpositive_magnitude": magnitude <= 0,
        "bad_date": date_time.isNotNull() & parse_event_time().isNull(),
    }
    return concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )


def quarantine_reports(
    reports: DataFrame, valid_path: str, quarantine_path: str
) -> QuarantineResult:
    """Quarantine invalid reports with all their columns and ``reasons``, so that no delivery has to be rejected.

    Neither output path may already exist.
    """
    validated = reports.withColumn("reasons", report_validation_errors())
    return QuarantineResult(
        write_parquet(
            validated.where(col("reasons") == "").drop("reasons"), valid_path
        ),
        write_parquet(validated.where(col("reasons") != ""), quarantine_path),
    )


def compact_table(table: KeyedTable, retain: int = 0) -> list[str]:
    """Compact a table's deltas into large files and expire data unused by its current and ``retain`` prior versions.

    A run only deletes directories that it wrote itself. Unreferenced directories from earlier runs are returned,
    so that the storage owner can delete them once they have no active readers.
    """
    table.compact()
    return table.expire(retain)


def count_stored_rows_by_year(table: KeyedTable, count_column: str) -> DataFrame:
    """Count rows per year, as ``count_column``, across all files that an events table currently retains."""
    counts = (
        table.stored_rows()
        .groupBy(year("date_time").alias(YEAR_COLUMN))
        .agg(count("*").alias(count_column))
    )
    return materialize(counts, "stored-rows")


def export_by_year(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the silver events partitioned by year, and read the export back."""
    events = null_non_finite(conform_to_schema(silver, schemas.SILVER)).withColumn(
        YEAR_COLUMN, year("date_time")
    )
    writer = (
        events.hint("rebalance", YEAR_COLUMN)
        .write.partitionBy(YEAR_COLUMN)
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite").parquet(path)
    return read_parquet(silver.sparkSession, path, events.schema)


def describe_export(exported: DataFrame) -> DataFrame:
    """Return summary statistics for each year partition of an export."""
    return exported.groupBy(YEAR_COLUMN).agg(
        count("*").alias("event_count"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
        count_distinct("country").alias("country_count"),
        F.max("magnitude").alias("max_magnitude"),
    )


def find_id_repairs(silver: DataFrame) -> DataFrame:
    """Map each stored id that differs from ``event_id`` to the correct id and its outcome: rekeyed or dropped.

    Among an event's duplicate rows, the one that already has the correct id is kept, or else the lowest id.
    """
    stored_id = col("id").alias("old_id")
    ids = silver.select(stored_id, pushdown_barrier(event_id()).alias("new_id"))
    mismatched = materialize(ids.where("old_id != new_id"), "misfits")
    target_ids = mismatched.select(col("new_id").alias("old_id")).distinct()
    existing_ids = (
        silver.select(stored_id)
        .join(target_ids, "old_id", "left_semi")
        .join(mismatched, "old_id", "left_anti")
    )
    min_old_ids = mismatched.groupBy("new_id").agg(F.min("old_id").alias("old_id"))
    ids_to_rekey = min_old_ids.join(existing_ids.toDF("new_id"), "new_id", "left_anti")
    outcomes = ids_to_rekey.select("old_id", lit("rekeyed").alias("outcome"))
    return mismatched.join(outcomes, "old_id", "left").fillna({"outcome": "dropped"})


def rekey(silver: DataFrame, repaired_path: str, mapping_path: str) -> RekeyResult:
    """Write a deduplicated copy of silver with corrected ids, and the mapping from old ids to new ones.

    Neither output path may already exist, so the source table can't be overwritten.
    """
    mapping = write_parquet(find_id_repairs(silver), mapping_path)
    repaired = (
        silver.join(mapping, col("id") == col("old_id"), "left")
        .where(~col("outcome").eqNullSafe("dropped"))
        .withColumn("id", coalesce("new_id", "id"))
        .select(*silver.columns)
    )
    return RekeyResult(write_parquet(repaired, repaired_path), mapping)
