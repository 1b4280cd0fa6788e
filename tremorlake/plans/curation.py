"""Builds a repaired, deduplicated and declustered earthquake catalog for hazard studies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from tremorlake import schemas
from tremorlake.analytics.duplicates import (
    ORIGIN_COLUMNS,
    merge_duplicates,
    preferred_events,
)
from tremorlake.analytics.repairs import apply_repairs
from tremorlake.analytics.sequences import decluster, sequence_clusters
from tremorlake.functions.events import MAX_PLAUSIBLE_MAGNITUDE
from tremorlake.functions.sphere import has_valid_coordinates
from tremorlake.operators.cleaning import conform_to_schema, null_non_finite
from tremorlake.operators.joins import get_partition_count
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.scratch import materialize, materialize_with_count

IMPLAUSIBLE = "implausible"
DUPLICATE = "duplicate"
AFTERSHOCK = "aftershock"
INDEPENDENT = "independent"
_OUTCOME_COLUMNS = ("fate", "related_id", "sequence_id", "sequence_size")


class CurationResult(NamedTuple):
    """The preferred events with their outcome and sequence, the quarantined events, and the outcome for every id."""

    events: DataFrame
    quarantine: DataFrame
    fates: DataFrame


def build_combined_catalog(silver: DataFrame, bulletin: DataFrame) -> DataFrame:
    """Union silver events with the networks' bulletin solutions, whose ids are derived from ``solution_id``."""
    solutions = bulletin.withColumn("id", format_string("bulletin-%d", "solution_id"))
    return null_non_finite(
        conform_to_schema(silver, schemas.SILVER).union(
            conform_to_schema(solutions, schemas.SILVER)
        )
    )


def curate(
    events: DataFrame, places: DataFrame, curated_path: str, quarantine_path: str
) -> CurationResult:
    """Repair data errors, quarantine implausible events, deduplicate, flag aftershocks and cluster sequences.

    Event ids are preserved. ``related_id`` references a duplicate's preferred solution or an aftershock's mainshock.
    Neither output path may already exist, and the input is not modified.
    """
    repaired, row_count = materialize_with_count(
        apply_repairs(events, places), "repaired"
    )
    is_plausible = (
        col("magnitude") <= MAX_PLAUSIBLE_MAGNITUDE
    ) & has_valid_coordinates()
    quarantine = write_parquet(repaired.where(~is_plausible), quarantine_path)

    def repartition_by_id(df: DataFrame) -> DataFrame:
        """Bound the partition size to allow a shuffle hash join, which avoids sorting full rows."""
        return df.repartition(get_partition_count(events.sparkSession, row_count), "id")

    plausible = repaired.where(is_plausible)
    merged = materialize(
        merge_duplicates(plausible).where("id != preferred_id"), "merged"
    )
    origins = repartition_by_id(plausible.select("id", "magnitude", *ORIGIN_COLUMNS))
    preferred = materialize(
        preferred_events(origins, repartition_by_id(merged).hint("shuffle_hash")),
        "preferred",
    )
    outcome = when(col("independent"), INDEPENDENT).otherwise(AFTERSHOCK)
    classified = (
        repartition_by_id(plausible)
        .join(repartition_by_id(decluster(preferred)).hint("shuffle_hash"), "id")
        .join(
            repartition_by_id(sequence_clusters(preferred)).hint("shuffle_hash"), "id"
        )
        .withColumns({"fate": outcome, "related_id": col("mainshock_id")})
    )
    curated = write_parquet(
        classified.select(*events.columns, *_OUTCOME_COLUMNS), curated_path
    )

    duplicates = merged.selectExpr("id", "preferred_id AS related_id")
    outcomes = (
        curated.select("id", *_OUTCOME_COLUMNS)
        .unionByName(
            duplicates.withColumn("fate", lit(DUPLICATE)), allowMissingColumns=True
        )
        .unionByName(
            quarantine.select("id", lit(IMPLAUSIBLE).alias("fate")),
            allowMissingColumns=True,
        )
    )
    return CurationResult(curated, quarantine, outcomes)
