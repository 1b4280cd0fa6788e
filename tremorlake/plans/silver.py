"""Silver layer: one cleaned, keyed and geocoded row per event, accumulated across all deliveries."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from tremorlake import schemas
from tremorlake.operators import cleaning
from tremorlake.operators.cleaning import DeliveryOrdering
from tremorlake.operators.geocoding import UNRESOLVED, Geocoder
from tremorlake.plans.layers import silver_table
from tremorlake.plans.rejections import store_rejections
from tremorlake.sources.scratch import get_observed_metrics

log = logging.getLogger(__name__)


class BatchMetrics(NamedTuple):
    """Row, column and unresolved-location counts for a cleaned batch."""

    rows: int
    columns: int
    unresolved_locations: int


class ObservedBatch:
    """Geocoded rows with an ``Observation`` that collects metrics during the write, avoiding an extra pass."""

    def __init__(self, geocoded: DataFrame):
        self._observation = Observation()
        self.rows = geocoded.observe(
            self._observation,
            count("*").alias("rows"),
            count_if(col("origin") == UNRESOLVED).alias("unresolved"),
        )

    def report(self) -> BatchMetrics:
        """Log and return the batch metrics. Call this only after the rows have been written."""
        counts = get_observed_metrics(self._observation, rows=0, unresolved=0)
        metrics = BatchMetrics(
            counts["rows"], len(self.rows.drop("origin").columns), counts["unresolved"]
        )
        log.info("The batch has %d rows and %d columns.", metrics.rows, metrics.columns)
        if metrics.unresolved_locations:
            log.warning(
                "%d locations could not be resolved.", metrics.unresolved_locations
            )
        return metrics


class CleaningResult(NamedTuple):
    """The cleaned rows, and the rejected deliveries with their rejection reasons."""

    events: DataFrame
    rejected: DataFrame


class SilverLoadResult(NamedTuple):
    """The silver table after a load, the rejected deliveries, and metrics for the loaded batch."""

    table: DataFrame
    rejected: DataFrame
    metrics: BatchMetrics


def standardize(bronze: DataFrame) -> DataFrame:
    """Rename and cast bronze columns to the expected schema, dropping extras. Fails if a required column is missing."""
    renamed = cleaning.normalize_names(cleaning.rename_columns(bronze))
    ordering = DeliveryOrdering.of(renamed)
    ordering_columns = {*ordering.delivery, ordering.position}
    cleaning.require_columns(renamed, {*schemas.SOURCE_COLUMNS, *ordering_columns})
    metadata_types = {
        field.name: field.dataType
        for field in renamed.schema
        if field.name in {*ordering_columns, "missing_columns"}
    }
    return cleaning.conform_to_schema(
        renamed, schemas.build_schema(schemas.SOURCE, **metadata_types)
    )


def accept_deliveries(reports: DataFrame, ordering: DeliveryOrdering) -> CleaningResult:
    """Clean and assign ids to the reports from valid deliveries, and return them with the rejected deliveries."""
    rejected = cleaning.find_rejected_deliveries(reports, ordering)
    return CleaningResult(
        cleaning.get_accepted_reports(reports, ordering, rejected), rejected.rows
    )


def clean_deliveries(bronze: DataFrame, geocoder: Geocoder) -> CleaningResult:
    """Build silver rows from the latest accepted report for each event, with the ``origin`` of its location.

    Geocoding runs after deduplication, so each event is looked up once however often it was reported.
    """
    reports = standardize(bronze)
    ordering = DeliveryOrdering.of(reports)
    accepted, rejected = accept_deliveries(reports, ordering)
    latest = cleaning.conform_to_schema(
        cleaning.get_latest_per_event(accepted, ordering), schemas.SILVER
    )
    return CleaningResult(geocoder.backfill(latest), rejected)


def load_silver(
    spark: SparkSession, bronze_path: str, table_name: str, geocoder: Geocoder
) -> SilverLoadResult:
    """Upsert the deliveries in a bronze folder into the silver table, keyed by id.

    Nothing is written if the bronze data or a required column is missing. Rejected deliveries are stored in a
    separate table alongside silver. The load is idempotent.
    """
    cleaned = clean_deliveries(spark.read.parquet(bronze_path), geocoder)
    store_rejections(cleaned.rejected, table_name)
    batch = ObservedBatch(cleaned.events)
    table = silver_table(spark, table_name)
    table.upsert(batch.rows)
    return SilverLoadResult(table.read(), cleaned.rejected, batch.report())
