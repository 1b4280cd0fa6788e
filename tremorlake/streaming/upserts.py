"""Streaming jobs that incrementally update the silver table and country statistics from reports.

Each stored row tracks its source report, so a stale report that arrives late cannot overwrite it and the
result is independent of batch boundaries and arrival order. Invalid reports are skipped individually.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, struct

from tremorlake import schemas
from tremorlake.operators import cleaning
from tremorlake.operators.country_stats import (
    summarize_magnitude_counts,
    count_by_magnitude,
)
from tremorlake.operators.geocoding import Geocoder
from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.operators.keyed import first_per_key, drop_stale_rows
from tremorlake.plans.layers import stats_table
from tremorlake.schemas import DOUBLE, LONG, NATURAL_KEY, TEXT, TIME, build_schema
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import KeyedTable
from tremorlake.streaming.runner import StreamJob, foreach_batch_with_cleanup

_REPORT_METADATA = build_schema(ingest_timestamp=TIME, report_id=LONG)
_STATS_INPUT_SCHEMA = build_schema(
    **{
        name: schemas.SILVER[name].dataType
        for name in (*NATURAL_KEY, "country", "tsunami")
    }
)
_COUNTS_SCHEMA = build_schema(
    country=TEXT, magnitude=DOUBLE, events=LONG, tsunamis=LONG
)


class UpsertChanges(NamedTuple):
    """The batch rows to upsert and the existing rows they replace."""

    winners: DataFrame
    replaced: DataFrame


def compute_upsert_changes(
    table: KeyedTable, batch_df: DataFrame, precedence: Column
) -> UpsertChanges:
    """Compare a batch (one row per key) with the existing rows for its keys, using one table scan and no shuffle."""
    if not table.log.latest().parts:
        return UpsertChanges(batch_df, table.read())
    batch_df = materialize(batch_df, "batch")
    existing_df = materialize(
        table.lookup(measure(batch_df.select(*table.key), BROADCAST_KEYS)), "rivals"
    )
    matched_df = existing_df.join(
        batch_df.select(*table.key, precedence.alias("challenge")), list(table.key)
    )
    return UpsertChanges(
        drop_stale_rows(batch_df, existing_df, table.key, precedence),
        matched_df.where(precedence <= col("challenge")),
    )


def _compute_report_changes(table: KeyedTable, reports: DataFrame) -> UpsertChanges:
    """Compute upsert changes, preferring the latest ``ingest_timestamp`` and then the lowest ``report_id`` per key."""
    latest_reports = first_per_key(
        reports, table.key, [desc("ingest_timestamp"), "report_id"]
    )
    return compute_upsert_changes(
        table,
        latest_reports,
        struct("ingest_timestamp", bitwise_not("report_id").alias("earliness")),
    )


def upsert_silver(reports: DataFrame, table_name: str, geocoder: Geocoder) -> StreamJob:
    """Clean, geocode and upsert reports as they arrive. The result has the silver schema."""
    spark = reports.sparkSession
    table = KeyedTable(
        spark,
        table_name,
        build_schema(schemas.SILVER, _REPORT_METADATA),
        ("id",),
        "date_time",
    ).create()
    cleaned_reports = (
        cleaning.filter_valid_reports(reports)
        .transform(cleaning.with_id)
        .transform(cleaning.null_non_finite)
        .transform(cleaning.fill_alert)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            geocoder.backfill(_compute_report_changes(table, batch_df).winners)
        )

    return StreamJob(
        spark,
        foreach_batch_with_cleanup(cleaned_reports, upsert_batch, table),
        lambda: table.read().drop(*_REPORT_METADATA.names),
    )


def maintain_country_stats(
    reports: DataFrame, table_name: str, geocoder: Geocoder
) -> StreamJob:
    """Incrementally maintain country statistics as events are inserted, updated or reassigned to another country.

    Uses two auxiliary tables: the event columns that the statistics need, and their aggregated counts. Each batch
    adds its events to the counts and subtracts the events they replace. A full recount is needed only if the job
    stopped between the commits to these two tables.
    """
    spark = reports.sparkSession
    stats = stats_table(spark, table_name)
    events = KeyedTable(
        spark,
        f"{table_name}_events",
        build_schema(_STATS_INPUT_SCHEMA, _REPORT_METADATA),
        NATURAL_KEY,
        "date_time",
    ).create()
    counts = KeyedTable(
        spark, f"{table_name}_tallies", _COUNTS_SCHEMA, ("country", "magnitude")
    ).create()

    def update_stats(batch_df: DataFrame, _batch_id: int) -> None:
        if counts.behind(events) is not None:
            counts.replace(count_by_magnitude(events.read()), notes=events.position)
        previous_version = events.log.latest().version
        upserts_df, replaced_df = _compute_report_changes(events, batch_df)
        events.upsert(geocoder.backfill(upserts_df))
        retractions = count_by_magnitude(replaced_df).selectExpr(
            *counts.key, "-events", "-tsunamis"
        )
        combined_counts = (
            counts.read()
            .union(count_by_magnitude(events.written_since(previous_version)))
            .union(retractions)
        )
        updated_counts = combined_counts.groupBy(*counts.key).agg(
            F.sum("events").alias("events"), F.sum("tsunamis").alias("tsunamis")
        )
        counts.replace(updated_counts.where("events > 0"), notes=events.position)
        stats.replace(summarize_magnitude_counts(counts.read()))

    valid_reports = cleaning.filter_valid_reports(reports).select(
        *events.schema.names, "continent"
    )
    return StreamJob(
        spark,
        foreach_batch_with_cleanup(valid_reports, update_stats, events, counts, stats),
        stats.read,
    )
