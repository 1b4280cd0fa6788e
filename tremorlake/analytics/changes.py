"""What deliveries change in the stored tables, and whether the tables still agree with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tremorlake.operators.cleaning import (
    get_accepted_reports,
    get_latest_per_delivery,
    null_non_finite,
)
from tremorlake.operators.geocoding import Geocoder
from tremorlake.schemas import SOURCE_COLUMNS

# Statistics columns to reconcile, mapped to their suffixes in the output column names.
_RECONCILED_COLUMNS = {
    "eq_count": "count",
    "max_magnitude": "max",
    "min_magnitude": "min",
    "tsunami_count": "tsunamis",
}


def _values_struct() -> Column:
    """Pack an event's source columns into a struct, whose fields are compared with null-safe equality."""
    return struct(*SOURCE_COLUMNS)


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``outcome`` column marking each silver row as inserted, updated or unchanged since ``before``."""
    previous_values = null_non_finite(before).select(
        "id", _values_struct().alias("earlier")
    )
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == _values_struct(), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_values, "id", "left").select(
        *after.columns, change_type.alias("outcome")
    )


def change_feed(
    snapshot: DataFrame, reports: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Return one row per delivery and id whose values differ from those stored just before that delivery."""
    incoming = geocoder.backfill(get_latest_per_delivery(get_accepted_reports(reports)))
    previous_values = lag("new").over(
        Window.partitionBy("id").orderBy("ingest_timestamp")
    )
    old, new = col("old"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(SOURCE_COLUMNS)
    )
    return (
        incoming.select("ingest_timestamp", "id", _values_struct().alias("new"))
        .join(
            null_non_finite(snapshot).select("id", _values_struct().alias("stored")),
            "id",
            "left",
        )
        .withColumn("old", coalesce(previous_values, "stored"))
        .where(~old.eqNullSafe(new))
        .select(
            "ingest_timestamp",
            "id",
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            when(old.isNotNull(), concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            old["country"].alias("old_country"),
            new["country"].alias("new_country"),
        )
    )


def build_version_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event's alert and tsunami flag.

    Reports are first deduplicated to one row per id and delivery.
    """
    history_window = Window.partitionBy("id").orderBy("ingest_timestamp")
    tracked_values = struct("alert", "tsunami")
    remaining_deliveries = (
        count("*").over(Window.partitionBy("id"))
        - row_number().over(history_window)
        + 1
    )
    return (
        get_latest_per_delivery(get_accepted_reports(reports))
        .withColumns(
            {
                "opens": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(history_window)
                ),
                "left": remaining_deliveries,
            }
        )
        .where("opens")
        .select(
            "id",
            row_number().over(history_window).alias("version_no"),
            "alert",
            "tsunami",
            col("ingest_timestamp").alias("valid_from"),
            lead("ingest_timestamp").over(history_window).alias("valid_to"),
            (col("left") - lead("left", default=0).over(history_window)).alias(
                "delivery_count"
            ),
        )
    )


def reconcile_stats(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return countries whose published statistics are missing, orphaned or outdated, with values from both sides."""
    sides = {"published": published, "fresh": recomputed}
    old, new = (
        stats.select("country", struct(*_RECONCILED_COLUMNS).alias(side))
        for side, stats in sides.items()
    )
    status = (
        when(col("published").isNull(), "unpublished")
        .when(col("fresh").isNull(), "orphaned")
        .otherwise("outdated")
    )
    value_columns = (
        col(side)[name].alias(f"{side}_{suffix}")
        for name, suffix in _RECONCILED_COLUMNS.items()
        for side in sides
    )
    return (
        old.join(new, "country", "full")
        .where(~col("published").eqNullSafe(col("fresh")))
        .select("country", status.alias("status"), *value_columns)
    )


def compare_layer_counts(
    silver: DataFrame, detail: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the silver and detail row counts alongside the published statistics for each country in silver."""

    def count_by_country(df: DataFrame, count_column: str) -> DataFrame:
        return (
            df.where(col("country").isNotNull())
            .groupBy("country")
            .agg(count("*").alias(count_column))
        )

    return (
        count_by_country(silver, "silver_rows")
        .join(count_by_country(detail, "detail_rows"), "country", "left")
        .join(
            stats.select("country", "eq_count", "max_magnitude", "tsunami_count"),
            "country",
            "left",
        )
        .fillna({"detail_rows": 0})
    )
