"""Corrections for common data errors from the reporting networks. Stored tables are not modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, struct, when

from tremorlake.analytics.feed import match_country_spellings
from tremorlake.analytics.places import match_location_text
from tremorlake.functions.events import MAX_PLAUSIBLE_MAGNITUDE, event_id
from tremorlake.operators.country_stats import (
    summarize_magnitude_counts,
    count_by_magnitude,
)
from tremorlake.operators.joins import BROADCAST_KEYS, measure

# Location text refers to a place only within roughly this distance; beyond it, it refers to a sea region.
NAMED_PLACE_RADIUS_KM = 700.0


def _as_decimal_sql(col_name: str) -> str:
    """Return SQL that casts a column to decimal. Double arithmetic would add rounding error to the event id."""
    return f"try_cast({col_name} AS decimal(21,18))"


def _is_0_360_longitude(col_name: str) -> Column:
    return (col(col_name) > 180) & (col(col_name) <= 360)


def _normalize_longitude(col_name: str) -> Column:
    return when(
        _is_0_360_longitude(col_name),
        expr(f"double({_as_decimal_sql(col_name)} - 360)"),
    ).otherwise(col(col_name))


def _find_swapped_coordinates(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ids of events whose named place is far from their coordinates but near the swapped ones."""
    stack_expr = "stack(2, false, latitude, longitude, true, longitude, latitude) AS (mirrored, latitude, longitude)"
    candidates = events.where(
        "abs(latitude) <= 90 AND abs(longitude) <= 90"
    ).selectExpr("id", "location", stack_expr)
    matches = match_location_text(
        candidates.withColumn("id", struct("id", "mirrored")), places
    )
    swap_evidence = matches.where(
        (col("distance_km") <= NAMED_PLACE_RADIUS_KM) == col("id.mirrored")
    )
    return (
        swap_evidence.groupBy(col("id.id").alias("id"))
        .count()
        .where("count = 2")
        .selectExpr("id", "true AS misplaced")
    )


def apply_repairs(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return all events with corrected magnitude and coordinates, listing any errors found in ``faults``.

    Corrects a decimal point shifted one place right, a longitude in the 0-360 convention, and swapped
    coordinates; one event may have all three. A swap that leaves both values in range is detected from the place
    named in the event's location. Sentinel values such as -9999 are left unchanged.
    """
    # A latitude in the 0-360 convention can only be a swapped longitude.
    latitude = when(
        F.abs(_normalize_longitude("longitude")) <= 90, _normalize_longitude("latitude")
    ).otherwise(col("latitude"))
    is_wrapped = _is_0_360_longitude("longitude") | (latitude != col("latitude"))
    flags = {"beyond_pole": F.abs("latitude") > 90, "wrapped": is_wrapped}
    normalized = events.withColumns(
        {"latitude": latitude, "longitude": _normalize_longitude("longitude"), **flags}
    )
    flagged = measure(
        _find_swapped_coordinates(normalized, places), BROADCAST_KEYS
    ).join_to(normalized, ["id"], "left")

    magnitude, lat, lon = map(col, ("magnitude", "latitude", "longitude"))
    is_swapped = (
        (F.abs(lon) <= 90)
        & (F.abs(lat) <= 180)
        & (col("beyond_pole") | col("misplaced"))
    )
    has_decimal_shift = (magnitude > MAX_PLAUSIBLE_MAGNITUDE) & (
        magnitude <= 10 * MAX_PLAUSIBLE_MAGNITUDE
    )
    fault_conditions = {
        "slipped_decimal": has_decimal_shift,
        "swapped_coordinates": is_swapped,
        "longitude_past_180": col("wrapped"),
    }
    repaired_columns = {
        "faults": concat_ws(
            ",",
            *(when(condition, name) for name, condition in fault_conditions.items()),
        ),
        "magnitude": when(
            has_decimal_shift, expr(f"double({_as_decimal_sql('magnitude')} * 0.1)")
        ).otherwise(magnitude),
        "latitude": when(is_swapped, lon).otherwise(lat),
        "longitude": when(is_swapped, lat).otherwise(lon),
    }
    return flagged.withColumns(repaired_columns).select(*events.columns, "faults")


def suggest_repairs(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return the events that ``apply_repairs`` changes, with the corrected values and the resulting ``new_id``."""
    repaired = apply_repairs(events, places).where(col("faults") != "")
    return repaired.select(
        "id", "faults", "magnitude", "latitude", "longitude", event_id().alias("new_id")
    )


def aggregate_by_canonical_name(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute country statistics, merging all spellings of a country under its name in the lookup table.

    An unmatched spelling keeps its own row. Names are mapped on the aggregated counts, not on the events.
    """
    name_mapping = match_country_spellings(events, countries).select(
        col("spelling").alias("country"), "country_name"
    )
    magnitude_counts = count_by_magnitude(events).join(name_mapping, "country")
    return summarize_magnitude_counts(
        magnitude_counts.withColumn("country", coalesce("country_name", "country"))
    )
