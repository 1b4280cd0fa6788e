"""Gazetteer analytics: nearest-place lookups, country label audits and per-place exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    lower,
    struct,
    substring_index,
    trim,
)

from tremorlake.functions.events import MODERATE_FROM, STRONG_FROM
from tremorlake.functions.numbers import is_finite
from tremorlake.functions.sphere import (
    AXES,
    has_valid_coordinates,
    squared_chord_length,
    unit_vector,
)
from tremorlake.operators.geocoding import UNRESOLVED, Geocoder
from tremorlake.operators.grid import Grid
from tremorlake.operators.keyed import first_per_key, upsert
from tremorlake.operators.nearest import PlaceIndex
from tremorlake.operators.proximity import (
    MAX_BUCKET_SIZE,
    ProximitySearch,
    with_spacetime_coordinates,
)


def filter_geocodable(reports: DataFrame) -> DataFrame:
    """Return the reports with finite coordinates. Out-of-range values can still be geocoded."""
    return reports.where(is_finite("latitude") & is_finite("longitude"))


def with_nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Add the nearest place and ``distance_deg``, measuring in raw degrees as the geocoder does."""
    place_details = places.select(
        "place_id", col("name").alias("place_name"), "admin1", "cc"
    )
    matches = PlaceIndex.build(places).join_nearest(points, place_details)
    return matches.select(
        *points.columns, *place_details.columns, col("distance").alias("distance_deg")
    )


def find_nearest_great_circle(
    events: DataFrame, places: DataFrame, k: int = 3
) -> DataFrame:
    """Return each event's ``k`` nearest places by great-circle distance, valid at the poles and antimeridian too."""
    points = events.where(has_valid_coordinates()).select("id", "latitude", "longitude")
    matches = PlaceIndex.build(places, spherical=True, k=k).join_nearest(
        points, places.select("place_id", "cc")
    )
    return matches.where(col("place_rank").isNotNull()).select(
        "id", "place_rank", "place_id", "cc", col("distance").alias("distance_km")
    )


def audit_country_labels(events: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Break down each stored country's events by the country geocoded from their coordinates."""
    # Keep the id so that otherwise identical rows get different salts in the join against a large gazetteer.
    labelled = events.where(col("country").isNotNull()).select(
        "id", "country", "latitude", "longitude"
    )
    stored = col("stored_country")
    geocoded = col("geocoded_country")
    count = col("event_count")
    return (
        geocoder.with_label(labelled)
        .groupBy(
            col("country").alias("stored_country"),
            coalesce("label.country", lit(UNRESOLVED)).alias("geocoded_country"),
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "event_share", count / F.sum(count).over(Window.partitionBy(stored))
        )
        .withColumn("agrees", stored == geocoded)
    )


def apply_place_updates(places: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the gazetteer with each place's latest update applied as an insert, update or delete."""
    latest_updates = first_per_key(updates, ["place_id"], [desc("update_id")]).select(
        *places.columns, "removed"
    )
    merged = upsert(
        places.withColumn("removed", lit(False)), latest_updates, ["place_id"]
    )
    return merged.where(~col("removed")).select(*places.columns)


def find_geocoding_changes(
    events: DataFrame, old_places: DataFrame, new_places: DataFrame
) -> DataFrame:
    """Find, in one pass, the events whose nearest place or country code differs between two gazetteers."""
    points = events.select("id", "latitude", "longitude")
    for version, places in (("old", old_places), ("new", new_places)):
        matches = PlaceIndex.build(places).join_nearest(
            points, places.select("place_id", "cc")
        )
        points = matches.select(
            *points.columns, struct("place_id", "cc").alias(version)
        )
    return points.where("old != new").selectExpr(
        "id",
        "old.place_id AS old_place_id",
        "new.place_id AS new_place_id",
        "old.cc AS old_cc",
        "new.cc AS new_cc",
    )


def match_location_text(events: DataFrame, places: DataFrame) -> DataFrame:
    """Match the text before the first comma of each event's location to the nearest place with that name.

    The spatial index is grouped by name, which avoids comparing an event with every place of that name.
    """

    def normalize_name(name: Column) -> Column:
        return trim(lower(name)).alias("plain_name")

    named_places = places.where(col("name").isNotNull()).select(
        "place_id", "lat", "lon", "cc", normalize_name(col("name"))
    )
    name_groups = named_places.groupBy("plain_name").agg(
        F.min("place_id").alias("place_group"), F.count("*").alias("candidate_count")
    )
    index = PlaceIndex.build(
        named_places.join(name_groups, "plain_name"), spherical=True, grouped=True
    )
    points = (
        events.where(has_valid_coordinates() & col("location").contains(","))
        .select(
            "id",
            "latitude",
            "longitude",
            normalize_name(substring_index("location", ",", 1)),
        )
        .join(index.gazetteer_side(name_groups), "plain_name", "left")
        .fillna({"candidate_count": 0})
    )
    return index.join_nearest(points, named_places.select("place_id", "cc")).select(
        "id", "candidate_count", "place_id", "cc", col("distance").alias("distance_km")
    )


def compute_place_exposure(
    events: DataFrame,
    places: DataFrame,
    *,
    km: float = 100.0,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Aggregate the Moderate and Strong events within ``km`` of each place."""
    magnitude = col("magnitude")
    count_exprs = {
        "event_count": lit(1),
        "strong_count": magnitude >= STRONG_FROM,
        "tsunami_count": col("tsunami"),
    }
    significant_events = with_spacetime_coordinates(
        events.where(magnitude >= MODERATE_FROM),
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
        magnitude.alias("max_magnitude"),
        col("date_time").alias("last_time"),
    )
    place_points = places.select(
        "place_id", col("lat").alias("latitude"), col("lon").alias("longitude")
    )
    place_points = place_points.withColumns(unit_vector())
    measures = dict.fromkeys(count_exprs, F.sum) | {
        "max_magnitude": F.max,
        "last_time": F.max,
    }
    grid = Grid(km)
    totals = ProximitySearch(squared_chord_length(km), crowd=crowd).totals(
        grid.around(place_points, km).select("bucket", "place_id", *AXES),
        grid.home(significant_events).select("bucket", *AXES, *measures),
        by=["place_id"],
        measures=measures,
    )
    return (
        places.select("place_id", "cc")
        .join(totals, "place_id", "left")
        .fillna(0, subset=list(count_exprs))
    )
