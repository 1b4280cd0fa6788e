"""Geocoding, place lookup and map queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import maps, places
from tremorlake.plans.silver import ObservedBatch
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.workspace import build_geocoder
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.scratch import materialize, new_scratch_path

_LOCATABLE = "locatable AS (SELECT * FROM quake_reports WHERE isfinite(latitude) AND isfinite(longitude))"


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-geocode each report to the nearest place, with no distance limit."""
    data = Dataset(spark, data_dir)
    points = places.filter_geocodable(data.reports).select(
        "report_id", "latitude", "longitude"
    )
    return places.with_nearest_place(points, data.places).drop("latitude", "longitude")


NEAREST_PLACE_SQL = f"""
    WITH {_LOCATABLE}
    SELECT report_id, place_id, place_name, admin1, cc, distance_deg
    FROM locatable JOIN {sql.nearest_place_sql("locatable")} USING (latitude, longitude)"""


def location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each report's continent and country, record their origin, and log a warning for failed lookups."""
    data = Dataset(spark, data_dir)
    geocoded = build_geocoder(data).backfill(places.filter_geocodable(data.reports))
    batch = ObservedBatch(
        geocoded.select("report_id", "continent", "country", "origin")
    )
    materialized = materialize(batch.rows, "locations")
    batch.report()
    return materialized


LOCATION_BACKFILL_SQL = f"""
    WITH {_LOCATABLE} SELECT report_id, continent, country, origin FROM {sql.backfill_location_sql("locatable")}"""


def nearest_places_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest places to each event by great-circle distance."""
    data = Dataset(spark, data_dir)
    return places.find_nearest_great_circle(data.catalog, data.places)


_TO_PLACE = sql.km("e", "p", "lat", "lon")
NEAREST_PLACES_GREAT_CIRCLE_SQL = f"""
    WITH reach AS (
        SELECT id, latitude, longitude, min({_TO_PLACE}, 3)[-1] AS third
        FROM quake_catalog e, places p WHERE {sql.HAS_VALID_COORDINATES} GROUP BY ALL)
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY {_TO_PLACE}, place_id)::INTEGER AS place_rank,
        place_id, cc, {_TO_PLACE} AS distance_km
    FROM reach e JOIN places p ON lat BETWEEN latitude - third / 111 AND latitude + third / 111
    WHERE distance_km <= third QUALIFY place_rank <= 3"""


def country_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's stored country with the country geocoded from its coordinates."""
    data = Dataset(spark, data_dir)
    return places.audit_country_labels(data.catalog, build_geocoder(data))


COUNTRY_LABEL_AUDIT_SQL = f"""
    SELECT country AS stored_country,
        CASE WHEN cc = 'TL' THEN 'Timor Leste' WHEN continent_code IS NOT NULL THEN country_name
            ELSE 'unresolved' END AS geocoded_country,
        count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY stored_country) AS event_share,
        stored_country = geocoded_country AS agrees
    FROM quake_catalog LEFT JOIN {sql.nearest_place_sql("quake_catalog")} USING (latitude, longitude)
    LEFT JOIN countries USING (cc)
    WHERE country IS NOT NULL GROUP BY stored_country, geocoded_country"""


def gazetteer_update_regeocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated gazetteer, and list the events whose geocoding result changes."""
    data = Dataset(spark, data_dir)
    updated_places = places.apply_place_updates(data.places, data.place_updates)
    return places.find_geocoding_changes(
        data.catalog,
        data.places,
        write_parquet(updated_places, new_scratch_path(spark, "gazetteer")),
    )


GAZETTEER_UPDATE_REGEOCODE_SQL = f"""
    WITH edition AS (
        SELECT * FROM places WHERE place_id NOT IN (SELECT place_id FROM place_updates)
        UNION ALL BY NAME
        SELECT * EXCLUDE (update_id, removed) FROM place_updates
        QUALIFY update_id = max(update_id) OVER (PARTITION BY place_id) AND NOT removed)
    SELECT id, old.place_id AS old_place_id, new.place_id AS new_place_id, old.cc AS old_cc, new.cc AS new_cc
    FROM quake_catalog
    LEFT JOIN {sql.nearest_place_sql("quake_catalog")} old USING (latitude, longitude)
    LEFT JOIN {sql.nearest_place_sql("quake_catalog", "edition")} new USING (latitude, longitude)
    WHERE (old_place_id, old_cc) IS DISTINCT FROM (new_place_id, new_cc)"""


def location_text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each event's location text to a place, using distance to disambiguate places with the same name."""
    data = Dataset(spark, data_dir)
    return places.match_location_text(data.catalog, data.places)


LOCATION_TEXT_MATCH_SQL = f"""
    SELECT id, count(place_id) OVER (PARTITION BY id) AS candidate_count, place_id, cc,
        CASE WHEN place_id IS NOT NULL THEN {_TO_PLACE} END AS distance_km
    FROM quake_catalog e
    LEFT JOIN places p ON trim(lower(name), ' ') = trim(lower(split_part(location, ',', 1)), ' ')
    WHERE {sql.HAS_VALID_COORDINATES} AND contains(location, ',')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, place_id) = 1"""


def place_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Moderate and Strong events within 100 km of each place."""
    data = Dataset(spark, data_dir)
    return places.compute_place_exposure(data.catalog, data.places)


PLACE_EXPOSURE_SQL = f"""
    WITH near AS (
        SELECT place_id, e.* FROM quake_catalog e JOIN places p ON lat BETWEEN latitude - 1 AND latitude + 1
        WHERE magnitude >= 5 AND {sql.HAS_VALID_COORDINATES} AND {_TO_PLACE} <= 100)
    SELECT place_id, cc, count(id) AS event_count, count(id) FILTER (magnitude >= 7) AS strong_count,
        coalesce(sum(tsunami), 0)::BIGINT AS tsunami_count, max(magnitude) AS max_magnitude,
        max(date_time) AS last_time
    FROM places LEFT JOIN near USING (place_id) GROUP BY place_id, cc"""


def map_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events on a global grid at three zoom levels."""
    return maps.aggregate_grid_levels(Dataset(spark, data_dir).catalog)


MAP_GRID_LEVELS_SQL = f"""
    SELECT cell_deg, floor(latitude / cell_deg)::INTEGER AS cell_row, floor(longitude / cell_deg)::INTEGER AS cell_col,
        count(*) AS event_count, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
        coalesce(sum(tsunami), 0)::BIGINT AS tsunami_count
    FROM (SELECT *, unnest([8, 2, 0.5]::DOUBLE[]) AS cell_deg FROM quake_catalog)
    WHERE {sql.HAS_VALID_COORDINATES} GROUP BY ALL"""


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify seismic belts as connected components of high-activity grid cells."""
    return maps.find_active_zones(Dataset(spark, data_dir).catalog)


ACTIVE_ZONES_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT floor(latitude)::INTEGER AS cell_row, if(longitude = 180, -180, floor(longitude))::INTEGER AS cell_col,
            count(*) AS event_count, (cell_row + 90) * 360 + cell_col + 180 AS id
        FROM quake_catalog WHERE {sql.HAS_VALID_COORDINATES} GROUP BY cell_row, cell_col
        QUALIFY event_count * count(*) OVER () >= 2 * sum(event_count) OVER ()),
    links AS (
        SELECT a.id AS a, b.id AS b FROM nodes a, nodes b
        WHERE abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) IN (0, 1, 359)),
    {sql.COMPONENTS_CTE}
    SELECT cell_row, cell_col, event_count, component AS zone_id, count(*) OVER own AS zone_cells,
        (sum(event_count) OVER own)::BIGINT AS zone_events
    FROM components JOIN nodes USING (id) WINDOW own AS (PARTITION BY component)"""


def stratified_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the catalog for plotting, keeping all Strong events and a weighted sample of the weaker ones."""
    return maps.stratified_sample(Dataset(spark, data_dir).catalog)
