"""Queries on relationships between events: duplicates, aftershocks, triggers and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import duplicates, sequences
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.workspace import save_scratch_table
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.scratch import materialize

_LOCATED = f"located AS (SELECT * FROM quake_catalog WHERE {sql.HAS_VALID_COORDINATES})"
_APART = sql.km("a", "b")


def magnitude_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes that have multiple records because their magnitude was revised."""
    return duplicates.find_magnitude_revisions(Dataset(spark, data_dir).catalog)


MAGNITUDE_REVISIONS_SQL = f"""
    SELECT date_time, latitude, longitude, count(*) AS event_count, count(DISTINCT magnitude) AS magnitude_count,
        min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude,
        count(DISTINCT {sql.MAG_CLASS}) > 1 AS class_changed
    FROM quake_catalog GROUP BY ALL HAVING magnitude_count > 1"""


def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event pairs that are likely the same earthquake reported by two different networks."""
    pairs = duplicates.cross_network_pairs(
        Dataset(spark, data_dir).catalog, "net", "magnitude"
    )
    return pairs.select(
        "id_a",
        "id_b",
        "net_a",
        "net_b",
        "seconds_apart",
        "distance_km",
        "magnitude_a",
        "magnitude_b",
    )


CROSS_NETWORK_DUPLICATES_SQL = f"""
    WITH {_LOCATED}
    SELECT a.id AS id_a, b.id AS id_b, a.net AS net_a, b.net AS net_b,
        floor(abs(epoch(b.date_time - a.date_time)))::BIGINT AS seconds_apart, {_APART} AS distance_km,
        a.magnitude AS magnitude_a, b.magnitude AS magnitude_b
    FROM located a JOIN located b
        ON b.date_time BETWEEN a.date_time - INTERVAL 60 SECONDS AND a.date_time + INTERVAL 60 SECONDS
    WHERE a.id < b.id AND a.net <> b.net AND distance_km <= 25"""


def merge_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to the preferred record in its duplicate group and save the deduplicated catalog."""
    catalog = Dataset(spark, data_dir).catalog
    duplicate_groups = materialize(duplicates.merge_duplicates(catalog), "merged")
    save_scratch_table(
        duplicates.preferred_events(catalog, duplicate_groups), "preferred_events"
    )
    return duplicate_groups


MERGE_DUPLICATE_EVENTS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT id, nst FROM quake_catalog),
    pairs AS MATERIALIZED ({CROSS_NETWORK_DUPLICATES_SQL}),
    links AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b FROM quake_catalog a JOIN quake_catalog b USING (date_time, latitude, longitude)
        UNION ALL SELECT id_a, id_b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
    {sql.COMPONENTS_CTE}
    SELECT id, first_value(id) OVER (PARTITION BY component ORDER BY nst DESC NULLS LAST, id) AS preferred_id,
        count(*) OVER (PARTITION BY component) AS group_size
    FROM components JOIN nodes USING (id)"""


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the smaller events that follow each large event within 100 km and 30 days."""
    return sequences.aftershock_counts(Dataset(spark, data_dir).catalog)


AFTERSHOCK_COUNTS_SQL = f"""
    WITH {_LOCATED},
    following AS (
        SELECT a.id, b.magnitude AS size, b.date_time <= a.date_time + INTERVAL 24 HOURS AS early
        FROM located a JOIN located b ON b.date_time > a.date_time AND b.date_time <= a.date_time + INTERVAL 30 DAYS
        WHERE a.magnitude >= 6 AND b.magnitude < a.magnitude AND {_APART} <= 100)
    SELECT id, magnitude, count(size) AS aftershock_count, count(*) FILTER (early) AS first_day_count,
        max(size) AS largest_aftershock
    FROM located LEFT JOIN following USING (id) WHERE magnitude >= 6 GROUP BY ALL"""


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label events as independent or aftershocks and save a catalog of the independent events."""
    catalog = Dataset(spark, data_dir).catalog
    labeled_events = sequences.decluster(catalog)
    save_scratch_table(
        sequences.independent_events(catalog, labeled_events), "independent_events"
    )
    return labeled_events


DECLUSTER_CATALOG_SQL = f"""
    WITH events AS (
        SELECT *, epoch(date_time) AS start, start + 86400 * pow(10,
            CASE WHEN magnitude >= 6.5 THEN 0.032 * magnitude + 2.7389 ELSE 0.5409 * magnitude - 0.547 END) AS stop
        FROM quake_catalog WHERE magnitude <= 10 AND {sql.HAS_VALID_COORDINATES}),
    covered AS (
        SELECT b.id, first(a.id ORDER BY a.magnitude DESC, a.date_time, a.id) AS mainshock_id
        FROM events a JOIN events b ON b.start BETWEEN a.start AND a.stop
        WHERE b.magnitude < a.magnitude AND {_APART} <= pow(10, 0.1238 * a.magnitude + 0.983) GROUP BY b.id)
    SELECT id, mainshock_id IS NULL AS independent, mainshock_id FROM events LEFT JOIN covered USING (id)"""


def event_sequence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into sequences by transitively linking those within 25 km and 24 hours of each other."""
    return sequences.sequence_clusters(Dataset(spark, data_dir).catalog)


EVENT_SEQUENCE_CLUSTERS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT * FROM quake_catalog WHERE {sql.HAS_VALID_COORDINATES}),
    links AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b
            ON b.date_time BETWEEN a.date_time - INTERVAL 24 HOURS AND a.date_time + INTERVAL 24 HOURS
        WHERE {_APART} <= 25),
    {sql.COMPONENTS_CTE}
    SELECT id, first_value(id) OVER (PARTITION BY component ORDER BY date_time, id) AS sequence_id,
        count(*) OVER own AS sequence_size, max(magnitude) OVER own AS sequence_max
    FROM components JOIN nodes USING (id) WINDOW own AS (PARTITION BY component)"""


def trigger_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event to its likely trigger and resolve the root event of its chain."""
    return sequences.trigger_chains(Dataset(spark, data_dir).catalog)


TRIGGER_CHAINS_SQL = f"""
    WITH RECURSIVE {_LOCATED},
    parents AS MATERIALIZED (
        SELECT b.id, first(a.id ORDER BY a.date_time DESC, a.magnitude DESC, a.id) AS parent_id
        FROM located a JOIN located b ON b.date_time > a.date_time AND b.date_time <= a.date_time + INTERVAL 7 DAYS
        WHERE a.magnitude > b.magnitude AND {_APART} <= 50 GROUP BY b.id),
    chains AS (
        SELECT id, NULL::VARCHAR AS parent_id, id AS root_id, 0 AS generation
        FROM located WHERE id NOT IN (SELECT id FROM parents)
        UNION ALL
        SELECT p.id, p.parent_id, root_id, generation + 1 FROM parents p JOIN chains ON chains.id = p.parent_id)
    SELECT * FROM chains"""
