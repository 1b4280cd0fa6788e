"""Queries that apply each pipeline step to a full table in isolation, to show the effect of a single rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from tremorlake import schemas
from tremorlake.analytics import places
from tremorlake.functions import times
from tremorlake.operators import cleaning, geocoding
from tremorlake.operators import country_stats as stats
from tremorlake.operators.csv_records import extract_header_lines, with_layout
from tremorlake.plans.silver import ObservedBatch, clean_deliveries
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.geography import LOCATION_BACKFILL_SQL, NEAREST_PLACE_SQL
from tremorlake.queries.workspace import build_geocoder
from tremorlake.schemas import NATURAL_KEY
from tremorlake.sources.datasets import Dataset


def ingest_stamp(
    spark: SparkSession, data_dir: str, load_time: datetime | None = None
) -> DataFrame:
    """Add the same ingest timestamp to every report."""
    return cleaning.with_ingest_timestamp(
        Dataset(spark, data_dir).reports.select("report_id"), load_time
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header fields of each delivered file to their normalized column names."""
    headers = with_layout(
        extract_header_lines(Dataset(spark, data_dir).csv_lines, "file_id")
    )
    return headers.select(
        "file_id",
        inline(arrays_zip("header", "names")).alias("delivered_name", "column_name"),
    )


NORMALIZE_NAMES_SQL = f"""
    WITH {sql.CSV_CTE} SELECT file_id, unnest(header) AS delivered_name, unnest(names) AS column_name FROM headers"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields that are explicitly renamed rather than just lowercased."""
    return normalize_names(spark, data_dir).where(
        col("delivered_name").isin(*schemas.RENAMED_COLUMNS)
    )


RENAME_COLUMNS_SQL = (
    f"SELECT * FROM ({NORMALIZE_NAMES_SQL}) WHERE delivered_name = 'magType'"
)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by natural key within each delivery, keeping the first."""
    reports = cleaning.null_non_finite(Dataset(spark, data_dir).reports)
    return cleaning.deduplicate_reports(reports).select(
        "report_id", "ingest_timestamp", *NATURAL_KEY
    )


DEDUP_KEEP_FIRST_SQL = f"""
    WITH {sql.REPORTS_CTE} SELECT min(report_id) AS report_id, ingest_timestamp, {sql.KEY} FROM reports GROUP BY ALL"""


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a missing value in any natural key column."""
    return cleaning.drop_incomplete_keys(Dataset(spark, data_dir).reports).select(
        "report_id", *NATURAL_KEY
    )


DROP_NULL_KEYS_SQL = f"WITH {sql.REPORTS_CTE} SELECT report_id, {sql.KEY} FROM reports WHERE {sql.HAS_NATURAL_KEY}"


def positive_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a positive magnitude."""
    return cleaning.keep_positive_magnitudes(Dataset(spark, data_dir).reports).select(
        "report_id", "magnitude"
    )


POSITIVE_MAGNITUDE_SQL = f"WITH {sql.REPORTS_CTE} SELECT report_id, magnitude FROM reports WHERE magnitude > 0"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's event time, returning null if it isn't a valid day-first timestamp."""
    return cleaning.parse_times(Dataset(spark, data_dir).reports).select(
        "report_id", "date_time"
    )


PARSE_EVENT_TIME_SQL = (
    f"SELECT report_id, {sql.EVENT_TIME} AS date_time FROM quake_reports"
)


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's timestamp as the string used to generate its ID."""
    return Dataset(spark, data_dir).catalog.select(
        "id", times.format_event_time().alias("time_text")
    )


FORMAT_EVENT_TIME_SQL = (
    "SELECT id, strftime(date_time, '%Y-%m-%d %H:%M') AS time_text FROM quake_catalog"
)


def fill_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's alert, replacing nulls with a placeholder."""
    return cleaning.fill_alert(Dataset(spark, data_dir).reports).select(
        "report_id", "alert"
    )


FILL_ALERT_SQL = (
    "SELECT report_id, coalesce(alert, 'not available') AS alert FROM quake_reports"
)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the event ID (surrogate key) for each valid report."""
    return cleaning.with_id(
        cleaning.filter_valid_reports(Dataset(spark, data_dir).reports)
    ).select("report_id", "id")


SURROGATE_KEY_SQL = f"WITH {sql.VALID_EVENTS_CTE} SELECT report_id, id FROM valid"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid reports to the silver schema."""
    reports_with_id = cleaning.with_id(
        cleaning.filter_valid_reports(Dataset(spark, data_dir).reports)
    )
    return cleaning.conform_to_schema(
        cleaning.null_non_finite(reports_with_id), schemas.SILVER
    )


CONFORM_SCHEMA_SQL = f"WITH {sql.VALID_EVENTS_CTE} SELECT id, {sql.COLUMNS} FROM valid"


def _lookup_country_attribute(data: Dataset, column: str) -> DataFrame:
    index = build_geocoder(data).index
    place_lookup = data.places.join(data.countries, "cc", "left").select(
        "place_id", "cc", column
    )
    return index.join_nearest(
        places.filter_geocodable(data.reports), place_lookup
    ).select("report_id", "cc", column)


def continent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country code and continent code of the place nearest to each report."""
    return _lookup_country_attribute(Dataset(spark, data_dir), "continent_code")


CONTINENT_LOOKUP_SQL = f"SELECT report_id, cc, continent_code FROM ({NEAREST_PLACE_SQL}) LEFT JOIN countries USING (cc)"


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country code and country name of the place nearest to each report."""
    return _lookup_country_attribute(Dataset(spark, data_dir), "country_name")


COUNTRY_NAME_LOOKUP_SQL = f"""
    SELECT report_id, cc, country_name FROM ({NEAREST_PLACE_SQL}) LEFT JOIN countries USING (cc)"""


def _filter_backfilled_by_origin(data: Dataset, *origins: str) -> DataFrame:
    incomplete_reports = places.filter_geocodable(data.reports).where(
        geocoding.needs_location()
    )
    backfilled_reports = (
        build_geocoder(data)
        .backfill(incomplete_reports)
        .where(col("origin").isin(*origins))
    )
    return backfilled_reports.select("report_id", "continent", "country", "origin")


def backfill_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose continent and country were backfilled by reverse geocoding."""
    return _filter_backfilled_by_origin(Dataset(spark, data_dir), geocoding.GEOCODED)


BACKFILL_LOCATION_SQL = (
    f"SELECT * FROM ({LOCATION_BACKFILL_SQL}) WHERE origin = 'geocoded'"
)


def country_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose continent and country come from a hardcoded override."""
    return _filter_backfilled_by_origin(Dataset(spark, data_dir), geocoding.OVERRIDE)


COUNTRY_OVERRIDE_SQL = (
    f"SELECT * FROM ({LOCATION_BACKFILL_SQL}) WHERE origin = 'override'"
)


def unresolved_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose continent and country are null because the lookup failed."""
    return _filter_backfilled_by_origin(Dataset(spark, data_dir), geocoding.UNRESOLVED)


UNRESOLVED_LOCATION_SQL = (
    f"SELECT * FROM ({LOCATION_BACKFILL_SQL}) WHERE origin = 'unresolved'"
)


def recode_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's continent, with codes mapped to full names."""
    return geocoding.recode_continent(Dataset(spark, data_dir).reports).select(
        "report_id", "continent"
    )


RECODE_CONTINENT_SQL = f"SELECT report_id, {sql.continent_name_sql('continent')} AS continent FROM quake_reports"


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and unresolved location counts of the cleaned batch without storing it."""
    data = Dataset(spark, data_dir)
    batch = ObservedBatch(clean_deliveries(data.reports, build_geocoder(data)).events)
    batch.rows.write.format("noop").mode("append").save()
    return spark.createDataFrame(
        [tuple(batch.report())],
        "row_count long, column_count int, unresolved_locations long",
    )


BATCH_METRICS_SQL = f"""
    WITH {sql.REPORTS_CTE}, {sql.SILVER_CTE}
    SELECT count(*) AS row_count, 20 AS column_count, count(*) - count(country) AS unresolved_locations FROM silver"""


def magnitude_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's magnitude class."""
    return stats.with_magnitude_class(Dataset(spark, data_dir).catalog).select(
        "id", "magnitude", "mag_class"
    )


MAGNITUDE_CLASS_SQL = (
    f"SELECT id, magnitude, {sql.MAG_CLASS} AS mag_class FROM quake_catalog"
)


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country statistics from the catalog without storing them."""
    return stats.compute_country_stats(Dataset(spark, data_dir).catalog)


_STATS = sql.country_stats_sql("quake_catalog")
COUNTRY_STATS_SQL = f"SELECT * FROM {_STATS}"


def country_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per country."""
    return country_stats(spark, data_dir).select("country", "eq_count")


COUNTRY_EVENT_COUNT_SQL = f"SELECT country, eq_count FROM {_STATS}"


def country_avg_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded average magnitude per country."""
    return stats.compute_country_stats(
        Dataset(spark, data_dir).catalog, rounded=False
    ).select("country", "avg_magnitude")


COUNTRY_AVG_MAGNITUDE_SQL = """
    SELECT country, avg(magnitude) AS avg_magnitude FROM quake_catalog WHERE country IS NOT NULL GROUP BY country"""


def round_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average magnitude per country, rounded as in the gold statistics table."""
    return country_stats(spark, data_dir).select("country", "avg_magnitude")


ROUND_AVERAGE_SQL = f"SELECT country, avg_magnitude FROM {_STATS}"


def country_max_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum magnitude per country."""
    return country_stats(spark, data_dir).select("country", "max_magnitude")


COUNTRY_MAX_MAGNITUDE_SQL = f"SELECT country, max_magnitude FROM {_STATS}"


def country_min_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum magnitude per country."""
    return country_stats(spark, data_dir).select("country", "min_magnitude")


COUNTRY_MIN_MAGNITUDE_SQL = f"SELECT country, min_magnitude FROM {_STATS}"


def country_tsunami_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of tsunami flags per country."""
    return country_stats(spark, data_dir).select("country", "tsunami_count")


COUNTRY_TSUNAMI_COUNT_SQL = f"SELECT country, tsunami_count FROM {_STATS}"
