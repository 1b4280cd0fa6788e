"""Data quality checks for the delivered files, the raw feed and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import catalog_checks, csv_checks, feed, repairs
from tremorlake.plans import bronze, distinct_events, maintenance
from tremorlake.plans.curation import build_combined_catalog
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.workspace import create_scratch_namespace
from tremorlake.schemas import NATURAL_KEY, NUMERIC_COLUMNS, SOURCE_COLUMNS
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.scratch import new_scratch_path


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return csv_checks.infer_types(Dataset(spark, data_dir).csv_lines)


CSV_SCHEMA_INFERENCE_SQL = rf"""
    WITH {sql.CSV_CTE},
    cells AS (
        SELECT c.*, line_no, cells[column_no] AS v
        FROM (SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
              FROM headers) c
        LEFT JOIN (SELECT * FROM split WHERE layout_fault IS NULL) USING (file_id))
    SELECT file_id, column_no, column_name, count(line_no) - count(v) AS missing_count, count(v) AS value_count,
        CASE WHEN count(line_no) = 0 OR count(v) FILTER (NOT {sql.is_number_sql("v")}) > 0 THEN 'string'
            WHEN missing_count = 0 AND bool_and(regexp_full_match(v, '[+-]?\d{{1,18}}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM cells GROUP BY file_id, column_no, column_name"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against the columns that silver requires."""
    return csv_checks.check_headers(Dataset(spark, data_dir).csv_lines)


CSV_HEADER_CHECK_SQL = f"""
    WITH {sql.CSV_CTE}
    SELECT file_id, coalesce(array_to_string(names, ','), '') AS column_names,
        coalesce(array_to_string(missing, ','), '') AS missing_columns,
        coalesce(array_to_string(extra, ','), '') AS extra_columns,
        (SELECT count(*) FROM quake_csv_lines l
         WHERE l.file_id = headers.file_id AND line_no > header_no AND line_text <> '') AS record_count,
        len(missing) = 0 AS complete
    FROM headers"""


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable records from corrupt files, and quarantine each malformed line with its failure reason."""
    lines = Dataset(spark, data_dir).csv_lines
    return bronze.salvage_lines(
        lines, new_scratch_path(spark, "bronze"), new_scratch_path(spark, "quarantine")
    )


CSV_BAD_RECORDS_SQL = f"""
    WITH {sql.CSV_CTE} SELECT file_id, line_no, reason, column_name, line_text FROM records WHERE reason IS NOT NULL"""


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-level validation, and quarantine invalid reports with their failure reasons."""
    reports = Dataset(spark, data_dir).reports
    result = maintenance.quarantine_reports(
        reports, new_scratch_path(spark, "valid"), new_scratch_path(spark, "quarantine")
    )
    return result.quarantined.select(
        "report_id", "ingest_timestamp", "date_time", "reasons"
    )


REPORT_QUARANTINE_SQL = f"""
    WITH {sql.REPORTS_CTE}
    SELECT report_id, ingest_timestamp, date_time, concat_ws(',',
        CASE WHEN magnitude IS NULL THEN 'missing_magnitude' END,
        CASE WHEN date_time IS NULL THEN 'missing_date_time' END,
        CASE WHEN latitude IS NULL THEN 'missing_latitude' END,
        CASE WHEN longitude IS NULL THEN 'missing_longitude' END,
        CASE WHEN magnitude <= 0 THEN 'nonpositive_magnitude' END,
        CASE WHEN date_time IS NOT NULL AND event_time IS NULL THEN 'bad_date' END) AS reasons
    FROM reports WHERE reasons <> ''"""


def report_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each report to its resulting event, or to the cleaning step that dropped it."""
    return feed.trace_lineage(Dataset(spark, data_dir).reports)


REPORT_LINEAGE_SQL = f"""
    WITH {sql.REPORTS_CTE}, {sql.LATEST_REPORTS_CTE},
    fates AS (
        SELECT *, min(report_id) OVER (PARTITION BY ingest_timestamp, {sql.KEY}) AS first_id,
            CASE WHEN first_id < report_id THEN 'duplicate' WHEN NOT ({sql.HAS_NATURAL_KEY}) THEN 'missing_key'
                WHEN magnitude <= 0 THEN 'nonpositive_magnitude'
                WHEN ingest_timestamp NOT IN (SELECT ingest_timestamp FROM winners) THEN 'rejected_delivery'
                WHEN report_id IN (SELECT arg_max(report_id, ingest_timestamp) FROM winners GROUP BY id) THEN 'current'
                ELSE 'replaced' END AS fate
        FROM reports)
    SELECT report_id, fate, CASE WHEN fate IN ('current', 'replaced') THEN {sql.event_id_sql("event_time")} END AS id,
        CASE WHEN fate = 'duplicate' THEN first_id END AS duplicate_of
    FROM fates"""


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, per delivery."""
    return feed.compute_delivery_metrics(Dataset(spark, data_dir).reports)


DELIVERY_METRICS_SQL = f"""
    WITH {sql.REPORTS_CTE},
    steps AS (
        SELECT *, report_id = min(report_id) OVER (PARTITION BY ingest_timestamp, {sql.KEY}) AS is_first,
            is_first AND {sql.HAS_NATURAL_KEY} AS keyed, keyed AND magnitude > 0 AS survives
        FROM reports)
    SELECT ingest_timestamp, count(*) AS rows_read, count(*) FILTER (is_first) AS after_dedup,
        count(*) FILTER (keyed) AS after_null_filter, count(*) FILTER (survives) AS after_magnitude_filter,
        count(*) FILTER (survives AND event_time IS NULL) AS bad_dates,
        count(*) FILTER (survives AND alert IS NULL) AS alerts_filled,
        count(*) FILTER (survives AND (continent IS NULL OR country IS NULL)) AS needing_location,
        bad_dates = 0 AS accepted
    FROM steps GROUP BY ingest_timestamp"""


def repeated_report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that conflict between duplicate reports of an event, to show what deduplication discards."""
    return feed.find_duplicate_conflicts(Dataset(spark, data_dir).reports)


_OTHER_COLUMNS = sorted(set(SOURCE_COLUMNS) - set(NATURAL_KEY))
REPEATED_REPORT_CONFLICTS_SQL = f"""
    WITH {sql.REPORTS_CTE}
    SELECT min(report_id) AS first_report_id, {sql.KEY}, count(*) AS report_count,
        count(DISTINCT ingest_timestamp) AS delivery_count,
        count(DISTINCT ({", ".join(_OTHER_COLUMNS)})) AS version_count,
        concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _OTHER_COLUMNS)})
            AS conflicting_fields
    FROM reports WHERE {sql.HAS_NATURAL_KEY} GROUP BY {sql.KEY} HAVING count(*) > 1"""


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column per delivery to detect new nulls or anomalous values."""
    return feed.profile_columns(Dataset(spark, data_dir).reports)


REPORT_COLUMN_PROFILE_SQL = f"WITH {sql.REPORTS_CTE} " + " UNION ALL ".join(
    f"""SELECT ingest_timestamp, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, count(DISTINCT {name}) AS distinct_count,
        min({name if name in NUMERIC_COLUMNS else "NULL"})::DOUBLE AS min_value,
        max({name if name in NUMERIC_COLUMNS else "NULL"})::DOUBLE AS max_value,
        max({"NULL" if name in NUMERIC_COLUMNS else f"length({name})"})::INTEGER AS max_length
    FROM reports GROUP BY ingest_timestamp""" for name in SOURCE_COLUMNS
)


def report_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between event time and first delivery for each network."""
    return feed.compute_delivery_lag(Dataset(spark, data_dir).reports)


REPORT_LATENESS_SQL = f"""
    WITH {sql.VALID_EVENTS_CTE},
    firsts AS (
        SELECT net, ingest_timestamp::DATE - date_time::DATE AS days FROM valid
        QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY ingest_timestamp, report_id) = 1)
    SELECT net, count(*) AS event_count, count(*) FILTER (days < 0) AS dated_ahead,
        count(*) FILTER (days IN (0, 1)) AS on_time, count(*) FILTER (days BETWEEN 2 AND 7) AS within_week,
        count(*) FILTER (days > 7) AS older, median(days) AS median_lag_days
    FROM firsts WHERE net IS NOT NULL GROUP BY net"""


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match country name variants in the feed to the canonical names in the lookup table."""
    data = Dataset(spark, data_dir)
    return feed.match_country_spellings(data.reports, data.countries)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct event counts from a stored sketch of each delivery."""
    table_name = f"{create_scratch_namespace(spark, 'feed')}.key_sketches"
    sketches = distinct_events.store_sketches(
        Dataset(spark, data_dir).reports, table_name
    )
    return distinct_events.estimate_distinct_events(sketches)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent locations in the feed, which may indicate a resent event or an active sequence."""
    return feed.find_frequent_locations(Dataset(spark, data_dir).reports)


APPROX_FREQUENT_LOCATIONS_SQL = """
    SELECT location, count(*) AS count_estimate, sum(count(*)) OVER ()::BIGINT AS total_reports
    FROM quake_reports WHERE location IS NOT NULL GROUP BY location QUALIFY 200 * count_estimate >= total_reports"""


def catalog_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog values that passed cleaning but violate a range or allowed-value rule."""
    return catalog_checks.find_rule_violations(Dataset(spark, data_dir).catalog)


_BROKEN_RULES = {
    "magnitude": "> 10",
    "latitude": "NOT BETWEEN -90 AND 90",
    "longitude": "NOT BETWEEN -180 AND 180",
    "depth": "NOT BETWEEN -10 AND 800",
    "gap": "NOT BETWEEN 0 AND 360",
    "cdi": "NOT BETWEEN 0 AND 12",
    "mmi": "NOT BETWEEN 0 AND 12",
    "nst": "< 0",
    "tsunami": "NOT IN (0, 1)",
    "alert": "NOT IN ('green', 'yellow', 'orange', 'red', 'not available')",
    "continent": "NOT IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America', 'Antarctica')",
}
CATALOG_RULE_CHECKS_SQL = f"WITH {sql.CATALOG_CTE} " + " UNION ALL ".join(
    f"""SELECT id, '{name}' AS column_name, {name if name in NUMERIC_COLUMNS else "NULL"}::DOUBLE AS number_value,
        {"NULL" if name in NUMERIC_COLUMNS else name}::VARCHAR AS text_value FROM catalog WHERE {name} {predicate}"""
    for name, predicate in _BROKEN_RULES.items()
)


def catalog_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for events with a misplaced decimal point, swapped coordinates or a longitude above 180."""
    data = Dataset(spark, data_dir)
    return repairs.suggest_repairs(
        build_combined_catalog(data.catalog, data.bulletin), data.places
    )


_UNWRAPPED = "if({0} > 180 AND {0} <= 360, (try_cast({0}::VARCHAR AS DECIMAL(21, 18)) - 360)::VARCHAR::DOUBLE, {0})"
CATALOG_REPAIRS_SQL = f"""
    WITH unwrapped AS (
        SELECT *, {_UNWRAPPED.format("longitude")} AS east,
            if(abs(east) <= 90, {_UNWRAPPED.format("latitude")}, latitude) AS north
        FROM {sql.COMBINED_CATALOG}),
    misplaced AS (
        SELECT id FROM (
            SELECT id, location, unnest([false, true]) AS mirrored, unnest([north, east]) AS latitude,
                unnest([east, north]) AS longitude
            FROM unwrapped WHERE contains(location, ',')) e
        JOIN places p ON trim(lower(name), ' ') = trim(lower(split_part(location, ',', 1)), ' ')
        WHERE {sql.km("e", "p", "lat", "lon")} <= 700 GROUP BY id HAVING bool_and(mirrored)),
    judged AS (
        SELECT *, magnitude > 10 AND magnitude <= 100 AS slipped, east <> longitude OR north <> latitude AS wrapped,
            abs(east) <= 90 AND abs(north) <= 180 AND (abs(latitude) > 90 OR id IN (FROM misplaced)) AS swapped
        FROM unwrapped)
    SELECT * EXCLUDE (date_time), {sql.event_id_sql("date_time")} AS new_id FROM (
        SELECT id, date_time,
            concat_ws(',', if(slipped, 'slipped_decimal', NULL), if(swapped, 'swapped_coordinates', NULL),
                if(wrapped, 'longitude_past_180', NULL)) AS faults,
            if(slipped, try_cast(j.magnitude || 'e-1' AS DOUBLE), j.magnitude) AS magnitude,
            if(swapped, east, north) AS latitude, if(swapped, north, east) AS longitude
        FROM judged j WHERE faults <> '')"""


def canonical_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country statistics with spelling variants grouped under the canonical country name."""
    data = Dataset(spark, data_dir)
    return repairs.aggregate_by_canonical_name(data.catalog, data.countries)


def network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the station coverage of event solutions by network and year."""
    return catalog_checks.summarize_network_quality(Dataset(spark, data_dir).catalog)


NETWORK_QUALITY_SQL = f"""
    WITH {sql.CATALOG_CTE},
    solutions AS (
        SELECT *, year(date_time)::INTEGER AS event_year,
            count(mag_type) OVER (PARTITION BY net, event_year, mag_type) AS uses
        FROM catalog WHERE net IS NOT NULL)
    SELECT net, event_year, count(*) AS event_count, median(nst) FILTER (nst > 0) AS median_nst,
        median(gap) FILTER (gap BETWEEN 0 AND 360) AS median_gap,
        quantile_cont(gap, 0.9) FILTER (gap BETWEEN 0 AND 360) AS p90_gap,
        count(*) FILTER (gap > 180 AND gap <= 360) AS poorly_located,
        first(mag_type ORDER BY uses DESC, mag_type) AS main_mag_type
    FROM solutions GROUP BY net, event_year"""
