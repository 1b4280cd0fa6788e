"""Batch jobs for the bronze, silver and gold layers, run individually or end to end."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tremorlake.analytics import changes
from tremorlake.operators.country_stats import compute_country_stats
from tremorlake.plans import bronze, full_run, gold, maintenance, refresh, silver
from tremorlake.plans.publish import Publisher
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.workspace import (
    copy_catalog_to_silver,
    register_catalog_as_silver,
    merge_catalog_with_deliveries,
    create_scratch_table_names,
    build_geocoder,
    create_landing_folder,
    save_scratch_table,
)
from tremorlake.schemas import SOURCE_COLUMNS
from tremorlake.sources.database import Database
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.scratch import new_scratch_path


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV deliveries into bronze, adding an ingest timestamp."""
    result = bronze.load_bronze(
        spark,
        create_landing_folder(Dataset(spark, data_dir)),
        new_scratch_path(spark, "bronze"),
    )
    return result.records.select("file_id", *SOURCE_COLUMNS, "ingest_timestamp")


# Excludes the ingest timestamp, which differs between runs.
BRONZE_RECORDS_SQL = f"WITH {sql.CSV_CTE} SELECT file_id, {sql.COLUMNS} FROM bronze"


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate, key and geocode all deliveries, and upsert them into an empty silver table."""
    data = Dataset(spark, data_dir)
    return silver.load_silver(
        spark,
        data.reports_path,
        create_scratch_table_names(spark).silver,
        build_geocoder(data),
    ).table


SILVER_LOAD_SQL = f"WITH {sql.REPORTS_CTE}, {sql.SILVER_CTE} SELECT * FROM silver"


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both gold tables from the catalog, and return the classified events."""
    return gold.load_gold(
        spark, register_catalog_as_silver(Dataset(spark, data_dir))
    ).detail


GOLD_LOAD_SQL = (
    f"WITH {sql.CATALOG_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM catalog"
)


def gold_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each country's event count, magnitude statistics and tsunami count."""
    return gold.load_stats(
        Dataset(spark, data_dir).catalog, create_scratch_table_names(spark).stats
    )


GOLD_COUNTRY_STATS_SQL = f"SELECT * FROM {sql.country_stats_sql('quake_catalog')}"


def csv_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV files to gold, and return the country statistics."""
    data = Dataset(spark, data_dir)
    landing_path = create_landing_folder(data)
    bronze_path = new_scratch_path(spark, "bronze")
    return full_run.run_from_csv(
        spark,
        landing_path,
        bronze_path,
        build_geocoder(data),
        create_scratch_table_names(spark),
    ).stats


CSV_TO_GOLD_RUN_SQL = (
    f"WITH {sql.CSV_SILVER_CTE} SELECT * FROM {sql.country_stats_sql('silver')}"
)


def silver_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the existing catalog, and label each event as inserted, updated or unchanged."""
    data = Dataset(spark, data_dir)
    merged = silver.load_silver(
        spark,
        data.reports_path,
        copy_catalog_to_silver(data).silver,
        build_geocoder(data),
    ).table
    return changes.with_change_type(merged, before=data.catalog)


SILVER_INCREMENTAL_UPSERT_SQL = f"""
    WITH {sql.MERGED_CTE}
    SELECT m.*, CASE WHEN c.id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM c THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM merged m LEFT JOIN catalog c ON c.id = m.id"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily deliveries incrementally to existing silver and gold tables, and flag stale statistics."""
    data = Dataset(spark, data_dir)
    names = copy_catalog_to_silver(data)
    gold.load_gold(spark, names)
    stats = refresh.refresh(spark, data.reports_path, build_geocoder(data), names).stats
    return refresh.flag_stale(stats, gold.read_silver(spark, names.silver))


DAILY_REFRESH_SQL = f"""
    WITH {sql.MERGED_CTE},
    versions AS (
        SELECT id, country, magnitude, tsunami, ingest_timestamp FROM written
        UNION ALL SELECT id, country, magnitude, tsunami, '-infinity'::TIMESTAMP FROM catalog),
    states AS (
        SELECT * FROM versions JOIN (SELECT DISTINCT ingest_timestamp AS load_time FROM versions)
            ON ingest_timestamp <= load_time
        QUALIFY ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY load_time, id))
    SELECT * EXCLUDE (load_time), country NOT IN (SELECT country FROM merged WHERE country IS NOT NULL) AS stale
    FROM {sql.country_stats_sql("states", "country, load_time")}
    QUALIFY load_time = max(load_time) OVER (PARTITION BY country)"""


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the gold writes for the latest delivery, then rerun and compare the tables."""
    data = Dataset(spark, data_dir)
    names = create_scratch_table_names(spark)
    bronze_path = new_scratch_path(spark, "bronze")
    geocoder = build_geocoder(data).stored()
    is_latest_delivery = (
        col("ingest_timestamp") == data.reports.agg(F.max("ingest_timestamp")).scalar()
    )

    def fail_after_detail_write(table_name: str) -> None:
        if table_name == names.detail:
            raise InterruptedError

    write_parquet(data.reports.where(~is_latest_delivery), bronze_path)
    full_run.run_from_bronze(spark, bronze_path, geocoder, names)

    write_parquet(data.reports.where(is_latest_delivery), bronze_path, replace=True)
    with suppress(InterruptedError):
        full_run.run_from_bronze(
            spark, bronze_path, geocoder, names, on_written=fail_after_detail_write
        )

    full_run.run_from_bronze(spark, bronze_path, geocoder, names)
    return changes.compare_layer_counts(*map(spark.table, names))


RESUME_INTERRUPTED_RUN_SQL = f"""
    WITH {sql.REPORTS_CTE}, {sql.SILVER_CTE}
    SELECT country, eq_count AS silver_rows, eq_count AS detail_rows, eq_count, max_magnitude, tsunami_count
    FROM {sql.country_stats_sql("silver")}"""


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold to an embedded database, and return its gold detail table. Local sessions only."""
    data = Dataset(spark, data_dir)
    publisher = Publisher(Database.embedded(spark, new_scratch_path(spark, "database")))
    publisher.store_events(data.catalog)
    publisher.load_silver(data.reports, build_geocoder(data))
    return publisher.load_gold().detail


DATABASE_PUBLISH_SQL = (
    f"WITH {sql.MERGED_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM merged"
)


def serve_gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gold tables as SQL views, and join each event to its country's statistics."""
    names = register_catalog_as_silver(Dataset(spark, data_dir))
    gold.load_gold(spark, names)
    return spark.sql(
        gold.EVENTS_WITH_COUNTRY_STATS_SQL.format(
            **gold.register_gold_views(spark, names)._asdict()
        )
    )


SERVED_EVENTS_SQL = f"""
    SELECT id, country, magnitude, {sql.MAG_CLASS} AS mag_class, eq_count, avg_magnitude, max_magnitude, tsunami_count
    FROM quake_catalog LEFT JOIN {sql.country_stats_sql("quake_catalog")} USING (country)"""


def silver_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as Parquet partitioned by year, and summarize each partition."""
    exported = maintenance.export_by_year(
        Dataset(spark, data_dir).catalog, new_scratch_path(spark, "export")
    )
    return maintenance.describe_export(exported)


SILVER_PARQUET_EXPORT_SQL = """
    SELECT year(date_time)::INTEGER AS event_year, count(*) AS event_count, min(date_time) AS first_time,
        max(date_time) AS last_time, count(DISTINCT country) AS country_count, max(magnitude) AS max_magnitude
    FROM quake_catalog GROUP BY ALL"""


def catalog_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate ids that don't match the id derived from the event's fields, and return the old-to-new mapping."""
    catalog = Dataset(spark, data_dir).catalog
    return maintenance.rekey(
        catalog,
        new_scratch_path(spark, "repaired"),
        new_scratch_path(spark, "id-mapping"),
    ).mapping


CATALOG_REKEY_SQL = f"""
    SELECT id AS old_id, {sql.event_id_sql("date_time")} AS new_id,
        if(row_number() OVER (PARTITION BY new_id ORDER BY id <> new_id, id) = 1, 'rekeyed', 'dropped') AS outcome
    FROM quake_catalog QUALIFY old_id <> new_id"""


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed of the inserts and updates that each delivery makes to the catalog."""
    data = Dataset(spark, data_dir)
    return save_scratch_table(
        changes.change_feed(data.catalog, data.reports, build_geocoder(data)),
        "change_feed",
    )


_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN new.{name} IS DISTINCT FROM old.{name} THEN '{name}' END"
    for name in sorted(SOURCE_COLUMNS)
)
SILVER_CHANGE_FEED_SQL = f"""
    WITH {sql.MERGED_CTE},
    versions AS (
        SELECT id, {sql.COLUMNS}, ingest_timestamp FROM written
        UNION ALL SELECT *, TIMESTAMP '0001-01-01' FROM catalog)
    SELECT new.ingest_timestamp, new.id, if(old.id IS NULL, 'insert', 'update') AS change_type,
        CASE WHEN old.id IS NOT NULL THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields,
        old.country AS old_country, new.country AS new_country
    FROM written new ASOF LEFT JOIN versions old ON old.id = new.id AND old.ingest_timestamp < new.ingest_timestamp
    WHERE changed_fields IS DISTINCT FROM ''"""


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each event's alert level and tsunami flag, with validity periods."""
    return save_scratch_table(
        changes.build_version_history(Dataset(spark, data_dir).reports),
        "event_versions",
    )


EVENT_VERSION_HISTORY_SQL = f"""
    WITH {sql.REPORTS_CTE}, {sql.LATEST_REPORTS_CTE},
    marked AS (
        SELECT *, (alert, tsunami) IS DISTINCT FROM lag((alert, tsunami))
            OVER (PARTITION BY id ORDER BY ingest_timestamp) AS opens FROM winners),
    numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY ingest_timestamp)::INTEGER AS version_no
        FROM marked)
    SELECT id, version_no, alert, tsunami, min(ingest_timestamp) AS valid_from,
        lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS delivery_count
    FROM numbered GROUP BY id, version_no, alert, tsunami"""


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the published country statistics and those recomputed after merging the deliveries."""
    data = Dataset(spark, data_dir)
    return changes.reconcile_stats(
        compute_country_stats(data.catalog),
        compute_country_stats(merge_catalog_with_deliveries(data)),
    )


GOLD_RECONCILIATION_SQL = f"""
    WITH {sql.MERGED_CTE}
    SELECT country,
        CASE WHEN p.eq_count IS NULL THEN 'unpublished' WHEN f.eq_count IS NULL THEN 'orphaned'
            ELSE 'outdated' END AS status,
        p.eq_count AS published_count, f.eq_count AS fresh_count,
        p.max_magnitude AS published_max, f.max_magnitude AS fresh_max,
        p.min_magnitude AS published_min, f.min_magnitude AS fresh_min,
        p.tsunami_count AS published_tsunamis, f.tsunami_count AS fresh_tsunamis
    FROM {sql.country_stats_sql("catalog")} p FULL JOIN {sql.country_stats_sql("merged")} f USING (country)
    WHERE (published_count, published_max, published_min, published_tsunamis)
        IS DISTINCT FROM (fresh_count, fresh_max, fresh_min, fresh_tsunamis)"""
