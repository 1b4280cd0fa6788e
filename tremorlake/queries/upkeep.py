"""Table maintenance queries: run reporting, compaction, delivery rollback and catalog curation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, year

from tremorlake.functions.numbers import sum_or_zero
from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.plans import (
    curation,
    full_run,
    gold,
    layers,
    maintenance,
    refresh,
    rollback,
)
from tremorlake.plans.maintenance import YEAR_COLUMN
from tremorlake.queries import relations
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.quality import CATALOG_REPAIRS_SQL
from tremorlake.queries.workspace import (
    copy_catalog_to_silver,
    create_scratch_table_names,
    build_geocoder,
    create_landing_folder,
)
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.scratch import new_scratch_path
from tremorlake.sources.tables import KeyedTable


def scheduled_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV files and return the persisted status of each file and of the run."""
    dataset = Dataset(spark, data_dir)
    landing_path = create_landing_folder(dataset)
    bronze_path = new_scratch_path(spark, "bronze")
    report_df = full_run.run_and_report(
        spark,
        landing_path,
        bronze_path,
        build_geocoder(dataset),
        create_scratch_table_names(spark),
    )
    return report_df.drop("ingest_timestamp", "source_file")


# Omits the status message because its wording is unspecified.
FILE_OUTCOMES_SQL = f"""
    WITH {sql.CSV_SILVER_CTE},
    outcomes AS (
        SELECT file_id,
            CASE WHEN file_id NOT IN (SELECT file_id FROM loaded) THEN 'unreadable'
                WHEN len(missing) > 0 THEN 'missing_column'
                WHEN file_id IN (SELECT ingest_timestamp FROM survivors WHERE event_time IS NULL) THEN 'bad_date'
                ELSE 'loaded' END AS status,
            (SELECT count(*) FROM split WHERE split.file_id = headers.file_id) AS record_count,
            (SELECT count(*) FROM winners WHERE ingest_timestamp = file_id) AS event_count
        FROM headers)
    SELECT *, bool_or(status <> 'loaded') OVER () AS run_failed FROM outcomes"""


def _summarize_compaction(label: str, table: KeyedTable) -> DataFrame:
    counts_before_df = maintenance.count_stored_rows_by_year(table, "stored_before")
    maintenance.compact_table(table, retain=0)
    rows_by_year = table.read().groupBy(year("date_time").alias(YEAR_COLUMN))
    return (
        rows_by_year.agg(
            count("*").alias("row_count"),
            sum_or_zero("sig").alias("sig_total"),
            count_distinct("country").alias("country_count"),
        )
        .join(counts_before_df, YEAR_COLUMN)
        .join(maintenance.count_stored_rows_by_year(table, "stored_after"), YEAR_COLUMN)
        .select(lit(label).alias("table_name"), "*")
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in order, compact silver and gold detail, and report logical and physical row counts."""
    dataset = Dataset(spark, data_dir)
    table_names = copy_catalog_to_silver(dataset)
    silver_table, detail_table, _ = layers.get_all_tables(spark, table_names)
    versions_df = refresh.delivered_versions(
        dataset.reports, build_geocoder(dataset)
    ).events
    for batch_df in refresh.split_by_load(versions_df):
        gold.update_detail(silver_table, table_names.detail)
        silver_table.upsert(batch_df, regroup=False)
    gold.load_gold(spark, table_names)
    return reduce(
        DataFrame.union,
        map(
            _summarize_compaction,
            ("silver", "gold_detail"),
            (silver_table, detail_table),
        ),
    )


# Omits stored_before because it depends on the physical file layout.
COMPACTED_YEARS_SQL = f"""
    WITH {sql.MERGED_CTE}
    SELECT table_name, year(date_time)::INTEGER AS event_year, count(*) AS row_count,
        coalesce(sum(sig), 0)::BIGINT AS sig_total, count(DISTINCT country) AS country_count, count(*) AS stored_after
    FROM (SELECT *, unnest(['silver', 'gold_detail']) AS table_name FROM merged) GROUP BY ALL"""


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries, roll back the second oldest, and return the outcome for each of its events."""
    dataset = Dataset(spark, data_dir)
    table_names = copy_catalog_to_silver(dataset)
    gold.load_gold(spark, table_names)
    detail_table = layers.detail_table(spark, table_names.detail)
    baseline_version = detail_table.log.latest().version
    refresh.refresh(spark, dataset.reports_path, build_geocoder(dataset), table_names)
    outcomes_df = spark.createDataFrame([], "id string, outcome string")
    if (
        target_delivery := refresh.ledger_table(spark, table_names)
        .read()
        .orderBy("ingest_timestamp")
        .offset(1)
        .first()
    ):
        outcomes_df = rollback.roll_back_delivery(
            spark, target_delivery.ingest_timestamp, table_names
        )
    events_df = detail_table.lookup(
        measure(outcomes_df.select("id"), BROADCAST_KEYS), since=baseline_version
    )
    return (
        outcomes_df.join(events_df, "id", "left")
        .join(spark.table(table_names.stats), "country", "left")
        .select("id", "outcome", "alert", "sig", "tsunami", "country", "eq_count")
    )


DELIVERY_ROLLBACK_SQL = f"""
    WITH {sql.MERGED_CTE},
    wrong AS (SELECT DISTINCT ingest_timestamp FROM reports ORDER BY 1 LIMIT 1 OFFSET 1),
    standing AS (
        SELECT * FROM (
            SELECT id, {sql.COLUMNS}, ingest_timestamp FROM written ANTI JOIN wrong USING (ingest_timestamp)
            UNION ALL SELECT *, '-infinity'::TIMESTAMP FROM catalog)
        QUALIFY ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY id))
    SELECT w.id, CASE WHEN s.ingest_timestamp > w.ingest_timestamp THEN 'superseded'
            WHEN s.id IS NOT NULL THEN 'restored' ELSE 'deleted' END AS outcome,
        s.alert, s.sig, s.tsunami, s.country, eq_count
    FROM (FROM written SEMI JOIN wrong USING (ingest_timestamp)) w LEFT JOIN standing s ON s.id = w.id
    LEFT JOIN {sql.country_stats_sql("standing")} c ON c.country = s.country"""


def curated_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the catalog combined with the network bulletins and return the outcome for each event."""
    dataset = Dataset(spark, data_dir)
    output_paths = new_scratch_path(spark, "curated"), new_scratch_path(
        spark, "implausible"
    )
    return curation.curate(
        curation.build_combined_catalog(dataset.catalog, dataset.bulletin),
        dataset.places,
        *output_paths,
    ).fates


CURATED_CATALOG_RUN_SQL = f"""
    WITH repaired AS MATERIALIZED (
        SELECT j.* REPLACE (
            coalesce(r.magnitude, j.magnitude) AS magnitude, coalesce(r.latitude, j.latitude) AS latitude,
            coalesce(r.longitude, j.longitude) AS longitude)
        FROM {sql.COMBINED_CATALOG} j LEFT JOIN ({CATALOG_REPAIRS_SQL}) r ON r.id = j.id),
    plausible AS (SELECT * FROM repaired WHERE magnitude <= 10 AND {sql.HAS_VALID_COORDINATES}),
    grouped AS MATERIALIZED ({sql.over(relations.MERGE_DUPLICATE_EVENTS_SQL, "plausible")}),
    preferred AS MATERIALIZED (SELECT * FROM plausible WHERE id IN (SELECT preferred_id FROM grouped)),
    declustered AS MATERIALIZED ({sql.over(relations.DECLUSTER_CATALOG_SQL, "preferred")}),
    chained AS MATERIALIZED ({sql.over(relations.EVENT_SEQUENCE_CLUSTERS_SQL, "preferred")})
    SELECT id, CASE WHEN preferred_id IS NULL THEN 'implausible' WHEN preferred_id <> id THEN 'duplicate'
            WHEN independent THEN 'independent' ELSE 'aftershock' END AS fate,
        coalesce(nullif(preferred_id, id), mainshock_id) AS related_id, sequence_id, sequence_size
    FROM repaired LEFT JOIN grouped USING (id) LEFT JOIN declustered USING (id) LEFT JOIN chained USING (id)"""
