"""Queries that run each source, sink and layer in isolation and return the data read or written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, count, lit, map_keys

from tremorlake.operators.cleaning import null_non_finite
from tremorlake.plans import bronze, full_run, gold, layers, refresh, silver
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.workspace import (
    copy_catalog_to_silver,
    register_catalog_as_silver,
    merge_catalog_with_deliveries,
    create_scratch_table_names,
    build_geocoder,
    create_landing_folder,
)
from tremorlake.schemas import SOURCE_COLUMNS
from tremorlake.sources.csv_files import scan_folder
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.parquet import write_parquet
from tremorlake.sources.scratch import materialize, new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from the CSV files that parse successfully."""
    with bronze.read_deliveries(
        scan_folder(spark, create_landing_folder(Dataset(spark, data_dir)))
    ) as deliveries:
        return materialize(deliveries.records, "records").select(
            "file_id", *SOURCE_COLUMNS
        )


CSV_SCAN_SQL = f"WITH {sql.CSV_CTE} SELECT file_id, {sql.COLUMNS} FROM bronze"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize the reports, as the silver job does when reading bronze."""
    return silver.standardize(Dataset(spark, data_dir).reports)


PARQUET_SCAN_SQL = (
    f"SELECT {sql.COLUMNS}, report_id, ingest_timestamp FROM quake_reports"
)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports to a Parquet path whose parent directory doesn't exist yet, then read them back."""
    return write_parquet(
        Dataset(spark, data_dir).reports,
        f"{new_scratch_path(spark, 'bronze')}/reports",
        replace=True,
    )


PARQUET_SINK_SQL = "SELECT * FROM quake_reports"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog by table name, as the gold job does."""
    return gold.read_silver(
        spark, register_catalog_as_silver(Dataset(spark, data_dir)).silver
    )


TABLE_SCAN_SQL = f"WITH {sql.CATALOG_CTE} SELECT * FROM catalog"


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing tables and return the column and row counts of all three.

    The silver table already exists, so its rows are preserved.
    """
    table_names = copy_catalog_to_silver(Dataset(spark, data_dir))
    dfs = {
        layer: table.read()
        for layer, table in zip(
            table_names._fields, layers.get_all_tables(spark, table_names)
        )
    }
    table_sizes = (
        df.agg(
            lit(layer).alias("layer"),
            lit(len(df.columns)).alias("columns"),
            count("*").alias("rows"),
        )
        for layer, df in dfs.items()
    )
    return reduce(DataFrame.union, table_sizes)


ENSURE_TABLES_SQL = """
    SELECT 'silver' AS layer, 20 AS columns, count(*) AS rows FROM quake_catalog
    UNION ALL VALUES ('detail', 21, 0), ('stats', 6, 0)"""


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the silver table from the catalog, upsert the delivered events and return the table."""
    data = Dataset(spark, data_dir)
    table = layers.silver_table(spark, copy_catalog_to_silver(data).silver)
    table.upsert(silver.clean_deliveries(data.reports, build_geocoder(data)).events)
    return table.read()


UPSERT_SILVER_SQL = f"WITH {sql.MERGED_CTE} SELECT * FROM merged"


def upsert_gold_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the gold detail table from the catalog, upsert the delivered events and return the table."""
    data = Dataset(spark, data_dir)
    table_name = create_scratch_table_names(spark).detail
    gold.load_detail(null_non_finite(data.catalog), table_name)
    return gold.load_detail(
        silver.clean_deliveries(data.reports, build_geocoder(data)).events, table_name
    )


UPSERT_GOLD_DETAIL_SQL = (
    f"WITH {sql.MERGED_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM merged"
)


def upsert_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the country statistics before and after merging the deliveries, then return the table.

    Countries that no longer have any events keep their existing row.
    """
    data = Dataset(spark, data_dir)
    table_name = create_scratch_table_names(spark).stats
    gold.load_stats(data.catalog, table_name)
    return gold.load_stats(merge_catalog_with_deliveries(data), table_name)


UPSERT_COUNTRY_STATS_SQL = f"""
    WITH {sql.MERGED_CTE}, fresh AS {sql.country_stats_sql("merged")}
    SELECT * FROM fresh UNION ALL SELECT * FROM {sql.country_stats_sql("catalog")} ANTI JOIN fresh USING (country)"""


def serve_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold layer and query the full detail table through its SQL view."""
    table_names = register_catalog_as_silver(Dataset(spark, data_dir))
    gold.load_gold(spark, table_names)
    return spark.sql(
        f"SELECT * FROM {gold.register_gold_views(spark, table_names).detail}"
    )


SERVE_GOLD_SQL = (
    f"WITH {sql.CATALOG_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM catalog"
)


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze layer and return the record count and missing and extra columns of each file with records."""
    result = bronze.load_bronze(
        spark,
        create_landing_folder(Dataset(spark, data_dir)),
        new_scratch_path(spark, "bronze"),
    )
    extra_columns = array_join(array_sort(map_keys("extra_columns")), ",").alias(
        "extra_columns"
    )
    return result.records.groupBy("file_id", "missing_columns", extra_columns).agg(
        count("*").alias("record_count")
    )


BRONZE_LAYER_SQL = f"""
    WITH {sql.CSV_CTE}
    SELECT file_id, coalesce(array_to_string(bronze.missing, ','), '') AS missing_columns,
        coalesce(array_to_string(extra, ','), '') AS extra_columns, count(*) AS record_count
    FROM bronze JOIN headers USING (file_id) GROUP BY ALL"""


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV deliveries through bronze into silver and return the silver table."""
    data = Dataset(spark, data_dir)
    bronze_path = new_scratch_path(spark, "bronze")
    bronze.load_bronze(spark, create_landing_folder(data), bronze_path)
    return silver.load_silver(
        spark,
        bronze_path,
        create_scratch_table_names(spark).silver,
        build_geocoder(data),
    ).table


SILVER_LAYER_SQL = f"WITH {sql.CSV_SILVER_CTE} SELECT * FROM silver"


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both gold tables from the catalog and return the statistics table."""
    return gold.load_gold(
        spark, register_catalog_as_silver(Dataset(spark, data_dir))
    ).stats


GOLD_LAYER_SQL = f"SELECT * FROM {sql.country_stats_sql('quake_catalog')}"


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV deliveries and return the gold detail table."""
    data = Dataset(spark, data_dir)
    landing_path = create_landing_folder(data)
    bronze_path = new_scratch_path(spark, "bronze")
    return full_run.run_from_csv(
        spark,
        landing_path,
        bronze_path,
        build_geocoder(data),
        create_scratch_table_names(spark),
    ).detail


END_TO_END_SQL = (
    f"WITH {sql.CSV_SILVER_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM silver"
)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh to merge all deliveries into empty tables and return the gold detail table."""
    data = Dataset(spark, data_dir)
    table_names = create_scratch_table_names(spark)
    refresh.refresh(spark, data.reports_path, build_geocoder(data), table_names)
    return layers.detail_table(spark, table_names.detail).read()


INCREMENTAL_REFRESH_SQL = f"WITH {sql.REPORTS_CTE}, {sql.SILVER_CTE} SELECT *, {sql.MAG_CLASS} AS mag_class FROM silver"
