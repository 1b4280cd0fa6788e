"""Scratch tables and folders that isolate query runs from one another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.cleaning import null_non_finite
from tremorlake.operators.geocoding import Geocoder
from tremorlake.operators.keyed import upsert
from tremorlake.plans.layers import DEFAULT_NAMES, TableNames, silver_table
from tremorlake.plans.silver import clean_deliveries
from tremorlake.sources.catalog import create_namespace
from tremorlake.sources.csv_files import restore_files
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.files import qualify_path
from tremorlake.sources.scratch import new_scratch_path


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty namespace in the scratch folder and return its unique name."""
    namespace = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, namespace, new_scratch_path(spark, prefix))
    return namespace


def create_scratch_table_names(spark: SparkSession) -> TableNames:
    """Create scratch silver and gold namespaces and return the default table names qualified with them."""
    name_parts = [name.split(".") for name in DEFAULT_NAMES]
    namespaces = {
        layer: create_scratch_namespace(spark, layer)
        for layer in {layer for layer, _ in name_parts}
    }
    return TableNames(*(f"{namespaces[layer]}.{table}" for layer, table in name_parts))


def save_scratch_table(df: DataFrame, table_name: str) -> DataFrame:
    """Save a DataFrame as a table in a new scratch namespace and read it back."""
    qualified_name = (
        f"{create_scratch_namespace(df.sparkSession, 'reports')}.{table_name}"
    )
    df.write.format("parquet").saveAsTable(qualified_name)
    return df.sparkSession.table(qualified_name)


def register_catalog_as_silver(dataset: Dataset) -> TableNames:
    """Return scratch table names with the catalog as an external silver table, for jobs that only read silver."""
    table_names = create_scratch_table_names(dataset.spark)
    location = qualify_path(dataset.spark, dataset.path("quake_catalog"))
    dataset.spark.catalog.createTable(
        table_names.silver, path=location, source="parquet"
    )
    return table_names


def copy_catalog_to_silver(dataset: Dataset) -> TableNames:
    """Return scratch table names with silver seeded from a copy of the catalog, for jobs that modify silver."""
    table_names = create_scratch_table_names(dataset.spark)
    silver_table(dataset.spark, table_names.silver).upsert(
        null_non_finite(dataset.catalog)
    )
    return table_names


def create_landing_folder(dataset: Dataset) -> str:
    """Restore the archived deliveries as CSV files in a new folder and return its path."""
    landing_path = new_scratch_path(dataset.spark, "landing")
    restore_files(dataset.csv_lines, landing_path)
    return landing_path


def build_geocoder(dataset: Dataset) -> Geocoder:
    """Build a geocoder from the dataset's gazetteer and country lookup table."""
    return Geocoder.build(dataset.places, dataset.countries)


def merge_catalog_with_deliveries(dataset: Dataset) -> DataFrame:
    """Return the catalog with the cleaned deliveries upserted into it."""
    return upsert(
        dataset.catalog,
        clean_deliveries(dataset.reports, build_geocoder(dataset)).events.drop(
            "origin"
        ),
        ["id"],
    )
