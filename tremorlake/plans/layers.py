"""Names, schemas and keys of the silver and gold tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from tremorlake import schemas
from tremorlake.sources.tables import KeyedTable


class TableNames(NamedTuple):
    """Qualified table names, each in the form ``namespace.table``."""

    silver: str = "silver.silver_data"
    detail: str = "gold.gold_data"
    stats: str = "gold.country_stats"


DEFAULT_NAMES = TableNames()


def silver_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the silver table of cleaned events, creating it if needed."""
    return KeyedTable(spark, name, schemas.SILVER, ("id",), "date_time").create()


def detail_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the gold table of classified events, creating it if needed."""
    return KeyedTable(spark, name, schemas.GOLD_DETAIL, ("id",), "date_time").create()


def stats_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the gold table of country statistics, creating it if needed."""
    return KeyedTable(spark, name, schemas.COUNTRY_STATS, ("country",)).create()


def get_all_tables(
    spark: SparkSession, table_names: TableNames = DEFAULT_NAMES
) -> tuple[KeyedTable, KeyedTable, KeyedTable]:
    """Return the silver, gold detail and gold statistics tables, creating them if needed."""
    return (
        silver_table(spark, table_names.silver),
        detail_table(spark, table_names.detail),
        stats_table(spark, table_names.stats),
    )
