"""Gold layer: events with their magnitude class, and per-country statistics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.operators.cleaning import conform_to_schema, null_non_finite
from tremorlake.operators.country_stats import (
    with_magnitude_class,
    compute_country_stats,
)
from tremorlake.plans.layers import (
    DEFAULT_NAMES,
    TableNames,
    detail_table,
    silver_table,
    stats_table,
)
from tremorlake.sources.catalog import (
    create_namespace,
    publish_view,
    quote_identifier,
    get_view_source,
)
from tremorlake.sources.tables import KeyedTable, is_keyed_table

log = logging.getLogger(__name__)

EVENTS_WITH_COUNTRY_STATS_SQL = """
SELECT event.id, event.country, event.magnitude, event.mag_class,
       stats.eq_count, stats.avg_magnitude, stats.max_magnitude, stats.tsunami_count
FROM {detail} AS event
LEFT JOIN {stats} AS stats ON stats.country = event.country
"""

STATS_WITH_DETAIL_ROWS_SQL = """
SELECT country, detail_rows, eq_count, avg_magnitude, max_magnitude, min_magnitude, tsunami_count
FROM (SELECT country, count(*) AS detail_rows FROM {detail} WHERE country IS NOT NULL GROUP BY country)
LEFT JOIN {stats} USING (country)
"""

_SERVED = "another table"


class GoldTables(NamedTuple):
    """The contents of both gold tables after a load."""

    detail: DataFrame
    stats: DataFrame


def read_silver(spark: SparkSession, table_name: str) -> DataFrame:
    """Read any table or view, conform it to the silver schema and replace non-finite numbers with null."""
    return null_non_finite(
        conform_to_schema(spark.table(quote_identifier(table_name)), schemas.SILVER)
    )


def load_detail(silver: DataFrame, table_name: str) -> DataFrame:
    """Classify events and upsert them into the detail table by id."""
    table = detail_table(silver.sparkSession, table_name)
    table.upsert(with_magnitude_class(silver))
    return table.read()


def load_stats(silver: DataFrame, table_name: str) -> DataFrame:
    """Recompute the statistics from all of silver and upsert them by country.

    The aggregation is not incremental because an update can change an event's country, and min/max values
    can't be retracted. A country that no longer has any events keeps its row.
    """
    table = stats_table(silver.sparkSession, table_name)
    table.upsert(compute_country_stats(silver))
    return table.read()


def update_detail(silver: KeyedTable, table_name: str) -> DataFrame:
    """Incremental ``load_detail``: apply only the changes made to silver since the last update.

    The silver version is committed together with the rows, so this also recovers from a run that stopped
    between the silver and gold writes, even if that run's input is no longer available.
    """
    table = detail_table(silver.spark, table_name)
    if (last_version := table.behind(silver)) is not None:
        deleted = (
            silver.deleted_since(last_version, table.read())
            if silver.has_deleted_since(last_version)
            else None
        )
        events = with_magnitude_class(
            null_non_finite(silver.written_since(last_version))
        )
        table.upsert(events, deleted=deleted, notes=silver.position, regroup=False)
    return table.read()


def update_stats(silver: KeyedTable, table_name: str) -> DataFrame:
    """Recompute the statistics as in ``load_stats``, unless silver is unchanged since the last update."""
    table = stats_table(silver.spark, table_name)
    if table.behind(silver) is not None:
        table.upsert(
            compute_country_stats(null_non_finite(silver.read())), notes=silver.position
        )
    return table.read()


def load_gold(
    spark: SparkSession, table_names: TableNames = DEFAULT_NAMES
) -> GoldTables:
    """Update both gold tables from silver, which may be any table or view. The load is idempotent."""
    if is_keyed_table(spark, table_names.silver):
        table = silver_table(spark, table_names.silver)
        return GoldTables(
            update_detail(table, table_names.detail),
            update_stats(table, table_names.stats),
        )
    silver = read_silver(spark, table_names.silver)
    return GoldTables(
        load_detail(silver, table_names.detail), load_stats(silver, table_names.stats)
    )


def register_gold_views(
    spark: SparkSession, table_names: TableNames, view_names: TableNames = DEFAULT_NAMES
) -> TableNames:
    """Register views over the gold tables under ``view_names``, and return the names to query.

    An existing table is never replaced by a view; on a name conflict, ``table_names`` is returned instead.
    A later load into ``view_names`` replaces the views.
    """
    views = (
        (table_names.detail, view_names.detail, schemas.GOLD_DETAIL),
        (table_names.stats, view_names.stats, schemas.COUNTRY_STATS),
    )
    if any(get_view_source(spark, view) not in (None, _SERVED) for _, view, _ in views):
        log.info(
            "%s is in use, so gold is served as %s and %s.",
            view_names.detail,
            table_names.detail,
            table_names.stats,
        )
        return table_names
    for source, view, schema in views:
        create_namespace(spark, view.rpartition(".")[0])
        publish_view(
            spark,
            view,
            f"SELECT {', '.join(schema.names)} FROM {quote_identifier(source)}",
            _SERVED,
        )
    return view_names
