"""Runs the end-to-end pipeline in one Spark application. A failure in one layer stops the downstream layers.

Every step is an idempotent upsert, so a run that was interrupted at any point can simply be restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull
from pyspark.sql.types import BooleanType

from tremorlake import schemas
from tremorlake.operators import cleaning
from tremorlake.operators.geocoding import Geocoder
from tremorlake.operators.joins import measure
from tremorlake.plans.bronze import Bronze, CsvOptions, load_bronze
from tremorlake.plans.gold import update_detail, update_stats
from tremorlake.plans.layers import DEFAULT_NAMES, TableNames, silver_table
from tremorlake.plans.rejections import (
    LOADED,
    REJECTED,
    get_rejected_files,
    with_silver_rejections,
)
from tremorlake.plans.silver import load_silver, standardize
from tremorlake.schemas import LONG, TEXT
from tremorlake.sources.tables import KeyedTable

log = logging.getLogger(__name__)

UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
BAD_DATE = "bad_date"
RUN_LOG_SCHEMA = schemas.build_schema(
    schemas.DELIVERY,
    status=TEXT,
    record_count=LONG,
    event_count=LONG,
    message=TEXT,
    run_failed=BooleanType(),
)


class RunResult(NamedTuple):
    """Both gold tables after a run, and the rejected deliveries with their reasons."""

    detail: DataFrame
    stats: DataFrame
    rejected: DataFrame


def get_run_log_table(spark: SparkSession, silver_name: str) -> KeyedTable:
    """Return silver's run log table, which records every file's outcome in every run, creating it if needed."""
    return KeyedTable(
        spark,
        f"{silver_name}_runs",
        RUN_LOG_SCHEMA,
        ("ingest_timestamp", "source_file"),
    ).create()


def _log_written(table_name: str) -> None:
    log.info("%s is up to date.", table_name)


def run_from_bronze(
    spark: SparkSession,
    bronze_path: str,
    geocoder: Geocoder,
    table_names: TableNames = DEFAULT_NAMES,
    on_written: Callable[[str], None] = _log_written,
) -> RunResult:
    """Load silver from a bronze directory, then update gold. ``on_written`` is called with each table's name."""
    rejected = load_silver(spark, bronze_path, table_names.silver, geocoder).rejected
    on_written(table_names.silver)
    silver = silver_table(spark, table_names.silver)
    detail = update_detail(silver, table_names.detail)
    on_written(table_names.detail)
    stats = update_stats(silver, table_names.stats)
    on_written(table_names.stats)
    return RunResult(detail, stats, rejected)


def run_from_csv(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    geocoder: Geocoder,
    table_names: TableNames = DEFAULT_NAMES,
    options: CsvOptions = CsvOptions(),
) -> RunResult:
    """Load CSV files through bronze and silver to gold, treating each file as one delivery."""
    files = load_bronze(spark, source_path, bronze_path, options=options).files
    result = run_from_bronze(spark, bronze_path, geocoder, table_names)
    return result._replace(
        rejected=get_rejected_files(with_silver_rejections(files, result.rejected))
    )


def run_and_report(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    geocoder: Geocoder,
    table_names: TableNames = DEFAULT_NAMES,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Scheduler variant of ``run_from_csv``: upsert each file's outcome into the run log and return those rows.

    Valid files reach gold even if others are rejected, and ``run_failed`` indicates whether any were rejected.
    """
    bronze = load_bronze(spark, source_path, bronze_path, options=options)
    silver_rejections = run_from_bronze(
        spark, bronze_path, geocoder, table_names
    ).rejected
    outcomes = measure(_summarize_file_outcomes(bronze, silver_rejections))
    has_failures = not outcomes.where(col("status") != LOADED).is_empty
    run_log = get_run_log_table(spark, table_names.silver)
    run_log.upsert(outcomes.rows.withColumn("run_failed", lit(has_failures)))
    log.info("%s has the outcome of every file.", run_log.name)
    return run_log.lookup(outcomes.select(*run_log.key))


def _summarize_file_outcomes(bronze: Bronze, silver_rejections: DataFrame) -> DataFrame:
    """Return each file's first failure, if any, and the number of distinct events loaded from it."""
    events = cleaning.get_accepted_reports(
        standardize(bronze.records), cleaning.BY_FILE, measure(silver_rejections)
    )
    event_counts = events.groupBy("source_file").agg(
        count_distinct("id").alias("event_count")
    )
    status = (
        when(col("unreadable"), UNREADABLE)
        .when(col("missing_columns") != "", MISSING_COLUMN)
        .when(col("status") == REJECTED, BAD_DATE)
        .otherwise(LOADED)
    )
    return (
        with_silver_rejections(
            bronze.files.withColumn("unreadable", col("status") == REJECTED),
            silver_rejections,
        )
        .join(event_counts, "source_file", "left")
        .withColumns(
            {
                "status": status,
                "message": col("reason"),
                "event_count": zeroifnull("event_count"),
            }
        )
    )
