"""Persists and logs the files and deliveries that a job has rejected."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, when

from tremorlake.operators.cleaning import (
    conform_to_schema,
    missing_columns_reason,
    with_delivery_columns,
)
from tremorlake.schemas import DELIVERY, TEXT, build_schema
from tremorlake.sources.tables import KeyedTable

log = logging.getLogger(__name__)

LOADED, REJECTED = "loaded", "rejected"
REJECTIONS_SCHEMA = build_schema(build_schema(delivery=TEXT), DELIVERY, reason=TEXT)

_MAX_LOGGED_EXAMPLES = 20


def with_file_status(files: DataFrame, reason: Column) -> DataFrame:
    """Set each file's ``reason`` and ``status``. A file is rejected if its reason is not null."""
    return files.withColumns(
        {"status": when(reason.isNull(), LOADED).otherwise(REJECTED), "reason": reason}
    )


def with_silver_rejections(files: DataFrame, silver_rejections: DataFrame) -> DataFrame:
    """Mark bronze files as rejected if they are in ``silver_rejections`` or lack required columns."""
    joined = files.join(
        silver_rejections.selectExpr("source_file", "reason AS refusal"),
        "source_file",
        "left",
    )
    return with_file_status(
        joined, coalesce("reason", missing_columns_reason(), "refusal")
    ).drop("refusal")


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the delivery columns and reason for each rejected file."""
    return files.where(col("status") == REJECTED).select(*DELIVERY.names, "reason")


def to_rejection_rows(rejected: DataFrame) -> DataFrame:
    """Convert rejected deliveries to ``REJECTIONS_SCHEMA`` rows, keyed by ``delivery``."""
    delivery_key = concat_ws(" ", "ingest_timestamp", "source_file")
    return conform_to_schema(
        with_delivery_columns(rejected).withColumn("delivery", delivery_key),
        REJECTIONS_SCHEMA,
    )


def get_rejections_table(spark: SparkSession, silver_name: str) -> KeyedTable:
    """Return the table of all deliveries rejected by silver, creating it if needed."""
    return KeyedTable(
        spark, f"{silver_name}_rejections", REJECTIONS_SCHEMA, ("delivery",)
    ).create()


def store_rejections(rejected: DataFrame, silver_name: str) -> None:
    """Upsert rejected deliveries into silver's rejections table (see ``get_rejections_table``) and log them."""
    if not rejected.isEmpty():
        table = get_rejections_table(rejected.sparkSession, silver_name)
        table.upsert(to_rejection_rows(rejected))
        log_rejections(rejected, table.name)


def log_rejections(rejected: DataFrame, location: str) -> None:
    """Log a few rejected deliveries, then the total count and the location of the full list."""
    labeled = with_delivery_columns(rejected).selectExpr(
        "coalesce(source_file, string(ingest_timestamp))", "reason"
    )
    if examples := labeled.take(_MAX_LOGGED_EXAMPLES):
        for example in examples:
            log.warning("Rejected %s: %s", *example)
        rejected_count = (
            len(examples) if len(examples) < _MAX_LOGGED_EXAMPLES else rejected.count()
        )
        log.warning(
            "%d rejected in all; %s names each with its reason.",
            rejected_count,
            location,
        )
