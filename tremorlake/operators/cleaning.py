"""Bronze-to-silver transformations that turn raw reports into events, excluding geocoding.

All deliveries are cleaned together. Their order only determines row precedence, so no per-delivery loop is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    format_string,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tremorlake.functions.evaluation import pushdown_barrier
from tremorlake.functions.events import NO_ALERT, event_id
from tremorlake.functions.numbers import finite_or_null, is_finite
from tremorlake.functions.times import parse_event_time, time_literal
from tremorlake.operators.joins import (
    ROWS_PER_SALT,
    SizedFrame,
    count_keys,
    measure,
    get_partition_count,
)
from tremorlake.operators.keyed import first_per_key
from tremorlake.schemas import DELIVERY, DOUBLE, NATURAL_KEY, RENAMED_COLUMNS


class DeliveryOrdering(NamedTuple):
    """The bronze columns that identify and order deliveries, and the column that orders rows within a delivery."""

    delivery: tuple[str, ...]
    position: str

    @staticmethod
    def of(bronze: DataFrame) -> DeliveryOrdering:
        """Infer the ordering: one delivery per file for CSV input, or one per load time for a table of reports."""
        return BY_FILE if "source_file" in bronze.columns else BY_LOAD_TIME


BY_LOAD_TIME = DeliveryOrdering(("ingest_timestamp",), "report_id")
BY_FILE = DeliveryOrdering(("ingest_timestamp", "file_id", "source_file"), "line_no")


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def with_ingest_timestamp(
    rows: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Add a constant ``ingest_timestamp`` column, defaulting to the current wall-clock time."""
    return rows.withColumn(
        "ingest_timestamp", time_literal(load_time or datetime.now())
    )


def with_delivery_columns(rows: DataFrame) -> DataFrame:
    """Add any missing delivery columns as nulls, for deliveries that did not come from files."""
    missing_fields = (field for field in DELIVERY if field.name not in rows.columns)
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def rename_columns(
    rows: DataFrame, names: Mapping[str, str] = RENAMED_COLUMNS
) -> DataFrame:
    """Rename columns case-sensitively. Spark's built-in renaming ignores case."""
    return rows.toDF(*(names.get(name, name) for name in rows.columns))


def normalize_names(rows: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores, keeping the first column if names collide."""
    names = [name.lower().replace(" ", "_") for name in rows.columns]
    unique_names = list(dict.fromkeys(names))
    by_position = rows.toDF(*(f"_{position}" for position in range(len(names))))
    return by_position.selectExpr(
        *(f"_{names.index(name)}" for name in unique_names)
    ).toDF(*unique_names)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    require_columns(rows, schema.names)
    return rows.selectExpr(
        *(
            f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only representation of a missing number downstream."""
    double_cols = (field.name for field in rows.schema if field.dataType == DOUBLE)
    return rows.withColumns({name: finite_or_null(name) for name in double_cols})


def has_key() -> Column:
    """Check that all four natural key columns are present. A null result means false."""
    return (
        is_finite("magnitude")
        & col("date_time").isNotNull()
        & is_finite("latitude")
        & is_finite("longitude")
    )


def is_usable() -> Column:
    """Check for a complete key and a positive magnitude, without validating the date. A null result means false."""
    return has_key() & (col("magnitude") > 0)


def drop_incomplete_keys(reports: DataFrame) -> DataFrame:
    """Drop reports with an incomplete natural key."""
    return reports.where(has_key())


def keep_positive_magnitudes(reports: DataFrame) -> DataFrame:
    """Keep finite magnitudes above 0. Spark sorts NaN above every number, hence the upper bound."""
    return reports.where("magnitude > 0 AND magnitude < double('inf')")


def filter_usable_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports that satisfy ``is_usable``."""
    return keep_positive_magnitudes(drop_incomplete_keys(reports))


def deduplicate_reports(
    reports: DataFrame, ordering: DeliveryOrdering = BY_LOAD_TIME
) -> DataFrame:
    """Keep the first report per natural key within each delivery. Dates are compared as strings."""
    return first_per_key(
        reports, (*reversed(NATURAL_KEY), *ordering.delivery), [ordering.position]
    )


def parse_times(reports: DataFrame) -> DataFrame:
    """Parse ``date_time`` into a timestamp, setting invalid values to null."""
    return reports.withColumn("date_time", parse_event_time())


def fill_alert(reports: DataFrame) -> DataFrame:
    """Fill null alert levels with ``NO_ALERT``."""
    return reports.fillna({"alert": NO_ALERT})


def with_id(reports: DataFrame) -> DataFrame:
    """Add the event id. Requires ``date_time`` to be parsed already."""
    return reports.withColumn("id", event_id())


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return usable reports with parsed times, for jobs that skip invalid dates instead of rejecting the delivery."""
    return (
        filter_usable_reports(reports)
        .withColumn("date_time", pushdown_barrier(parse_event_time()))
        .where("date_time IS NOT NULL")
    )


def missing_columns_reason() -> Column:
    """Return a rejection reason listing the source columns missing from a row's file, or null if there are none."""
    return expr("'missing columns: ' || nullif(missing_columns, '')")


def find_rejected_deliveries(
    reports: DataFrame, ordering: DeliveryOrdering = BY_LOAD_TIME
) -> SizedFrame:
    """Return the deliveries to exclude from silver, each with a ``reason``.

    A delivery is rejected if any usable report has an invalid date or if its file is missing a required column.
    """
    reason = when(
        is_usable() & parse_event_time().isNull(),
        format_string("invalid date_time '%s'", "date_time"),
    )
    if "missing_columns" in reports.columns:
        reason = coalesce(missing_columns_reason(), reason)
    errors = reports.select(*ordering.delivery, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )
    return measure(
        errors.groupBy(*ordering.delivery).agg(F.min("reason").alias("reason"))
    )


def _deduplicate_hot_keys(
    reports: DataFrame, ordering: DeliveryOrdering
) -> tuple[DataFrame, int]:
    """Drop the duplicates that must be removed before the shuffle by id. Also return the input row count.

    This covers hot keys, which would skew a partition, and keys with a zero coordinate,
    since 0.0 and -0.0 are the same key but produce different ids.
    """
    hashed = reports.withColumn("_key", xxhash64(*NATURAL_KEY))
    row_count, hot_keys = count_keys(hashed, "_key", ROWS_PER_SALT)
    flagged = hot_keys._replace(
        rows=hot_keys.rows.withColumn("_hot", lit(True))
    ).join_to(hashed, ["_key"], "left")
    needs_dedup = expr("_hot IS NOT NULL OR latitude = 0 OR longitude = 0")
    to_dedup, remaining = (
        flagged.where(condition).select(*reports.columns)
        for condition in (needs_dedup, ~needs_dedup)
    )
    return remaining.union(deduplicate_reports(to_dedup, ordering)), row_count


def get_accepted_reports(
    reports: DataFrame,
    ordering: DeliveryOrdering = BY_LOAD_TIME,
    rejected: SizedFrame | None = None,
) -> DataFrame:
    """Clean, deduplicate and add ids to the reports of accepted deliveries. Several rows may still share an id.

    A single shuffle by id serves both the deduplication and the later selection of one row per id. The
    partition count scales with the number of reports, so that each partition can be sorted in memory.
    """
    rejected = rejected or find_rejected_deliveries(reports, ordering)
    prefiltered, row_count = _deduplicate_hot_keys(
        rejected.join_to(
            filter_usable_reports(reports), ordering.delivery, "left_anti"
        ),
        ordering,
    )
    return (
        prefiltered.withColumn("_date_text", col("date_time"))
        .transform(parse_times)
        .transform(with_id)
        .repartition(get_partition_count(reports.sparkSession, row_count), "id")
        .transform(
            first_per_key, ("id", "_date_text", *ordering.delivery), [ordering.position]
        )
        .drop("_date_text")
        .transform(null_non_finite)
        .transform(fill_alert)
    )


def get_latest_per_event(
    accepted: DataFrame, ordering: DeliveryOrdering = BY_LOAD_TIME
) -> DataFrame:
    """Return the latest row for each id, ordered by delivery and then by position within the delivery."""
    latest_first = [desc(name) for name in (*ordering.delivery, ordering.position)]
    return first_per_key(accepted, ["id"], latest_first)


def get_latest_per_delivery(
    accepted: DataFrame, ordering: DeliveryOrdering = BY_LOAD_TIME
) -> DataFrame:
    """Return the last row for each id in each delivery, preserving the partitioning by id for downstream steps."""
    return first_per_key(
        accepted, ("id", *ordering.delivery), [desc(ordering.position)]
    )
