"""Data quality metrics for the raw feed: cleaning lineage, completeness, consistency and timeliness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    percentile,
    regexp_replace,
    row_number,
    sequence,
    struct,
    to_date,
    trim,
    when,
)

from tremorlake.functions.events import event_id
from tremorlake.functions.numbers import finite_or_null, sum_or_zero
from tremorlake.functions.times import parse_event_time
from tremorlake.operators import cleaning
from tremorlake.operators.geocoding import needs_location
from tremorlake.operators.joins import measure, salted_join
from tremorlake.operators.keyed import first_per_key
from tremorlake.schemas import NATURAL_KEY, NUMERIC_COLUMNS, SOURCE_COLUMNS

_DELIVERY_DEDUP_KEY = ("ingest_timestamp", *NATURAL_KEY)


def trace_lineage(reports: DataFrame) -> DataFrame:
    """Trace each report to the cleaning step that dropped it or to the current or superseded event it produced."""
    report_keys = cleaning.null_non_finite(
        reports.select("report_id", *_DELIVERY_DEDUP_KEY)
    )
    # Grouping normalises -0.0 to 0.0, but the event id must use the first report's original coordinates.
    first_reports = (
        report_keys.groupBy(*_DELIVERY_DEDUP_KEY)
        .agg(
            F.min("report_id").alias("first_report"),
            *(
                min_by(name, "report_id").alias(f"own_{name}")
                for name in ("latitude", "longitude")
            ),
        )
        .withColumns(
            {"latitude": col("own_latitude"), "longitude": col("own_longitude")}
        )
    )
    drop_reason = (
        when(~coalesce(cleaning.has_key(), lit(False)), "missing_key")
        .when(col("magnitude") <= 0, "nonpositive_magnitude")
        .when(col("reason").isNotNull(), "rejected_delivery")
    )
    latest_first_window = Window.partitionBy(
        coalesce("id", col("first_report").cast("string"))
    ).orderBy(desc("ingest_timestamp"), desc("first_report"))
    version_status = when(
        row_number().over(latest_first_window) == 1, "current"
    ).otherwise("replaced")
    outcomes = (
        cleaning.find_rejected_deliveries(reports)
        .join_to(first_reports, ["ingest_timestamp"], "left")
        .withColumns({"dropped": drop_reason, "event_time": parse_event_time()})
        .withColumn("id", when(col("dropped").isNull(), event_id("event_time")))
        .select(
            *_DELIVERY_DEDUP_KEY,
            "first_report",
            "id",
            coalesce("dropped", version_status).alias("fate"),
        )
    )
    is_first = col("report_id") == col("first_report")
    return salted_join(report_keys, outcomes, _DELIVERY_DEDUP_KEY, "left").select(
        "report_id",
        when(is_first, col("fate")).otherwise("duplicate").alias("fate"),
        when(is_first, col("id")).alias("id"),
        when(~is_first, col("first_report")).alias("duplicate_of"),
    )


def compute_delivery_metrics(reports: DataFrame) -> DataFrame:
    """Return each delivery's row count after every cleaning step and whether it is accepted into silver."""
    first_reports = (
        cleaning.null_non_finite(reports)
        .groupBy(*_DELIVERY_DEDUP_KEY)
        .agg(
            count("*").alias("reports"),
            min_by(col("alert").isNull(), "report_id").alias("no_alert"),
            min_by(needs_location(), "report_id").alias("no_location"),
        )
    )
    is_usable = cleaning.is_usable()
    return (
        first_reports.groupBy("ingest_timestamp")
        .agg(
            F.sum("reports").alias("rows_read"),
            count("*").alias("after_dedup"),
            count_if(cleaning.has_key()).alias("after_null_filter"),
            count_if(is_usable).alias("after_magnitude_filter"),
            count_if(is_usable & parse_event_time().isNull()).alias("bad_dates"),
            count_if(is_usable & col("no_alert")).alias("alerts_filled"),
            count_if(is_usable & col("no_location")).alias("needing_location"),
        )
        .withColumn("accepted", col("bad_dates") == 0)
    )


def find_duplicate_conflicts(reports: DataFrame) -> DataFrame:
    """Return natural keys reported more than once, along with the columns that have conflicting values."""
    keyed_reports = cleaning.null_non_finite(cleaning.drop_incomplete_keys(reports))
    non_key_columns = sorted(set(SOURCE_COLUMNS) - set(NATURAL_KEY))
    duplicate_keys = (
        keyed_reports.groupBy(*NATURAL_KEY)
        .agg(
            F.min("report_id").alias("first_report_id"),
            count("*").alias("report_count"),
            count_distinct("ingest_timestamp").alias("delivery_count"),
        )
        .where(col("report_count") > 1)
    )
    # Values are only compared within a key, so a 64-bit hash can safely replace kilobytes of text.
    conflicting_fields = (
        expr(f"if(min({name}) < max({name}), '{name}', NULL)")
        for name in non_key_columns
    )
    conflicts = (
        keyed_reports.selectExpr(
            *NATURAL_KEY, *(f"xxhash64({name}) AS {name}" for name in non_key_columns)
        )
        .distinct()
        .groupBy(*NATURAL_KEY)
        .agg(
            count("*").alias("version_count"),
            concat_ws(",", *conflicting_fields).alias("conflicting_fields"),
        )
        .where(col("version_count") > 1)
    )
    summary = duplicate_keys.join(conflicts, [*NATURAL_KEY], "left").fillna(
        {"version_count": 1, "conflicting_fields": ""}
    )
    return summary.select(
        "first_report_id",
        *NATURAL_KEY,
        "report_count",
        "delivery_count",
        "version_count",
        "conflicting_fields",
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile each source column per delivery: missing and distinct counts, and min/max or maximum string length."""

    def value_struct(column_name: str) -> Column:
        is_numeric = column_name in NUMERIC_COLUMNS
        return struct(
            lit(column_name).alias("column_name"),
            (
                finite_or_null(column_name).cast("double")
                if is_numeric
                else lit(None).cast("double")
            ).alias("number"),
            (lit(None).cast("string") if is_numeric else col(column_name)).alias(
                "text"
            ),
        )

    has_value = col("number").isNotNull() | col("text").isNotNull()
    return (
        reports.select(
            "ingest_timestamp", inline(array(*map(value_struct, SOURCE_COLUMNS)))
        )
        .groupBy("ingest_timestamp", "column_name", "number", "text")
        .agg(count("*").alias("times"))
        .groupBy("ingest_timestamp", "column_name")
        .agg(
            F.sum("times").alias("row_count"),
            sum_or_zero(when(~has_value, col("times"))).alias("missing_count"),
            count_if(has_value).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def compute_delivery_lag(reports: DataFrame) -> DataFrame:
    """Summarize, per network, the lag in calendar days between each event and its first delivery."""
    first_reports = first_per_key(
        cleaning.filter_valid_reports(reports),
        NATURAL_KEY[::-1],
        ["ingest_timestamp", "report_id"],
    )
    lag = datediff(to_date("ingest_timestamp"), to_date("date_time"))
    lag_histogram = (
        first_reports.where(col("net").isNotNull())
        .groupBy("net", lag.alias("value"))
        .agg(count("*").alias("times"))
    )
    lag_days = col("value")
    lag_buckets = {
        "dated_ahead": lag_days < 0,
        "on_time": lag_days.between(0, 1),
        "within_week": lag_days.between(2, 7),
        "older": lag_days > 7,
    }
    # Lags in whole days have bounded cardinality, so the median can be computed from their histogram.
    return lag_histogram.groupBy("net").agg(
        F.sum("times").alias("event_count"),
        *(
            sum_or_zero(when(condition, col("times"))).alias(name)
            for name, condition in lag_buckets.items()
        ),
        percentile(lag_days, 0.5, col("times")).alias("median_lag_days"),
    )


def match_country_spellings(
    reports: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each country spelling in the feed to the closest lookup name within ``max_edits`` edits, if any.

    Matching ignores case and extra spaces. Length is the blocking key, so only names of similar length are compared.
    """

    def normalize(column_name: str) -> Column:
        return regexp_replace(trim(lower(column_name)), " +", " ")

    name_length = length("plain_name")
    candidates = countries.select(
        "cc", "country_name", normalize("country_name").alias("plain_name")
    ).withColumn(
        "length", explode(sequence(name_length - max_edits, name_length + max_edits))
    )
    edit_distance = levenshtein("plain_spelling", "plain_name")
    match = when(
        edit_distance <= max_edits,
        struct(edit_distance.alias("edit_distance"), "cc", "country_name"),
    )
    spellings = (
        reports.where(col("country").isNotNull())
        .groupBy(col("country").alias("spelling"))
        .agg(count("*").alias("report_count"))
        .withColumn("plain_spelling", normalize("spelling"))
        .withColumn("length", length("plain_spelling"))
    )
    return (
        measure(candidates)
        .join_to(spellings, ["length"], "left")
        .groupBy("spelling", "report_count")
        .agg(F.min(match).alias("match"))
        .select(
            "spelling",
            "report_count",
            "match.cc",
            "match.country_name",
            "match.edit_distance",
        )
    )


def find_frequent_locations(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return locations that account for at least ``min_share`` of the reports with a non-null location.

    Exact counts are cheaper than a sketch here: each task shuffles one row per location, in a single pass.
    """
    counts = (
        reports.where(col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("count_estimate"))
    )
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.withColumn("total_reports", total).where(
        col("count_estimate") / col("total_reports") >= min_share
    )
