"""Header validation and type inference for CSV files archived as raw lines (file_id, line_no, line_text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    posexplode,
    size,
    sort_array,
    when,
)

from tremorlake.functions import csv_fields as csv
from tremorlake.functions.evaluation import pushdown_barrier
from tremorlake.operators.csv_records import Headers, extract_header_lines, with_layout


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's normalised column names and its missing or extra columns relative to the source schema."""
    return with_layout(extract_header_lines(lines, "file_id")).select(
        "file_id",
        array_join("names", ",").alias("column_names"),
        "missing_columns",
        array_join(sort_array("extra_names"), ",").alias("extra_columns"),
        "record_count",
        (col("missing_columns") == "").alias("complete"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all well-formed records.

    An integer column is bigint only if no values are missing. A column whose values are all missing is double.
    """
    headers = Headers.of(extract_header_lines(lines, "file_id"), "file_id")
    field_kind_sql = rf"""CASE WHEN NOT {csv.is_present("field")} THEN 'missing'
        WHEN NOT {csv.is_number("field")} THEN 'text'
        WHEN NOT contains(field, '.') AND field RLIKE r'\A[+-]?\d{{1,18}}\z' THEN 'whole' END"""
    field_counts = (
        headers.records(lines.where(csv.is_well_quoted("line_text")))
        .withColumn("fields", pushdown_barrier(expr(csv.split_fields("line_text"))))
        .where(size("fields") <= size("header"))
        .select("file_id", posexplode("fields").alias("position", "field"))
        .withColumn("kind", expr(field_kind_sql))
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("fields"),
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("missing", "text", "whole")
            ),
        )
    )
    # Every record has a first field, so the largest per-column count equals the file's record count.
    record_count = F.max("fields").over(Window.partitionBy("file_id"))
    value_count = col("fields") - col("missing")
    inferred_type = (
        when((record_count == 0) | (col("text") > 0), "string")
        .when(col("whole") == record_count, "bigint")
        .otherwise("double")
    )
    return (
        headers.per_file()
        .select("file_id", posexplode("header").alias("position", "column_name"))
        .join(field_counts, ["file_id", "position"], "left")
        .fillna(0)
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            (record_count - value_count).alias("missing_count"),
            value_count.alias("value_count"),
            inferred_type.alias("inferred_type"),
        )
    )
