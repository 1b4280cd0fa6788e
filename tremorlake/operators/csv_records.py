"""Parse lines from many CSV files, each with its own header, into typed records.

Input rows are (a file column, line_no, line_text). Headers are joined to the lines, so a file never has to
be processed in a single task. Validation and type casting operate on the output of ``Headers.records``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by
from pyspark.sql.types import DataType

from tremorlake.functions import csv_fields as csv
from tremorlake.operators.joins import BROADCAST_KEYS, SizedFrame, measure
from tremorlake.schemas import DOUBLE_COLUMNS, INT_COLUMNS, SOURCE, SOURCE_COLUMNS, TEXT

QUOTING = "quoting"
SURPLUS_FIELDS = "surplus_fields"
BAD_NUMBER = "bad_number"

# Patterns for numeric fields that are guaranteed to parse. They are combined into a per-file fast-path regex
# that validates nearly all lines in a single match, so only the rest need field-by-field validation.
_MISSING_TOKENS_PATTERN = "|".join(map(re.escape, csv.MISSING_TOKENS))
_PLAIN_INT_PATTERN = rf"(?:-?\d{{1,9}}+(?:\.0)?|{_MISSING_TOKENS_PATTERN})"
_PLAIN_DOUBLE_PATTERN = rf"(?:-?\d{{1,9}}+(?:\.\d++)?|{_MISSING_TOKENS_PATTERN})"


def _case_by_type_sql(name: str, if_int: str, if_double: str, otherwise: str) -> str:
    """Return a SQL CASE expression that branches on the type of the source column ``name``."""
    return f"""CASE WHEN {name} IN ({csv.sql_string_list(INT_COLUMNS)}) THEN {if_int}
        WHEN {name} IN ({csv.sql_string_list(DOUBLE_COLUMNS)}) THEN {if_double} ELSE {otherwise} END"""


def extract_header_lines(lines: DataFrame, file_col: str) -> DataFrame:
    """Return each file's header_line_no, header_text and record_count (non-empty lines after the header)."""
    header = min_by("line_text", "line_no")
    record_count = count_if(col("line_text") != "") - (header != "").cast("long")
    return lines.groupBy(file_col).agg(
        F.min("line_no").alias("header_line_no"),
        header.alias("header_text"),
        record_count.alias("record_count"),
    )


def with_layout(headers: DataFrame) -> DataFrame:
    """Parse header_text and add the layout columns needed to read the file's records.

    Adds the ``header`` fields, their normalised ``names``, ``missing_columns``, ``extra_names``, the source
    column positions and the fast-path regex. Malformed quoting yields a null ``header`` and empty ``names``.
    """
    fields = f"transform({csv.split_fields('header_text')}, field -> {csv.unescape_quotes('field')})"
    source_names = f"array({csv.sql_string_list(SOURCE_COLUMNS)})"
    field_regex = _case_by_type_sql(
        "name",
        f"r'{_PLAIN_INT_PATTERN}'",
        f"r'{_PLAIN_DOUBLE_PATTERN}'",
        f"r'{csv.FIELD_PATTERN}'",
    )
    return (
        headers.selectExpr(
            "*", f"if({csv.is_well_quoted('header_text')}, {fields}, NULL) AS header"
        )
        .selectExpr(
            "*",
            f"coalesce(transform(header, field -> {csv.normalize_column_name('field')}), array()) AS names",
        )
        .selectExpr(
            "*",
            f"array_join(sort_array(array_except({source_names}, names)), ',') AS missing_columns",
            f"array_except(names, {source_names}) AS extra_names",
            f"transform({source_names}, name -> int(array_position(names, name)) - 1) AS source_at",
            rf"r'\A' || array_join(transform(names, name -> {field_regex}), ',') || r'\z' AS plain_line",
        )
    )


class Headers(NamedTuple):
    """Header lookup tables: one narrow row per file and one layout per distinct header.

    Most files share a header, so both tables stay small.
    """

    file: str
    files: SizedFrame
    layouts: SizedFrame

    @classmethod
    def of(cls, headers: DataFrame, file_col: str) -> Headers:
        """Build the lookup tables from a DataFrame with ``file_col``, header_line_no and header_text."""
        files = measure(
            headers.select(file_col, "header_line_no", "header_text"), BROADCAST_KEYS
        )
        return cls(
            file_col,
            files,
            measure(with_layout(files.rows.select("header_text").distinct())),
        )

    def per_file(self) -> DataFrame:
        """Return one row per file, joined with its layout."""
        return self.layouts.join_to(self.files.rows, ["header_text"])

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the non-empty lines after each header, joined with their file's header and layout."""
        with_header = self.files.join_to(lines.where("line_text != ''"), [self.file])
        return self.layouts.join_to(
            with_header.where("line_no > header_line_no"), ["header_text"]
        )


def record_error() -> Column:
    """Return a record's parse error, or null if it is valid.

    The error is a struct of ``reason`` and, for an invalid number, the leftmost offending ``column_name``.
    """
    field = "get(fields, i)"
    matches_type = _case_by_type_sql(
        "name", csv.is_int(field), csv.is_number(field), "true"
    )
    is_invalid = f"{csv.is_present(field)} AND NOT {matches_type} AND array_position(names, name) = i + 1"
    first_invalid = f"get(filter(names, (name, i) -> {is_invalid}), 0)"

    def error_sql(reason: str, column_name: str = "string(NULL)") -> str:
        return f"named_struct('reason', '{reason}', 'column_name', {column_name})"

    return expr(f"""
        CASE WHEN regexp_instr(line_text, plain_line) > 0 THEN NULL
             WHEN header IS NULL OR NOT {csv.is_well_quoted("line_text")} THEN {error_sql(QUOTING)}
             ELSE transform(array({csv.split_fields("line_text")}), fields ->
                 CASE WHEN size(fields) > size(header) THEN {error_sql(SURPLUS_FIELDS)}
                      WHEN {first_invalid} IS NOT NULL THEN {error_sql(BAD_NUMBER, first_invalid)} END)[0]
        END""")


def parse_typed_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid records into ``passthrough_cols``, the 19 typed source columns and the ``extra_columns`` map.

    Missing columns and missing trailing fields are null. For duplicate column names, the first one is used.
    """

    def parse_sql(position: str, data_type: DataType = TEXT) -> str:
        field = f"get(fields, {position})"
        number = f"try_cast(try_cast({field} AS double) AS {data_type.simpleString()})"
        return f"if({csv.is_present(field)}, {csv.unescape_quotes(field) if data_type == TEXT else number}, NULL)"

    extra_values = f"transform(extra_names, name -> {parse_sql('int(array_position(names, name)) - 1')})"
    return records.selectExpr(
        "*", f"{csv.split_fields('line_text')} AS fields"
    ).selectExpr(
        *passthrough_cols,
        *(
            f"{parse_sql(f'source_at[{i}]', column.dataType)} AS {column.name}"
            for i, column in enumerate(SOURCE)
        ),
        f"map_from_arrays(extra_names, {extra_values}) AS extra_columns",
    )
