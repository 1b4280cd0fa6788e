"""SQL expressions for parsing and validating the fields of a CSV line.

Spark's CSV reader assumes one header for all files, supports a single null token and silently repairs
malformed quoting. None of that suits the source files, so lines are parsed with SQL expressions instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from tremorlake.schemas import RENAMED_COLUMNS

# Tokens treated as missing values, whether quoted or not. They match the NA values that pandas writes and reads.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field either contains no double quotes, or is enclosed in them with inner quotes doubled. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Matches a field and its trailing comma in a well-quoted line; the group captures it without enclosing quotes.
_FIELD_TEXT_PATTERN = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'


def sql_string_list(values: Iterable[str]) -> str:
    """Format strings as SQL literals for ``IN`` or ``array``. They must not contain quotes or backslashes."""
    return ", ".join(f"'{value}'" for value in values)


def is_well_quoted(line: str) -> str:
    """Return SQL that checks whether a line consists of correctly quoted, comma-separated fields."""
    return rf"{line} RLIKE r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'"


def split_fields(line: str) -> str:
    """Return SQL that splits a well-quoted line into fields, leaving inner quotes escaped."""
    return f"regexp_extract_all({line} || ',', r'{_FIELD_TEXT_PATTERN}', 1)"


def unescape_quotes(field: str) -> str:
    """Return SQL that unescapes the doubled quotes in a field."""
    return f"""replace({field}, '""', '"')"""


def is_present(field: str) -> str:
    """Return SQL that checks that a field is not a missing-value token. A null field does not pass."""
    return f"{field} NOT IN ({sql_string_list(MISSING_TOKENS)})"


def is_number(field: str) -> str:
    """Return SQL that checks for a plain, finite decimal number. A cast alone would also accept ``' 7'`` and ``7d``."""
    return f"({field} NOT RLIKE '[^-+.eE0-9]' AND (abs(try_cast({field} AS double)) < double('inf')) IS TRUE)"


def is_int(field: str) -> str:
    """Return SQL that checks whether a field is a 32-bit integer; ``117.0`` is accepted."""
    as_double = f"try_cast({field} AS double)"
    return f"({is_number(field)} AND {as_double} <=> try_cast({as_double} AS int))"


def normalize_column_name(field: str) -> str:
    """Return SQL that maps a header field to a column name: a known rename, or else lowercase with underscores."""
    when_clauses = " ".join(
        f"WHEN '{source}' THEN '{target}'" for source, target in RENAMED_COLUMNS.items()
    )
    return f"CASE {field} {when_clauses} ELSE replace(lower({field}), ' ', '_') END"
