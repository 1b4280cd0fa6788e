"""Helpers for handling missing numeric values and formatting the numbers in event IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

_IS_FINITE_SQL = "{0} > double('-inf') AND {0} < double('inf')"

# Spark's string cast matches Python from 0.001 up to ten million, but produces e.g. 5.0E-4 outside that range.
# Those values are formatted with the fewest digits that round-trip, and trailing zeros are stripped. This rare
# path is wrapped in a lambda to exclude it from codegen; otherwise the generated code is too large to compile.
_SHORTEST_REPR_SQL = r"""
    CASE WHEN {0} = 0 OR abs({0}) >= 1e-3 AND abs({0}) < 1e7 OR {0} IS NULL THEN string({0})
    ELSE transform(array({0}), number -> regexp_replace(
        format_string(
            CASE WHEN abs(number) >= 1e-4 AND abs(number) < 1e16 THEN '%.20f'
                 WHEN double(format_string('%.14e', number)) = number THEN '%.14e'
                 WHEN double(format_string('%.15e', number)) = number THEN '%.15e'
                 ELSE '%.16e' END,
            number),
        r'(\.\d+?)0+$|\.?0*(e)', '$1$2'))[0]
    END"""


def is_finite(name: str) -> Column:
    """Check that a column is neither NaN nor infinite. Uses two comparisons to allow Parquet predicate pushdown."""
    return expr(_IS_FINITE_SQL.format(name))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if({_IS_FINITE_SQL.format(name)}, {name}, NULL)")


def in_range_or_null(name: str, lower: float, upper: float) -> Column:
    """Replace values outside the inclusive range, such as the sentinel -999, with null."""
    return expr(
        f"if({name} >= double('{lower}') AND {name} <= double('{upper}'), {name}, NULL)"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def shortest_text(name: str) -> Column:
    """Format a finite double like Python's ``repr``: ``7.0``, ``0.0005``, ``5e-05``, ``1e+16``."""
    return expr(_SHORTEST_REPR_SQL.format(name))
