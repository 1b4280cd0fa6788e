"""Helpers for avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression so that later filters on its column are not pushed down.

    Spark pushes filters below a projection, which evaluates the expression twice, but it cannot push
    them below a generator.
    """
    return explode(array(value))
