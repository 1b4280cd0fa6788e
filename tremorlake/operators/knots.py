"""Dense cells: spatiotemporal cells small enough that any two events in the same cell are within linking range."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, floor

from tremorlake.functions.sphere import AXES, chord_length
from tremorlake.functions.times import time_bucket

# Kept low because one linked pair is enough to connect two cells, and bounding boxes find it faster than a join.
DENSE_CELL_THRESHOLD = 128


def dense_cell_key(km: float, window_micros: int) -> Column:
    """Return the cell key of an event with coordinates, for links spanning up to ``km`` and ``window_micros``."""
    cell_size = chord_length(km) / math.sqrt(3) * 0.999
    return concat_ws(
        " ",
        time_bucket("time", window_micros),
        *(floor(col(axis) / cell_size) for axis in AXES),
    )


def compute_dense_cell_bounds(
    events: DataFrame, cell_col: str, *aggregations: Column
) -> DataFrame:
    """Compute each cell's bounding box (min_ and max_ of x, y, z and time) and its centre's latitude and longitude."""
    bounds = (
        expr(f"{func}({name}) AS {func}_{name}")
        for name in (*AXES, "time")
        for func in ("min", "max")
    )
    x, y, z = (f"(min_{axis} + max_{axis})" for axis in AXES)
    centre = (
        f"degrees(atan2({z}, hypot({x}, {y}))) AS latitude",
        f"degrees(atan2({y}, {x})) AS longitude",
    )
    return events.groupBy(cell_col).agg(*bounds, *aggregations).selectExpr("*", *centre)
