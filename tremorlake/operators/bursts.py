"""Sessionize events into bursts: runs of events in one grid cell with no gap longer than ``pause``.

Bursts are mergeable aggregates, so new events update a cell's stored bursts without rereading earlier events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, floor, lit

from tremorlake.functions.times import epoch_micros, time_bucket
from tremorlake.schemas import DOUBLE, INT, LONG, TIME, build_schema

CELL_KEYS = ("cell_row", "cell_col")
BURSTS_SCHEMA = build_schema(
    cell_row=INT,
    cell_col=INT,
    first_time=TIME,
    last_time=TIME,
    event_count=LONG,
    max_magnitude=DOUBLE,
)


def build_partial_bursts(events: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate events into one burst per one-degree cell and time bucket of length ``pause``.

    The number of rows per cell is bounded by the time range, regardless of the event count.
    """
    cell_cols = {
        "cell_row": floor("latitude").cast("int"),
        "cell_col": floor("longitude").cast("int"),
    }
    return (
        events.withColumns(cell_cols | {"time": epoch_micros()})
        .groupBy(*CELL_KEYS, time_bucket("time", pause).alias("slot"))
        .agg(
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            count("*").alias("event_count"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .drop("slot")
    )


def merge_bursts(stored: DataFrame, new: DataFrame, pause: int) -> DataFrame:
    """Merge new bursts into the stored ones and return only those that were created or changed.

    ``absorbed`` lists the first_time of each stored burst merged in, excluding the result's own first_time.
    """
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("first_time", "is_new")
    max_prev_end = F.max(epoch_micros("last_time")).over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .withColumn("opens", epoch_micros("first_time") - max_prev_end > pause)
        .withColumn("burst", count_if("opens").over(cell_window))
        .groupBy(*CELL_KEYS, "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
            F.max("max_magnitude").alias("max_magnitude"),
            expr(
                "array_remove(collect_list(if(is_new, NULL, first_time)), min(first_time)) AS absorbed"
            ),
            bool_or("is_new").alias("changed"),
        )
        .where("changed")
        .drop("burst", "changed")
    )
