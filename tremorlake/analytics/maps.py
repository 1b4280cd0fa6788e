"""Map-ready views of the event catalog: grid aggregates, active zones and a stratified sample."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    create_map,
    explode,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tremorlake.functions.events import LIGHT, MINOR, MODERATE, STRONG
from tremorlake.functions.numbers import sum_or_zero
from tremorlake.functions.sphere import has_valid_coordinates
from tremorlake.operators.country_stats import with_magnitude_class
from tremorlake.operators.graph import connected_components
from tremorlake.sources.scratch import materialize

SAMPLE_FRACTIONS = {MINOR: 0.01, LIGHT: 0.05, MODERATE: 0.25, STRONG: 1.0}


def aggregate_grid_levels(
    events: DataFrame, cell_degrees: Sequence[float] = (8.0, 2.0, 0.5)
) -> DataFrame:
    """Aggregate event count, magnitudes and tsunami count per grid cell, for each cell size."""
    cell_size = F.col("cell_deg")
    return (
        events.where(has_valid_coordinates())
        .withColumn(
            "cell_deg", explode(lit([float(degrees) for degrees in cell_degrees]))
        )
        .groupBy(
            cell_size,
            floor(F.col("latitude") / cell_size).cast("int").alias("cell_row"),
            floor(F.col("longitude") / cell_size).cast("int").alias("cell_col"),
        )
        .agg(
            F.count("*").alias("event_count"),
            avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            sum_or_zero("tsunami").alias("tsunami_count"),
        )
    )


def find_active_zones(events: DataFrame) -> DataFrame:
    """Group adjacent one-degree cells with at least twice the mean event count into zones.

    The first aggregation bounds the data to at most one row per cell of the global grid.
    """
    row = F.col("cell_row")
    col = F.col("cell_col")
    count = F.col("event_count")

    def cell_id(row_offset: int = 0, col_offset: int = 0) -> Column:
        return (
            (row + (row_offset + 90)) * 360 + pmod(col + (col_offset + 180), lit(360))
        ).cast("long")

    cells = materialize(
        events.where(has_valid_coordinates())
        .groupBy(
            floor("latitude").cast("int").alias("cell_row"),
            (pmod(floor("longitude") + 180, lit(360)) - 180)
            .cast("int")
            .alias("cell_col"),
        )
        .agg(F.count("*").alias("event_count")),
        "cells",
    )
    active_cells = cells.where(count >= 2 * cells.agg(avg(count)).scalar()).withColumn(
        "node", cell_id()
    )
    forward_neighbors = array(
        *(cell_id(*offset) for offset in ((0, 1), (1, -1), (1, 0), (1, 1)))
    )
    edges = active_cells.select(
        F.col("node").alias("a"), explode(forward_neighbors).alias("b")
    ).join(active_cells.select(F.col("node").alias("b")), "b", "left_semi")
    zone_window = Window.partitionBy("zone_id")
    return (
        active_cells.join(connected_components(edges), "node", "left")
        .select(
            row, col, count, coalesce("component", "node").cast("int").alias("zone_id")
        )
        .withColumns(
            {
                "zone_cells": F.count("*").over(zone_window),
                "zone_events": F.sum(count).over(zone_window),
            }
        )
    )


def stratified_sample(
    events: DataFrame, fractions: Mapping[str, float] = SAMPLE_FRACTIONS, seed: int = 0
) -> DataFrame:
    """Sample a fraction of each magnitude class and weight each row by the inverse of that fraction.

    Sampling hashes the id, so reruns and new events never change whether an event is selected.
    """
    fraction = create_map(
        *(lit(item) for entry in fractions.items() for item in entry)
    )[F.col("mag_class")]
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2.0**53
    return (
        with_magnitude_class(events)
        .where(uniform_hash < fraction)
        .select(
            "id",
            "magnitude",
            "latitude",
            "longitude",
            "mag_class",
            (1 / fraction).alias("weight"),
        )
    )
