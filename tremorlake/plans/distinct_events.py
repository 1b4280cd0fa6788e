"""Approximate distinct event counts across deliveries, using one stored HyperLogLog sketch per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tremorlake.operators.cleaning import has_key
from tremorlake.operators.joins import measure
from tremorlake.schemas import LONG, NATURAL_KEY, TIME, build_schema
from tremorlake.sources.tables import KeyedTable

SKETCHES_SCHEMA = build_schema(
    ingest_timestamp=TIME, report_count=LONG, sketch=BinaryType()
)

# A HyperLogLog sketch with 2**14 registers takes 16 kB and has a standard error of 0.8%.
_REGISTER_BITS = 14


def store_sketches(reports: DataFrame, table_name: str) -> DataFrame:
    """Store a sketch of the natural keys for each delivery not yet in the table, and return the full table.

    ``reports`` only needs to contain the new deliveries.
    """
    table = KeyedTable(
        reports.sparkSession, table_name, SKETCHES_SCHEMA, ("ingest_timestamp",)
    ).create()
    existing_deliveries = measure(table.read().select("ingest_timestamp"))
    key_hash = when(has_key(), xxhash64(*NATURAL_KEY))
    table.upsert(
        existing_deliveries.join_to(reports, ["ingest_timestamp"], "left_anti")
        .groupBy("ingest_timestamp")
        .agg(
            count(key_hash).alias("report_count"),
            hll_sketch_agg(key_hash, _REGISTER_BITS).alias("sketch"),
        )
    )
    return table.read()


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate the per-delivery and cumulative distinct key counts, with one row per delivery."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("ingest_timestamp"))
    return sketches.select(
        "ingest_timestamp",
        "report_count",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )
