"""Graph algorithms for linked events: connected components and root finding on chains of any length."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tremorlake.operators import edge_labels
from tremorlake.operators.joins import BROADCAST_KEYS, measure, salted_join
from tremorlake.sources.scratch import materialize, materialize_with_count

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(edge_labels)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map edges (a, b) to (node, component), labelling each linked node with the minimum node in its component.

    Each task contracts its partition to one node per local component. Local components that share a node are
    linked, and the much smaller graph is solved recursively. Edges are range-partitioned by node, so
    time-prefixed IDs keep most links within a partition, while a high-degree node is spread over several.
    """
    edges, count = materialize_with_count(
        edges.select("a", "b").where(col("a") != col("b")), "edges"
    )
    num_partitions = max(math.ceil(count / edges_per_task), 1)
    # Partition each edge by a pseudo-random endpoint so that chains contract even with worst-case node ordering.
    endpoint = when(
        xxhash64("a", lit(count)) > xxhash64("b", lit(count)), col("a")
    ).otherwise(col("b"))
    partitioned = edges.repartitionByRange(num_partitions, endpoint, "a", "b")
    label_schema = edges.toDF("node", "component").schema
    local_labels = materialize(
        partitioned.mapInArrow(edge_labels.label_partition, label_schema), "pieces"
    )
    if num_partitions == 1:
        return local_labels
    local_labels = local_labels.withColumn(
        "lowest", F.min("component").over(Window.partitionBy("node"))
    )
    contracted_edges = local_labels.select(
        col("lowest").alias("a"), col("component").alias("b")
    )
    merged = connected_components(contracted_edges.distinct(), edges_per_task).toDF(
        "lowest", "merged"
    )
    labelled = salted_join(
        local_labels.select("node", "lowest").distinct(), merged, ["lowest"], "left"
    )
    return materialize(
        labelled.select("node", coalesce("merged", "lowest").alias("component")),
        "components",
    )


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce edges (a, b) without a shuffle, preserving connectivity. Use when edges far outnumber nodes."""
    return edges.mapInArrow(
        partial(edge_labels.thin_partition, EDGES_PER_TASK), edges.schema
    )


def summarize_components(
    events: DataFrame, edges: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return each event's id with ``aggregations`` computed over the events in its connected component.

    ``edges`` reference the ``node`` column of ``events``. Events already known to be linked can share a node.
    """
    joined = measure(connected_components(edges), BROADCAST_KEYS).join_to(
        events, ["node"], "left"
    )
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "node")).drop("node"),
        "labelled",
    )
    summaries = labelled.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return salted_join(labelled, summaries, ["component"], "inner").select(
        "id", *aggregations
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` and depth (``steps``). Every node must have a row; roots have a null ``parent``.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, so the
    iteration count is logarithmic in the longest chain. Nodes that have reached their root are not updated again.
    """
    resolved = forest.where("parent IS NULL").selectExpr(
        "*", "node AS root", "0 AS steps", "true AS done"
    )
    pending = forest.where("parent IS NOT NULL").selectExpr(
        "*", "parent AS root", "1 AS steps", "false AS done"
    )
    while not pending.isEmpty():
        ancestors = resolved.union(pending).selectExpr(
            "node AS root", "struct(root, steps, done) AS next"
        )
        updated = salted_join(pending, ancestors, ["root"], "inner")
        updated = materialize(
            updated.selectExpr(
                *forest.columns, "next.root", "steps + next.steps AS steps", "next.done"
            )
        )
        resolved = resolved.union(updated.where("done"))
        pending = updated.where("NOT done")
    return resolved.drop("done")
