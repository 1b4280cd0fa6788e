"""Assign documents to size-balanced shards with consistent hashing, so few move when a shard is added."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tremorlake.llm.hash_ring import POSITION_BITS, BoundedLoadHashRing
from tremorlake.llm.tasks import doc_id_as_long, iter_equal_runs, utf8_bytes
from tremorlake.operators.joins import BROADCAST_KEYS
from tremorlake.sources.scratch import materialize

VIRTUAL_NODES = 512
TOLERANCE = 0.001


def document_size() -> Column:
    """Return a document's size in a shard: the UTF-8 length of its text plus one separator byte."""
    return length(utf8_bytes()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    virtual_nodes: int = VIRTUAL_NODES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index within the shard), replacing any existing such columns.

    Each text is hashed to one of the ring's 65,536 positions. A position's documents go to the first shard
    clockwise that stays within ``1 + tolerance`` times the mean size, so identical texts share a shard. They are
    split across shards only if no shard has room for all of them and their total size exceeds that of the largest
    document. No shard exceeds the bound by more than the largest document.

    Sizes are aggregated per position in Spark, and only the totals are collected. Skewed positions are salted into
    parts for aggregation and slot numbering, so a heavily duplicated text does not end up in a single task. There
    are at most 65,536 + 4 * shards / tolerance parts.

    Null text is treated as empty. Null ids and duplicate rows get their own slots, but rows with the same id and
    text are indistinguishable and stay in one shard. An empty corpus returns no rows.
    """
    if shards < 1 or virtual_nodes < 1 or tolerance <= 0:
        raise ValueError("shards, virtual_nodes and tolerance must be positive")
    if 4 * shards / tolerance > BROADCAST_KEYS:
        raise ValueError(
            f"{shards} shards need a tolerance of at least {4 * shards / BROADCAST_KEYS}"
        )
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        doc_id_as_long(),
        document_size().alias("size"),
        xxhash64(utf8_bytes()).alias("text_key"),
    )
    rows = rows.withColumn(
        "position", shiftrightunsigned("text_key", 64 - POSITION_BITS)
    )
    doc_sizes = materialize(rows.select("position", "doc_id", "size"), "ring-census")

    def collect_size_stats(df: DataFrame, *keys: str) -> pa.Table:
        stats = df.groupBy(*keys).agg(
            *map(expr, ("sum(size) bytes", "count(*) rows", "max(size) largest"))
        )
        return stats.toArrow().sort_by([(key, "ascending") for key in keys])

    skewed_positions = spark.createDataFrame(
        _split_heavy_positions(
            collect_size_stats(doc_sizes, "position"), tolerance / shards
        )
    )

    def add_salt(df: DataFrame) -> DataFrame:
        salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
        return df.join(broadcast(skewed_positions), "position", "left").withColumn(
            "part", salt
        )

    assignments = _assign_parts_to_shards(
        collect_size_stats(add_salt(doc_sizes), "position", "part"),
        shards,
        virtual_nodes,
        tolerance,
    )
    part_row_number = row_number().over(
        Window.partitionBy("position", "part").orderBy("text_key", "doc_id")
    )
    return (
        add_salt(rows)
        .join(broadcast(spark.createDataFrame(assignments)), ["position", "part"])
        .select(
            "row.*", "shard", (col("first_slot") + part_row_number - 1).alias("slot")
        )
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _split_heavy_positions(positions: pa.Table, slack_fraction: float) -> pa.Table:
    """Compute the part count for each skewed position, targeting half a shard's slack per part in bytes and rows."""
    sizes = positions["bytes"].to_numpy()
    row_counts = positions["rows"].to_numpy()
    load_fractions = np.maximum(
        sizes / max(sizes.sum(), 1), row_counts / max(row_counts.sum(), 1)
    )
    num_parts = np.ceil(2 * load_fractions / slack_fraction).astype(np.int64)
    is_skewed = (num_parts > 1) & (row_counts > 1)
    return pa.table(
        {
            "position": positions["position"].to_numpy()[is_skewed],
            "parts": num_parts[is_skewed],
        }
    )


def _assign_parts_to_shards(
    parts: pa.Table, num_shards: int, virtual_nodes: int, tolerance: float
) -> pa.Table:
    """Return each part's shard and first slot.

    Positions larger than a shard's slack are placed first, because smaller ones always fit somewhere.
    """
    positions, sizes, row_counts = (
        parts[name].to_numpy() for name in ("position", "bytes", "rows")
    )
    mean_shard_size = sizes.sum() / num_shards
    max_doc_size = parts["largest"].to_numpy().max(initial=0)
    ring = BoundedLoadHashRing(
        num_shards, virtual_nodes, (1 + tolerance) * mean_shard_size
    )
    prefix_sums = [0, *np.cumsum(sizes).tolist()]
    groups = [
        (start, stop, prefix_sums[stop] - prefix_sums[start])
        for start, stop in iter_equal_runs(positions)
    ]
    shard_ids = np.zeros(len(parts), np.int32)
    for start, stop, group_size in sorted(
        groups, key=lambda group: -(group[2] // (tolerance * mean_shard_size))
    ):
        if group_size <= max_doc_size or ring.has_room(group_size):
            shard_ids[start:stop] = ring.place(positions[start], group_size)
        else:
            shard_ids[start:stop] = [
                ring.place(positions[start], size)
                for size in sizes[start:stop].tolist()
            ]

    order = np.argsort(shard_ids, kind="stable")
    first_slots = np.zeros(len(parts), np.int64)
    for start, stop in iter_equal_runs(shard_ids[order]):
        part_indices = order[start:stop]
        first_slots[part_indices] = (
            np.cumsum(row_counts[part_indices]) - row_counts[part_indices]
        )
    return pa.table(
        {
            "position": positions,
            "part": parts["part"],
            "shard": shard_ids,
            "first_slot": first_slots,
        }
    )
