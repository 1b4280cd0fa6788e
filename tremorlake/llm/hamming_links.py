"""Link near-duplicate fingerprints by self-joining on LSH keys and verifying the Hamming distance."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tremorlake.llm import golay
from tremorlake.llm.tasks import Batches, map_batches
from tremorlake.operators.edge_labels import label_partition
from tremorlake.operators.joins import BROADCAST_KEYS, measure

BLOCK_SIZE = 16_384

# Expected number of sampled rows per block when estimating bucket sizes.
_SAMPLES_PER_BLOCK = 256
# Buckets up to this size are compared together in a vectorised pass. Larger ones each get a graph traversal.
_SMALL_BUCKET_SIZE = 64


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (a, b) that span the connected components of distinct fingerprints within ``max_distance``.

    The self-join on LSH keys scans sorted buckets and emits a spanning forest of the verified pairs, so a cluster
    of near-duplicates produces a few edges per fingerprint rather than all pairs. To handle skew, a bucket larger
    than ``block_size`` is split into blocks, and each pair of blocks gets its own bucket. Bucket sizes are
    estimated from a sample, which affects only the partitioning, never which pairs are compared.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {golay.MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    sample_fraction = min(_SAMPLES_PER_BLOCK / block_size, 1.0)
    sampled_buckets = _assign_lsh_buckets(
        fingerprints.sample(sample_fraction, seed=0)
    ).groupBy("bucket")
    block_counts_df = sampled_buckets.agg(
        ceil(count("*") / (sample_fraction * block_size)).alias("blocks")
    )
    skewed_buckets = measure(block_counts_df.where(col("blocks") > 1), BROADCAST_KEYS)

    bucketed_df = _assign_lsh_buckets(fingerprints)
    if not skewed_buckets.is_empty:
        block_id = pmod(xxhash64("fingerprint"), col("blocks"))
        salted_key = xxhash64(
            "bucket", least(block_id, "other"), greatest(block_id, "other")
        )
        bucketed_df = (
            skewed_buckets.join_to(bucketed_df, ["bucket"], "left")
            .withColumn("other", explode_outer(sequence(lit(0), col("blocks") - 1)))
            .select(
                when(col("blocks").isNull(), col("bucket"))
                .otherwise(salted_key)
                .alias("bucket"),
                "fingerprint",
            )
        )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_df, partial(_link_buckets, max_distance), "a long, b long"
    ).distinct()


def _assign_lsh_buckets(fingerprints: DataFrame) -> DataFrame:
    def explode_lsh_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(golay.compute_lsh_keys(batch["fingerprint"].to_numpy())),
                ["bucket", "fingerprint"],
            )

    return map_batches(fingerprints, explode_lsh_keys, "bucket long, fingerprint long")


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch rows sorted by bucket so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield batch[:last_bucket_start]
        carryover = [batch[last_bucket_start:]]
    yield from carryover


def _link_buckets(max_distance: int, batches: Batches) -> Batches:
    for batch in _rebatch_by_bucket(batches):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        _, starts, sizes = np.unique(
            batch["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        is_large = sizes > _SMALL_BUCKET_SIZE
        pairs = _find_close_pairs(
            fingerprints,
            np.repeat(np.where(is_large, 0, starts + sizes), sizes),
            max_distance,
        )
        for start, size in zip(starts[is_large], sizes[is_large]):
            pairs += _build_spanning_forest(
                fingerprints[start : start + size], max_distance
            )
        if pairs:
            edges = pa.record_batch(
                [np.concatenate(endpoints).view(np.int64) for endpoints in zip(*pairs)],
                ["a", "b"],
            )
            yield from (
                forest.rename_columns(["a", "b"]) for forest in label_partition([edges])
            )


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, ...]]:
    """Return pairs within ``max_distance`` by comparing each fingerprint with the later ones in its bucket."""
    pairs = []
    left = right = np.arange(len(fingerprints))
    while (in_bucket := right + 1 < bucket_ends[left]).any():
        left = left[in_bucket]
        right = right[in_bucket] + 1
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        if is_close.any():
            pairs.append((fingerprints[left[is_close]], fingerprints[right[is_close]]))
    return pairs


def _build_spanning_forest(
    unvisited: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, ...]]:
    """Build a spanning forest of one bucket. Visited nodes are skipped, so dense clusters finish quickly."""
    pairs, frontier = [], []
    while len(unvisited):
        if frontier:
            node = frontier.pop()
        else:
            node, unvisited = unvisited[0], unvisited[1:]
        is_close = np.bitwise_count(unvisited ^ node) <= max_distance
        if is_close.any():
            neighbours = unvisited[is_close]
            unvisited = unvisited[~is_close]
            pairs.append((np.full_like(neighbours, node), neighbours))
            frontier.extend(neighbours)
    return pairs
