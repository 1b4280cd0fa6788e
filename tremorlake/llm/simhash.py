"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys to find similar fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tremorlake.llm.golay import MAX_DISTANCE
from tremorlake.llm.hamming_links import BLOCK_SIZE, find_spanning_edges
from tremorlake.llm.tasks import doc_id_as_long, map_text_column, row_key
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import salted_join
from tremorlake.sources.scratch import materialize

SHINGLE_WORDS = 4
_SEED = 42
# Limit the shingles per batch so the 16-bit counters cannot overflow.
_MAX_VOTES_PER_BATCH = 2**16 - 1


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates. ASCII
    letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's doc_id, row_key and fingerprint."""

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = map_text_column(docs.sparkSession, fingerprint_batch, "long").alias(
        "fingerprint"
    )
    return materialize(
        docs.select(doc_id_as_long(), row_key(), fingerprints), "fingerprints"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component. Fingerprints must be distinct."""
    fingerprints = materialize(fingerprints, "distinct-fingerprints")
    groups = connected_components(
        find_spanning_edges(fingerprints, max_distance, block_size)
    ).toDF("fingerprint", "group")
    return fingerprints.join(groups, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives.
    They are deduplicated before any join. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate input rows are preserved. Rows with a null id are clustered but never supply the component id, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    rows = _compute_fingerprints(docs, shingle_words)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = materialize(group_fingerprints(distinct, max_distance), "groups")
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_join(grouped, component_ids, ["group"], "inner").select(
        "fingerprint", "component_id"
    )
    return salted_join(
        rows.select("doc_id", "fingerprint"), component_lookup, ["fingerprint"], "inner"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Null ids sort last and a hash of the text breaks ties. Among rows with the same id and text, an arbitrary one
    is kept.
    """
    rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct = (
        _compute_fingerprints(docs, shingle_words)
        .groupBy("fingerprint")
        .agg(F.min(rank).alias("rank"))
    )
    representatives = (
        group_fingerprints(distinct, max_distance)
        .groupBy("group")
        .agg(F.min("rank").alias("rank"))
    )
    keys = representatives.select(
        coalesce("rank.doc_id", lit(0)).alias("id_key"), "rank.row_key"
    )
    rows = docs.select(
        struct("*").alias("row"),
        coalesce(doc_id_as_long(), lit(0)).alias("id_key"),
        row_key(),
    )
    return (
        rows.dropDuplicates(keys.columns)
        .join(keys, keys.columns, "left_semi")
        .select("row.*")
    )
