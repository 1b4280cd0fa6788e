"""Select and deduplicate labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from tremorlake.llm.tasks import doc_id_as_long, map_text_column
from tremorlake.llm.words import TokenizedTexts
from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.operators.keyed import first_per_key
from tremorlake.sources.scratch import materialize

MAX_TRAINING_ROWS = 40_000

_PHRASE_WORDS, _PHRASES_PER_TEXT = 4, 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest doc_id hashes.

    Rows far above the expected cutoff are filtered out first, so the data sent to a single task doesn't grow with
    the input.
    """
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def _get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    return (
        labels.select(doc_id_as_long(), col(label_column).cast("double").alias("mark"))
        .where(col("doc_id").isNotNull() & col("mark").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("mark").alias("mark"))
        .where(col("mark").isin(0, 1))
        .select("doc_id", col("mark").cast("int").alias("label"))
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return doc_id, text and label for up to ``max_rows`` documents, sampled by id hash.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. For duplicate ids, the text
    that sorts first is kept. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    sampled_labels_df = sample_by_hash(
        _get_valid_labels(labels, label_column), max_rows
    )
    texts = docs.select(doc_id_as_long(), col("text").cast("string")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return first_per_key(texts, ["doc_id"], [col("text")])


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return doc_id, text and label for all labelled documents.

    Invalid labels and null or duplicate ids are handled as in ``sample_training_data``. If the labels are small
    enough to broadcast, only the texts of duplicate ids are shuffled.
    """
    texts = docs.select(doc_id_as_long(), col("text").cast("string"))
    ids_df = texts.groupBy("doc_id").agg((count("*") > 1).alias("repeated"))
    valid_labels = measure(
        _get_valid_labels(labels, label_column).join(ids_df, "doc_id"), BROADCAST_KEYS
    )
    if not valid_labels.is_small:
        return first_per_key(texts, ["doc_id"], [col("text")]).join(
            valid_labels.rows.drop("repeated"), "doc_id"
        )
    unique_ids, duplicate_ids = (
        valid_labels.where(col("repeated") == flag).drop("repeated")
        for flag in (False, True)
    )
    labelled_df = unique_ids.join_to(texts, ["doc_id"])
    if duplicate_ids.is_empty:
        return labelled_df
    return labelled_df.union(
        first_per_key(
            duplicate_ids.join_to(texts, ["doc_id"]), ["doc_id"], [col("text")]
        )
    )


def drop_near_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label from the output of ``get_labelled_texts``.

    Duplicates aren't independent samples: every rare word in a heavily duplicated text would appear to predict its
    label. Each text is represented by a bottom-k MinHash sketch of its shingles, and is kept if it has the smallest
    id for most of those hashes. Texts with no words are treated as duplicates of each other.

    The result is suitable for repeated reads. It is materialized if there are too many ids to broadcast.
    """
    shingle_hashes = map_text_column(
        labelled_df.sparkSession, _min_phrase_hashes, "array<long>"
    )
    doc_struct = struct("doc_id", size("phrases").alias("phrases"))
    canonical_ids_df = (
        labelled_df.select("doc_id", "label", shingle_hashes.alias("phrases"))
        .select("label", doc_struct.alias("holder"), explode("phrases").alias("phrase"))
        .groupBy("label", "phrase")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
        .where(2 * col("count") > col("holder.phrases"))
        .select("holder.doc_id")
    )
    canonical_ids = measure(canonical_ids_df, BROADCAST_KEYS)
    if canonical_ids.is_small:
        return canonical_ids.join_to(labelled_df, ["doc_id"], "left_semi")
    return materialize(
        labelled_df.join(canonical_ids.rows, "doc_id", "left_semi"), "originals"
    )


def _min_phrase_hashes(texts: Sequence[bytes]) -> pa.Array:
    """Return each text's lowest shingle hashes, with one shingle ending at each word, or [0] if it has no words."""
    tokens = TokenizedTexts.alphanumeric(texts)
    token_hashes = np.fromiter(
        (xxhash.xxh64_intdigest(word.encode()) for word in tokens.folded), np.uint64
    )[tokens.codes]
    positions = np.arange(len(token_hashes)) - tokens.offsets[tokens.text_of]
    shingle_hashes = np.zeros(len(token_hashes), np.uint64)
    for lag in range(_PHRASE_WORDS):
        shingle_hashes = (
            shingle_hashes + np.roll(token_hashes, lag) * (positions >= lag)
        ) * _HASH_MULTIPLIER
    sorted_hashes = (
        np.unique(shingle_hashes[start:stop].view(np.int64))
        for start, stop in pairwise(tokens.offsets.tolist())
    )
    return pa.array(
        [hashes[:_PHRASES_PER_TEXT].tolist() or [0] for hashes in sorted_hashes],
        pa.list_(pa.int64()),
    )
