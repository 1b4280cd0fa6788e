"""Benchmark decontamination: find documents containing benchmark items so test data stays out of the training set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tremorlake.llm.leak_search import ItemIndex, Leak, MatchConfig, SegmentedItems
from tremorlake.llm.tasks import (
    Batches,
    doc_id_as_long,
    map_batches,
    map_text_column,
    row_key,
    utf8_bytes,
)
from tremorlake.llm.wand import CollectionStats
from tremorlake.llm.words import count_distinct_pairs
from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.sources.scratch import materialize

MAX_INDEX_BYTES = 16 * 2**20

_LEAKS_SCHEMA = """array<struct<
    item_id: long, leaked: string, score: double, question_overlap: double, answer_overlap: double,
    start: long, end: long
>>"""
_POSTINGS_SCHEMA = "part long, term string, frequency long, opens_segment boolean"
_ROW_KEY_COLUMNS = ["doc_id", "row_key"]
_ITEM_COLUMNS = ["item_id", "question", "answer"]


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, a ``row_key`` of ID and text, and the ``Leak`` fields.

    ``items_df`` has item_id, question and answer; see ``SegmentedItems`` for null answers and ``MatchConfig`` for the
    matching rules. Matching ignores case, punctuation and whitespace. Every passage of every document is used as a
    query, and the corpus is not shuffled. A benchmark with more than ``index_bytes`` of text is indexed in partitions
    of about that size, each broadcast for one pass over the corpus. Term weights are computed over the whole
    benchmark, so partitioning does not affect the results.

    Null or empty texts and items with too few words never match. Duplicate items are counted once, while duplicate
    documents are each reported. Null IDs are passed through, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def search(index: ItemIndex) -> DataFrame:
        broadcast_index = spark.sparkContext.broadcast(index)
        leaks_col = map_text_column(
            spark,
            lambda texts: pa.array(broadcast_index.value.find(texts), arrow_type),
            _LEAKS_SCHEMA,
        )
        leaks_df = docs_df.select(
            doc_id_as_long(), row_key(), leaks_col.alias("leaks")
        ).select(*_ROW_KEY_COLUMNS, inline("leaks"))
        try:
            return materialize(leaks_df, "leaks")
        finally:
            broadcast_index.destroy()

    return reduce(
        DataFrame.union, map(search, _build_indexes(items_df, config, index_bytes))
    )


def mark_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_leaks`` and ``fullest_leak`` (the highest-overlap leak), replacing existing columns."""
    rank_key = struct(
        col("question_overlap") + col("answer_overlap"), "score", "item_id", "start"
    )
    summary_df = (
        leaks_df.distinct()
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            count("*").alias("n_leaks"),
            max_by(struct(*Leak._fields), rank_key).alias("fullest_leak"),
        )
    )
    joined_df = measure(summary_df).join_to(
        _with_row_keys(docs_df.drop("contaminated", "n_leaks", "fullest_leak")),
        _ROW_KEY_COLUMNS,
        "left",
    )
    leak_count = coalesce("n_leaks", lit(0))
    return joined_df.select(
        "row.*",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_leaks"),
        "fullest_leak",
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop rows with leaks, keeping all columns. A clean row is kept even if it shares its ID with a contaminated one."""
    contaminated_keys = measure(
        leaks_df.select(*_ROW_KEY_COLUMNS).distinct(), BROADCAST_KEYS
    )
    return contaminated_keys.join_to(
        _with_row_keys(docs_df), _ROW_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _with_row_keys(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(struct("*").alias("row"), doc_id_as_long(), row_key())


def _build_indexes(
    items_df: DataFrame, config: MatchConfig, index_bytes: int
) -> Iterator[ItemIndex]:
    items_df = items_df.select(
        col("item_id").cast("long"), utf8_bytes("question"), utf8_bytes("answer")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(length("question") + length("answer") + lit(8).cast("long"))
    ).first()[0]
    num_partitions = max(math.ceil((total_bytes or 0) / index_bytes), 1)
    items_df = items_df.withColumn(
        "part", pmod(xxhash64(*_ITEM_COLUMNS), lit(num_partitions))
    )
    term_stats = (
        _PartitionedTermStats(items_df, config.segment_words)
        if num_partitions > 1
        else None
    )
    for partition_id in range(num_partitions):
        partition_items = (
            items_df.where(col("part") == partition_id)
            .toArrow()
            .sort_by([(name, "ascending") for name in _ITEM_COLUMNS])
        )
        segmented = _segment_items(partition_items, config.segment_words)
        yield ItemIndex(
            partition_items["item_id"].to_pylist(),
            segmented,
            config,
            term_stats and term_stats.seen_from(partition_id, segmented),
        )


def _segment_items(
    items: pa.Table | pa.RecordBatch, segment_words: int
) -> SegmentedItems:
    return SegmentedItems(
        items["question"].to_pylist(), items["answer"].to_pylist(), segment_words
    )


def _postings(segment_words: int, batches: Batches) -> Batches:
    for batch in batches:
        items = _segment_items(batch, segment_words)
        segments, terms, frequencies = count_distinct_pairs(items.segments, items.terms)
        columns = {
            "part": batch["part"].take(items.item_of_segment[segments]),
            "term": items.spelled_terms().take(terms),
            "frequency": frequencies,
            "opens_segment": np.diff(segments, prepend=-1) > 0,
        }
        yield pa.record_batch(columns)


class _PartitionedTermStats:
    """BM25 statistics for a partitioned benchmark, aggregated in Spark and collected one partition at a time."""

    def __init__(self, items_df: DataFrame, segment_words: int):
        postings_df = materialize(
            map_batches(items_df, partial(_postings, segment_words), _POSTINGS_SCHEMA),
            "postings",
        )
        self._totals = postings_df.agg(
            count_if("opens_segment"), zeroifnull(F.sum("frequency"))
        ).first()
        doc_freqs_df = postings_df.groupBy("term").count()
        self._holders = materialize(
            postings_df.select("part", "term").distinct().join(doc_freqs_df, "term"),
            "term-holders",
        )

    def seen_from(self, partition_id: int, items: SegmentedItems) -> CollectionStats:
        doc_freqs = (
            self._holders.where(col("part") == partition_id)
            .select("term", "count")
            .toArrow()
        )
        term_indices = pc.index_in(
            items.spelled_terms(), doc_freqs["term"].combine_chunks()
        )
        return CollectionStats(
            *self._totals, doc_freqs["count"].take(term_indices).to_numpy()
        )
