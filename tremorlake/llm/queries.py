"""Queries that run each operator on a directory of Parquet tables with production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Output files are written to the application's
scratch directory.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from tremorlake.llm import (
    decontamination,
    licences,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_files,
    warc,
)
from tremorlake.llm.corpus import Corpus
from tremorlake.llm.encoding import get_tokenizer_path
from tremorlake.llm.labelled import is_held_out
from tremorlake.llm.tasks import utf8_bytes
from tremorlake.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
TOKEN_FILE_END_ID, PACKING_END_ID = 2, 1
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
NUM_SHARDS = 8


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(Corpus(spark, data_dir).documents)
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and summarize the records read back."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        warc.build_page_chunks(Corpus(spark, data_dir).pages, datetime.now(UTC)),
        output_dir,
        in_order=True,
    )
    records = warc.summarize_records(
        warc.read_archives(warc.list_written_archives(spark, output_dir))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and summarize the documents read back."""
    docs = Corpus(spark, data_dir).documents
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER_FILENAME), TOKEN_FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = quality_classifier.fit_quality_model(
        corpus.documents, corpus.training_labels
    )
    return _select_predictions(
        quality_classifier.score_quality(corpus.documents, model), MIN_QUALITY
    )


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate removal counts and whether it is kept."""
    results = quality_rules.apply_rules(
        Corpus(spark, data_dir).documents.select("doc_id", "text", "source")
    )
    checksum = crc32(utf8_bytes("clean_text")).alias("clean_text_crc32")
    return results.select("doc_id", *quality_rules.VERDICT_COLUMNS, checksum).drop(
        "clean_text"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so no assignment is guaranteed after adding a shard and ``grown_shard`` is null.
    """
    # Compute these before assigning shards so that Spark can prune the text column from the shuffle.
    summary_columns = sharding.document_size().alias("size"), crc32(utf8_bytes()).alias(
        "text_crc32"
    )
    assigned = sharding.assign_shards(
        Corpus(spark, data_dir).documents.select("doc_id", "text", *summary_columns),
        NUM_SHARDS,
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document piece."""
    pieces = packing.pack_documents(
        Corpus(spark, data_dir).documents,
        get_tokenizer_path(TOKENIZER_FILENAME),
        PACKING_END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, confirmed families and counts of template-confirmed and unconfirmed notices."""
    docs = Corpus(spark, data_dir).documents
    return licences.scan_licences(docs, licences.fit_licence_model(docs)).selectExpr(
        "doc_id",
        "licence",
        "array_max(filter(notices, notice -> notice.confirmed).probability) AS probability",
        "array_join(families, ',') AS families",
        "size(filter(notices, notice -> notice.confirmed)) AS n_confirmed",
        "size(filter(notices, notice -> NOT notice.confirmed)) AS n_unconfirmed",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the most complete leak with its position in the text."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    flagged = decontamination.mark_contaminated(
        docs, decontamination.find_leaks(docs, corpus.benchmark_items)
    )
    return flagged.select("doc_id", "contaminated", "n_leaks", "fullest_leak.*")
