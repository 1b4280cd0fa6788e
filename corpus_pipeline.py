"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the corpus tables. Each result
is written to Parquet and read back as the next stage's ``docs``, so losing an executor recomputes at most part of
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tremorlake.llm import (
    decontamination,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
)
from tremorlake.llm.corpus import Corpus
from tremorlake.llm.encoding import get_tokenizer_path
from tremorlake.llm.queries import MIN_QUALITY, PACKING_END_ID, TOKENIZER_FILENAME
from tremorlake.sources.scratch import materialize


def _select_with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators can't overwrite the input columns."""
    return docs.select(struct("*").alias("document"), *columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are too short, repetitive or lose too much text."""
    passed_df = quality_rules.apply_rules(
        _select_with_document_struct(docs, "text", "source")
    ).where("kept")
    cleaned_doc = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return passed_df.select(cleaned_doc.alias("document")).select("document.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the remaining labelled documents and filter out low-scoring documents."""
    model = quality_classifier.fit_quality_model(
        docs, Corpus(spark, sf_dir).training_labels
    )
    scored_df = quality_classifier.score_quality(
        _select_with_document_struct(docs, "text"), model
    )
    return scored_df.where(col("score") >= MIN_QUALITY).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(docs, Corpus(spark, sf_dir).benchmark_items)
    return decontamination.drop_contaminated(docs, leaks_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a packed sequence."""
    pieces_df = packing.pack_documents(
        docs, get_tokenizer_path(TOKENIZER_FILENAME), PACKING_END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
