"""Tests for the corpus pipeline on synthetic cases, and for each query on the small-scale tables."""

import hashlib
import struct
import zlib
from base64 import b32encode

import pytest

import corpus_pipeline
from tests.llm.samples import (
    edge_case_rows,
    prose,
    table,
    token_ids,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm import queries, simhash
from tremorlake.llm.corpus import Corpus
from tremorlake.schemas import INT, LONG, TEXT, build_schema
from tremorlake.sources.scratch import materialize

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, source=TEXT, lang=TEXT, n_chars=LONG
)
FOOTER, ITEM = prose(5000, 25), prose(5001, 40)
CLEAN, MENUS = range(200), range(200, 260)
SHORT, REPETITIVE, DEPLETED, COPY, NEAR_COPY, LEAK = range(300, 306)


def write_auxiliary_tables(spark, data_dir, labels: list[tuple]) -> str:
    table(spark, labels, build_schema(doc_id=LONG, quality=INT)).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, ITEM)], build_schema(item_id=LONG, text=TEXT)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {
        seed: prose(seed, 60 + seed) + f"\n{FOOTER}" * (seed % 4 == 0) for seed in CLEAN
    }
    texts |= {seed: " | ".join(prose(seed, seed - 150).split()) for seed in MENUS}
    texts |= {
        SHORT: "Too short.",
        REPETITIVE: prose(1, 10) * 9,
        DEPLETED: f"Hello.\n{FOOTER}",
        COPY: texts[1],
    }
    texts |= {
        NEAR_COPY: texts[2].replace(" ", "  ", 3) + f"\n{FOOTER}",
        LEAK: f"{prose(LEAK)}\n{ITEM}",
    }
    edge_cases = [row for row in edge_case_rows() if row[0] in (None, 800, 801, 900)]
    data_dir = write_auxiliary_tables(
        spark, tmp_path, [(seed, int(seed in CLEAN)) for seed in (*CLEAN, *MENUS)]
    )
    docs = table(
        spark,
        [*((*row, "site", "xx", len(row[1])) for row in texts.items()), *edge_cases],
        DOCUMENTS_SCHEMA,
    )
    docs = with_conflicting_columns(docs, "score", "kept", "document")

    dropped_ids_per_stage = [
        {SHORT, REPETITIVE, DEPLETED, 800, 801},
        set(MENUS),
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_per_stage):
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        assert {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(output_df, "doc_id"))
        } == expected
        docs = output_df
    expected_docs = [
        *((seed, prose(seed, 60 + seed)) for seed in CLEAN),
        (900, prose(900)),
        (None, prose(903)),
    ]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_docs
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert rows(pieces_df, "doc_id", "length") == [
        (doc_id, len(token_ids(text, 1))) for doc_id, text in expected_docs
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(
        spark, write_auxiliary_tables(spark, tmp_path, [])
    ).isEmpty()


@pytest.fixture(scope="module")
def corpus(spark, data_root) -> Corpus:
    return Corpus(spark, str(data_root / "sf0.01"))


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(
    ("query", "column", "digest"),
    [
        (
            queries.simhash_components,
            "fingerprint",
            lambda text: f"{simhash.compute_fingerprint(text.encode()) % 2**64:016x}",
        ),
        (
            queries.token_file_round_trip,
            "ids_crc32",
            lambda text: token_ids_crc32(token_ids(text, 2)),
        ),
        (
            queries.line_frequency_rules,
            "n_words",
            lambda text: len(text.encode().split()),
        ),
        (queries.ring_shards, "text_crc32", lambda text: zlib.crc32(text.encode())),
    ],
)
def test_query_returns_full_text_digest_for_every_document(
    corpus, query, column, digest
):
    expected = [
        (doc_id, digest(text))
        for doc_id, text in rows(corpus.documents, "doc_id", "text")
    ]
    assert rows(query(corpus.spark, corpus.folder), "doc_id", column) == expected


def test_warc_query_returns_payload_digest_for_every_page(corpus):
    pages = rows(corpus.pages, "page_id", "html")
    expected = [
        (page_id, b32encode(hashlib.sha1(html.encode()).digest()).decode())
        for page_id, html in pages
    ]
    assert (
        rows(
            queries.warc_round_trip(corpus.spark, corpus.folder),
            "page_id",
            "payload_digest",
        )
        == expected
    )


def test_packing_query_reaches_sequence_count_lower_bound(corpus):
    pieces_df = queries.packed_sequences(corpus.spark, corpus.folder)
    num_tokens = sum(
        len(token_ids(text, 1)) for (text,) in rows(corpus.documents, "text")
    )
    assert rows(pieces_df.selectExpr("sum(length)", "count(DISTINCT sequence_id)")) == [
        (num_tokens, -(-num_tokens // 4096))
    ]


@pytest.mark.parametrize(("query", "label"), [(queries.quality_scores, "quality")])
def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, corpus, tmp_path, query, label
):
    labels_df = spark.read.parquet(f"{corpus.folder}/labels.parquet")
    scored = rows(query(spark, corpus.folder))
    assert [row[1] for row in scored] == [
        zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in scored
    ]
    true_labels = dict(rows(labels_df, "doc_id", label))
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    corpus.documents.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label}) AS {label}"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(query(spark, str(tmp_path))) == scored


def test_leak_and_licence_scans_match_substring_search(corpus):
    documents = rows(corpus.documents, "doc_id", "text")
    questions = [text for (text,) in rows(corpus.benchmark_items, "question")]
    expected_flags = [
        (doc_id, any(question in text for question in questions))
        for doc_id, text in documents
    ]
    assert (
        rows(
            queries.benchmark_leaks(corpus.spark, corpus.folder),
            "doc_id",
            "contaminated",
        )
        == expected_flags
    )

    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    phrases["proprietary"] = "All rights reserved"
    expected_families = [
        (doc_id, ",".join(family for family in phrases if phrases[family] in text))
        for doc_id, text in documents
    ]
    assert (
        rows(queries.licence_scan(corpus.spark, corpus.folder), "doc_id", "families")
        == expected_families
    )
