"""Tests for block-max WAND against brute-force scoring, and for detection of injected leaks. Items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    sort_records,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm.decontamination import (
    MAX_INDEX_BYTES,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tremorlake.llm.leak_search import (
    ANSWER,
    BOTH,
    QUESTION,
    ItemIndex,
    MatchConfig,
    SegmentedItems,
)
from tremorlake.llm.wand import Bm25Index
from tremorlake.schemas import LONG, TEXT, build_schema

ITEMS_SCHEMA = build_schema(item_id=LONG, question=TEXT, answer=TEXT)


def flatten_term_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), list(map(len, lists))), np.array(
        [term for terms in lists for term in terms]
    )


def reference_bm25_scores(
    entries: list[list[int]], queries: list[list[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    scores = {}
    for entry_idx, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_idx, terms in enumerate(queries):
            scores[query_idx, entry_idx] = sum(
                weights[term] for term in weights.keys() & terms
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("block_postings", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.9])
def test_wand_matches_brute_force_scoring(block_postings, threshold):
    rng = np.random.default_rng(5)
    entries = [
        list(range(120)),
        *((rng.zipf(1.3, rng.integers(1, 25)) % 120).tolist() for _ in range(250)),
    ]
    queries = [
        *((rng.zipf(1.3, rng.integers(0, 60)) % 120).tolist() for _ in range(120)),
        *entries[:20],
    ]
    hits = Bm25Index(*flatten_term_lists(entries), block_postings).search(
        *flatten_term_lists(queries), threshold
    )
    expected = {
        pair: score
        for pair, score in reference_bm25_scores(entries, queries).items()
        if score >= threshold
    }
    assert len(hits.scores) == len(expected) > 20
    assert {
        (query, entry): score for query, entry, score in zip(*hits)
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("item_words", [2, 15, 65, 66, 400])
def test_finds_exact_copy_at_any_passage_offset(item_words):
    item = prose(1000, item_words)
    config = MatchConfig(min_words=2)
    items = SegmentedItems(
        [item.encode(), prose(1001).encode()], [b"", b""], config.segment_words
    )
    index = ItemIndex([1, 2], items, config)
    texts = [
        f"{'filler ' * offset}{item} {'filler ' * (offset % 3)}".encode()
        for offset in range(140)
    ]
    for text, [leak] in zip(texts, index.find(texts)):
        assert leak[:5] == (1, BOTH, 1.0, 1.0, 1.0)
        assert text[leak.start : leak.end].decode() == item.rstrip(".")


def build_item_index(question: list[str], answer: list[str]) -> ItemIndex:
    items = SegmentedItems(
        [" ".join(question).encode()],
        [" ".join(answer).encode()],
        MatchConfig().segment_words,
    )
    return ItemIndex([1], items, MatchConfig())


@pytest.mark.parametrize("leaked", [QUESTION, ANSWER])
def test_finds_short_question_or_answer_of_long_item(leaked):
    long_words = [f"long{i}" for i in range(50)]
    short_words = [f"short{i}" for i in range(14)]
    index = (
        build_item_index(long_words, short_words)
        if leaked == ANSWER
        else build_item_index(short_words, long_words)
    )
    copies = [short_words, [*short_words[:7], "changed", *short_words[8:]]]
    leaks_per_text = index.find(
        [" ".join([prose(1), *copy, prose(2)]).encode() for copy in copies]
    )
    assert [[leak.leaked for leak in leaks] for leaks in leaks_per_text] == [
        [leaked]
    ] * 2


@pytest.mark.parametrize(
    ("item_words", "copied"), [(59, 40), (59, 13), (400, 13), (59, 12)]
)
def test_long_copied_span_is_a_leak_at_any_item_offset(item_words, copied):
    item = [f"word{i}" for i in range(item_words)]
    spans = [
        " ".join(item[i : i + copied]).encode() for i in range(item_words - copied + 1)
    ]
    texts = [b"filler " * 3 * i + span + b" filler" for i, span in enumerate(spans)]
    for text, span, leaks in zip(texts, spans, build_item_index(item, []).find(texts)):
        assert len(leaks) == (copied >= 13)
        assert all(
            leak.score > 0 and text[leak.start : leak.end] in span for leak in leaks
        )


@pytest.mark.parametrize(
    "index_bytes", [MAX_INDEX_BYTES, 5000], ids=["one index", "in parts"]
)
def test_detects_injected_leaks_and_keeps_clean_documents(spark, index_bytes):
    items = [
        (seed, prose(seed, 30), prose(-seed - 5000, 20)) for seed in range(2000, 2030)
    ]
    (_, question, answer), item_text = items[0], " ".join(items[0][1:])
    edited_words = item_text.split()
    edited_words[10] = edited_words[40] = "changed"
    edge_case_items = [
        items[0],
        (None, prose(3000, 40), None),
        (1, None, None),
        (2, "one", ""),
        (3, "two words", "é"),
    ]
    injected = [
        (1, f"{prose(1)} {item_text} {prose(2)} {item_text}", 2000, BOTH),
        (2, item_text.upper().replace(" ", " ,\n"), 2000, BOTH),
        (3, f"{prose(3, 50_000)} {' '.join(edited_words)}", 2000, BOTH),
        (4, f"{question} {prose(4)}", 2000, QUESTION),
        (5, f"{prose(5)} {answer}", 2000, ANSWER),
        (None, prose(3000, 40), None, BOTH),
        *[(901, item_text, 2000, BOTH)] * 2,
    ]
    near_misses = [
        (6, " ".join(item_text.split()[:9]) + " " + prose(6)),
        (7, " ".join(sorted(item_text.split()))),
    ]
    clean = [
        *near_misses,
        *((seed, prose(seed, 500)) for seed in range(10, 200)),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        table(spark, [*(row[:2] for row in injected), *clean]),
        "score",
        "leaks",
        "contaminated",
    )

    leaks_df = find_leaks(
        docs,
        table(spark, items + edge_case_items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    assert rows(leaks_df, "doc_id", "item_id", "leaked") == sort_records(
        (row[0], *row[2:]) for row in injected
    )
    clean_df = drop_contaminated(docs, leaks_df)
    assert clean_df.columns == docs.columns and rows(
        clean_df, "doc_id", "text"
    ) == sort_records(clean)
    marked_df = mark_contaminated(docs, leaks_df)
    assert rows(marked_df.groupBy("contaminated", "n_leaks").count()) == [
        (False, 0, len(clean)),
        (True, 1, len(injected)),
    ]


def test_scores_are_independent_of_index_partitioning(spark):
    preamble = prose(4000, 25)
    items = [
        (seed, f"{preamble} {prose(seed, 10 + 30 * (seed % 4))}", None)
        for seed in range(4001, 4005)
    ]
    docs = table(
        spark, [(seed, question.split(" ", 4)[-1]) for seed, question, _ in items]
    )
    columns = ("doc_id", "item_id", "leaked", "score", "start", "end")
    unpartitioned, partitioned = (
        rows(
            find_leaks(docs, table(spark, items, ITEMS_SCHEMA), index_bytes=size),
            *columns,
        )
        for size in (MAX_INDEX_BYTES, 400)
    )
    assert partitioned == unpartitioned
    # A fully matched segment scores 1 under any term weights, so partial matches are needed to compare the weights.
    assert sum(row[3] < 1 for row in unpartitioned) >= len(items)


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        table(spark, [(1, prose(1))]), table(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        table(spark, []), table(spark, [(1, prose(1), None)], ITEMS_SCHEMA)
    ).isEmpty()
