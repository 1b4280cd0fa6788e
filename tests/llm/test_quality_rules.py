"""Tests for the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

from tests.llm.samples import (
    sort_records,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm.quality_rules import VERDICT_COLUMNS, QualityThresholds, apply_rules
from tremorlake.operators import joins

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
FOOTER = "Copyright 2024 Example Press. " + prose(500, 25)


def normal(line: str) -> str:
    return re.sub("[0-9]+", "0", "".join(WORD_PATTERN.findall(line.lower())))


def reference_base_metrics(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force_verdicts(
    records: list[tuple], thresholds: QualityThresholds
) -> list[tuple]:
    distinct_docs = {(host, text or "") for _, text, host in records}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    line_doc_freq = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(map(normal, text.split("\n")))
        if line
    )
    verdicts = []
    for doc_id, text, host in records:
        max_doc_freq = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * docs_per_host[host],
        )
        lines = [
            (line_doc_freq[host, normal(line)] > max_doc_freq, line)
            for line in (text or "").split("\n")
        ]
        removed_lines = [line for is_frequent, line in lines if is_frequent]
        num_removed_words = len(WORD_PATTERN.findall(" ".join(removed_lines)))
        num_words, *_, num_repeated_words = metrics = reference_base_metrics(text or "")
        failed = num_words < 20 or 100 * num_repeated_words > 30 * num_words
        depleted = num_removed_words > 0 and (
            num_words - num_removed_words < 20
            or 100 * num_removed_words > thresholds.max_removed_percent * num_words
        )
        clean_text = "\n".join(line for is_frequent, line in lines if not is_frequent)
        verdicts.append(
            (
                doc_id,
                *metrics,
                failed,
                not (failed or depleted),
                depleted,
                len(removed_lines),
                num_removed_words,
                clean_text,
            )
        )
    return sort_records(verdicts)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    boilerplate = [
        FOOTER,
        FOOTER.upper().replace("2024", "7") + " \r",
        "",
        " ",
        *(prose(seed, 6) for seed in range(30)),
    ]
    texts = [
        "\n".join(
            [
                *rng.choices(boilerplate, k=rng.randint(0, 4)),
                prose(seed, rng.randint(0, 60)),
                rng.choice(boilerplate),
            ]
        )
        for seed in range(100, 400)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(40)]
    texts += [
        "a " * 8,
        "a " * 9,
        "<b>#1</b> & 100% | $5 *",
        prose(3, 70) + " " + prose(3, 15),
    ]
    return [
        (*row, rng.choice(["big", "big", "big", "small", "", None]))
        for row in [*enumerate(texts), *edge_case_rows()]
    ]


def test_verdicts_match_brute_force(spark):
    thresholds = QualityThresholds(max_line_share=0.08)
    docs = with_conflicting_columns(
        table(spark, make_corpus()), "kept", "N_WORDS", "frequent", "host_key"
    ).repartition(3)
    result_df = apply_rules(docs, limits=thresholds)
    expected = brute_force_verdicts(make_corpus(), thresholds)
    assert rows(result_df, "doc_id", *VERDICT_COLUMNS) == expected
    assert {row[6:9] for row in expected} == {
        (a, not (a or b), b) for a in (False, True) for b in (False, True)
    }
    assert rows(result_df.select("frequent", "row", "`odd.name`").distinct()) == [
        ("extra",) * 3
    ]


def test_verdicts_match_brute_force_without_broadcast_joins(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = make_corpus()[:200]
    assert rows(
        apply_rules(table(spark, records)), "doc_id", *VERDICT_COLUMNS
    ) == brute_force_verdicts(records, QualityThresholds())


def test_line_frequency_is_counted_per_host_over_distinct_documents(spark):
    records = [(seed, f"{prose(seed)}\n{FOOTER}", "press") for seed in range(5)]
    records += [
        (5, f"Just this.\n{FOOTER}", "press"),
        (6, f"{prose(6)}\n{FOOTER}", "blog"),
    ]
    records += [(doc_id, prose(7), "blog") for doc_id in range(7, 50)]
    result_df = apply_rules(table(spark, records)).where("doc_id BETWEEN 4 AND 7")
    assert rows(result_df, "doc_id", "kept", "clean_text") == [
        (4, True, prose(4)),
        (5, False, "Just this."),
        (6, True, f"{prose(6)}\n{FOOTER}"),
        (7, True, prose(7)),
    ]


def test_removes_line_shared_by_five_documents_on_large_host(spark):
    records = [(seed, f"{prose(seed)}\n{FOOTER}", "press") for seed in range(4)]
    records += [(4, f"Just this.\n{FOOTER}", "press")]
    records += [(seed, prose(seed, 30), "press") for seed in range(1000, 2000)]
    result_df = apply_rules(table(spark, records)).where("n_removed_lines > 0")
    expected = [
        *((seed, True, prose(seed)) for seed in range(4)),
        (4, False, "Just this."),
    ]
    assert rows(result_df, "doc_id", "kept", "clean_text") == expected


def test_keeps_revision_lines_and_removes_template_lines_regardless_of_share(spark):
    records = [
        (seed, f"{prose(1)}\n{prose(seed, 5)}", "wiki") for seed in range(100, 130)
    ]
    records += [
        (seed, f"{prose(2)}\n{prose(seed, 5)}", "shop") for seed in range(200, 301)
    ]
    for thresholds in (QualityThresholds(), QualityThresholds(max_line_share=1.0)):
        grouped = apply_rules(table(spark, records), limits=thresholds).groupBy(
            "source", "kept", "n_removed_words"
        )
        assert rows(grouped.count()) == [
            ("shop", False, 120, 101),
            ("wiki", True, 0, 30),
        ]


def test_plan_has_no_python_udfs_and_computes_metrics_once(spark, capsys):
    apply_rules(table(spark, make_corpus()[:5]).repartition(2)).where("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("array_distinct") == 2


def test_empty_corpus_returns_no_rows(spark):
    assert apply_rules(table(spark, [])).isEmpty()
