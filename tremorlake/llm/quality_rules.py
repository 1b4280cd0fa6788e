"""Quality rules: remove boilerplate lines repeated across a host's documents and reject documents that lose too much.

Only built-in Spark expressions are used. Counting lines shuffles hashes only, and texts are cleaned without being
shuffled as long as the per-document lists of lines to remove are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.sources.scratch import materialize

_CONTROL_WHITESPACE_PATTERN = r"[\x09-\x0D]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8
_SKETCH_SIZE = 64
_NEAR_DUPLICATE_PERCENT = 80
_LINE = ["host_key", "line_key"]
_PAGE = ["host_key", "text_key"]

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_METRICS = ("n_removed_lines", "n_removed_words", "clean_text")
VERDICT_COLUMNS = (*BASE_METRICS, "base_failed", "kept", "depleted", *_LINE_METRICS)


class QualityThresholds(NamedTuple):
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents. Near duplicates count
    once, which protects revisions of a page. ``max_line_share`` optionally also requires the line to exceed that
    fraction of the host's documents. A line in more than ``max_line_texts`` distinct texts is always removed, since
    that many similar pages indicate a template rather than revisions.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.0
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 70
    max_line_texts: int = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def _expand_with_pushdown_barrier(fields: Column) -> Column:
    """Expand a struct into columns, blocking filter pushdown that would re-evaluate the field expressions."""
    return inline(array(fields))


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _split_words(text: Column) -> Column:
    return array_remove(
        split(regexp_replace(text, _CONTROL_WHITESPACE_PATTERN, " "), " "), ""
    )


def _line_key(line: Column) -> Column:
    """Hash a line, ignoring case, whitespace and numeric values. Returns null for a blank line."""
    normalized = regexp_replace(
        replace(lower(line), lit(" ")), _CONTROL_WHITESPACE_PATTERN, ""
    )
    return when(
        line.rlike(_WORD_CHAR_PATTERN),
        xxhash64(regexp_replace(normalized, "[0-9]+", "0")),
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending, non-empty array contains ``value``, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate) <= value, candidate).otherwise(index)

    bits = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0), lit(-1))
    return aggregate(
        bits,
        lit(0),
        search_step,
        lambda index: get(sorted_array, index).eqNullSafe(value),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, _WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    windows = transform(sequence(lit(1), size(words) - _WINDOW_WORDS + 1), build_window)
    repeated_count = _let(
        _let(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return when(
        (size(words) > _WINDOW_WORDS) & _has_duplicate_window_hash(words),
        repeated_count,
    ).otherwise(0)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether two windows share a hash. Repeated pairwise hashing is much cheaper than building the strings."""

    def double_span(hashes: Column, span: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            return zip_with(
                values,
                F.slice(values, span + 1, size(values)),
                lambda left, right: xxhash64(left, right),
            )

        return _let(hashes, hash_pairs)

    return size(array_distinct(reduce(double_span, (1, 2, 4), words))) < size(words)


def _compute_base_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(BASE_METRICS, values)
            )
        )

    return _let(_split_words(text), build_metrics)


def _remove_frequent_lines(text: Column, frequent_keys: Column) -> Column:
    def flag_line(line: Column) -> Column:
        is_frequent = when(frequent_keys.isNull(), False).otherwise(
            _let(
                _line_key(line), lambda key: _sorted_array_contains(frequent_keys, key)
            )
        )
        return struct(line.alias("line"), is_frequent.alias("goes"))

    def build_metrics(flagged_lines: Column) -> Column:
        removed_lines = F.filter(flagged_lines, lambda entry: entry["goes"])["line"]
        values = (
            size(removed_lines).cast("long"),
            size(_split_words(array_join(removed_lines, " "))).cast("long"),
            array_join(
                F.filter(flagged_lines, lambda entry: ~entry["goes"])["line"], "\n"
            ),
        )
        return struct(
            *(value.alias(name) for name, value in zip(_LINE_METRICS, values))
        )

    return _let(transform(split(text, "\n"), flag_line), build_metrics)


def _minhash_sketch(text: Column) -> Column:
    """Build a bottom-k MinHash sketch of a text's word bigrams. Sketch overlap approximates bigram overlap."""

    def bottom_k_hashes(words: Column) -> Column:
        bigram_hashes = zip_with(
            words,
            F.slice(words, 2, size(words)),
            lambda left, right: F.hash(left, right),
        )
        return F.slice(sort_array(array_distinct(bigram_hashes)), 1, _SKETCH_SIZE)

    return _let(_split_words(lower(text)), bottom_k_hashes)


def _deduplicated_count_exceeds(sketches: Column, threshold: Column) -> Column:
    """Check whether more than ``threshold`` texts remain after greedily dropping near duplicates."""

    def add_if_unique(unique_sketches: Column, sketch: Column) -> Column:
        def is_near_duplicate(other: Column) -> Column:
            overlap = size(array_intersect(sketch, other))
            return 100 * overlap >= _NEAR_DUPLICATE_PERCENT * greatest(
                size(sketch), size(other)
            )

        should_skip = (size(unique_sketches) > threshold) | exists(
            unique_sketches, is_near_duplicate
        )
        return when(should_skip, unique_sketches).otherwise(
            concat(unique_sketches, array(sketch))
        )

    return (
        size(
            aggregate(
                sort_array(sketches), array().cast("array<array<int>>"), add_if_unique
            )
        )
        > threshold
    )


def _page_keys(host_column: str) -> tuple[Column, Column]:
    return xxhash64(host_column).alias("host_key"), xxhash64(_text_or_empty()).alias(
        "text_key"
    )


def _explode_page_lines(docs: DataFrame, host_column: str) -> DataFrame:
    """Return host_key, text_key, sketch and line_key for each distinct line of each distinct text per host."""
    line_keys = array_distinct(
        array_compact(transform(split(_text_or_empty(), "\n"), _line_key))
    )
    hashed = docs.select(
        *_page_keys(host_column),
        _minhash_sketch(_text_or_empty()).alias("sketch"),
        line_keys.alias("line_keys"),
    )
    pages = materialize(hashed.dropDuplicates(_PAGE), "line-keys")
    return pages.select(*_PAGE, "sketch", explode("line_keys").alias("line_key"))


def _filter_above_thresholds(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    doc_count = col("documents")
    threshold = lit(limits.max_line_documents)
    exceeds_hard_limit = doc_count > limits.max_line_texts
    counts = (
        lines.groupBy(*_LINE)
        .agg(count("*").alias("documents"))
        .where(exceeds_hard_limit | (doc_count > threshold))
    )
    if limits.max_line_share:
        host_counts = lines.groupBy("host_key").agg(
            count_distinct("text_key").alias("host_documents")
        )
        counts = measure(host_counts, BROADCAST_KEYS).join_to(counts, ["host_key"])
        threshold = greatest(threshold, limits.max_line_share * col("host_documents"))
    counts = materialize(
        counts.select(*_LINE, doc_count, threshold.alias("most")), "line-counts"
    )

    # Near duplicates only matter for lines in at most max_line_texts texts, which bounds the collected sketch lists.
    candidates = measure(
        counts.where(~exceeds_hard_limit & (doc_count > col("most"))), BROADCAST_KEYS
    )
    confirmed = (
        candidates.join_to(lines, _LINE)
        .groupBy(*counts.columns)
        .agg(collect_list("sketch").alias("sketches"))
        .where(_deduplicated_count_exceeds(col("sketches"), col("most")))
    )
    return (
        counts.where(exceeds_hard_limit)
        .unionByName(confirmed.drop("sketches"))
        .drop("most")
    )


def find_frequent_lines(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return host_key, line_key and the distinct text count (``documents``) for each line that exceeds ``limits``.

    Exact and near duplicates of a text count once towards the limit. Otherwise a heavily duplicated page would lose
    all its lines and every copy would be rejected, whereas deduplication keeps one. Near duplicates share roughly
    80% or more of their word bigrams.
    """
    return _filter_above_thresholds(_explode_page_lines(docs, host_column), limits)


def apply_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` to every row, replacing existing columns with the same names.

    The base metrics describe the original text. Words are split on ASCII whitespace, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words in 8-word windows that
    occur more than once. ``base_failed`` means too few words or too many repeated words. ``clean_text`` is the text
    with the host's frequent lines removed. A document that lost lines is ``depleted`` if it is now too short or
    lost too large a fraction of its words. It is ``kept`` if it is neither ``base_failed`` nor ``depleted``.

    Null text is treated as empty and therefore fails. Rows with a null host are grouped as one host. Blank lines
    are preserved. ``doc_id`` is not used, duplicate rows get the same result, and the cost per text is O(n log n)
    in its length.
    """
    lines = _explode_page_lines(docs, host_column)
    frequent_lines = measure(
        _filter_above_thresholds(lines, limits).select(*_LINE), BROADCAST_KEYS
    )
    # Group by page so each list is bounded by one text's lines, however many frequent lines the host has.
    per_page = frequent_lines.join_to(lines.drop("sketch"), _LINE, "left_semi").groupBy(
        *_PAGE
    )
    removal_lists = measure(
        per_page.agg(sort_array(collect_list("line_key")).alias("frequent")),
        BROADCAST_KEYS,
    )
    rows = docs.drop(*VERDICT_COLUMNS).select(
        struct("*").alias("row"), *_page_keys(host_column)
    )
    text = coalesce(col("row.text").cast("string"), lit(""))
    with_metrics = (
        removal_lists.join_to(rows, _PAGE, "left")
        .select(
            "row",
            _expand_with_pushdown_barrier(
                _remove_frequent_lines(text, col("frequent"))
            ),
        )
        .select("*", _expand_with_pushdown_barrier(_compute_base_metrics(text)))
    )
    n_words = col("n_words")
    n_removed = col("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_little_left = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_little_left
    flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~(base_failed | depleted),
    }
    return with_metrics.withColumns(flags).select("row.*", *VERDICT_COLUMNS)
