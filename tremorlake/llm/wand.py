"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

Each query has one cursor per term, as in the paper. The cursors of all queries are stored in shared arrays and each
step of the algorithm is vectorized across them, which avoids a Python loop per query.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tremorlake.llm.words import count_distinct_pairs, find_sorted

BLOCK_POSTINGS = 16
K1, B = 1.2, 0.75

# Scores are fixed-point multiples of this unit, so sums and bounds are exact regardless of summation order.
_SCORE_UNIT = 2.0**-30
_ENTRY_MASK = 2**32 - 1


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """BM25 collection statistics: entry count, total length, and per-term document frequency (``holders``)."""

    entries: int
    length: int
    holders: np.ndarray


class Bm25Index:
    """An inverted index with postings sorted by term and entry, storing the last entry and max impact per block.

    Impacts are normalized by the entry's score against its own terms. A score is therefore the BM25-weighted
    fraction of the entry contained in the query, so the same threshold works for long and short entries.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        block_postings: int = BLOCK_POSTINGS,
        whole: CollectionStats | None = None,
    ):
        """Build the index from (entry, term) occurrences. Term ids must be contiguous from 0.

        When indexing a shard, pass the full collection's statistics as ``whole`` so scores match an unsharded index.
        """
        lengths = np.bincount(entries)
        terms, entries, term_freqs = count_distinct_pairs(terms, entries)
        doc_freqs = np.bincount(terms)
        whole = whole or CollectionStats(
            np.count_nonzero(lengths), lengths.sum(), doc_freqs
        )
        idf = np.log1p((whole.entries - whole.holders + 0.5) / (whole.holders + 0.5))
        length_norm = K1 * (
            1 - B + B * lengths[entries] * whole.entries / max(whole.length, 1)
        )
        weights = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        impacts = np.ceil(
            weights / np.bincount(entries, weights)[entries] / _SCORE_UNIT
        ).astype(np.int64)

        self._first_posting = np.cumsum(doc_freqs) - doc_freqs
        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - self._first_posting[terms]) % block_postings == 0
        )
        # Append a sentinel posting and block that match no term, so every binary search stays in bounds.
        self._postings = np.append(terms << 32 | entries, np.iinfo(np.int64).max)
        self._impacts = np.append(impacts, 0)
        self._term_max = np.maximum.reduceat(impacts, self._first_posting)
        block_starts = np.append(block_starts, len(terms))
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = self._postings[
            np.append(block_starts[1:], len(self._postings)) - 1
        ]

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return all entries that score at least ``threshold`` for each query. Query terms are deduplicated."""
        queries, terms, _ = count_distinct_pairs(queries, terms)
        entries = self._postings[self._first_posting[terms]] & _ENTRY_MASK
        min_score = max(int(np.ceil(threshold / _SCORE_UNIT)), 1)
        results = [(queries[:0], entries[:0], np.zeros(0))]
        while len(queries):
            order = np.argsort(queries << 32 | entries, kind="stable")
            queries = queries[order]
            terms = terms[order]
            entries = entries[order]
            pivots = self._pivots(queries, terms, entries, min_score)
            has_pivot = pivots >= 0
            queries = queries[has_pivot]
            terms = terms[has_pivot]
            entries = entries[has_pivot]
            pivots = pivots[has_pivot]
            if len(queries):
                hits, entries = self._step(queries, terms, entries, pivots, min_score)
                results.append(hits)
                has_next = entries >= 0
                queries = queries[has_next]
                terms = terms[has_next]
                entries = entries[has_next]
        return Hits(*map(np.concatenate, zip(*results)))

    def score(self, entry: int, terms: np.ndarray) -> float:
        """Score a single entry against one query's terms, without applying a threshold."""
        _, posting_indices = find_sorted(self._postings, np.unique(terms) << 32 | entry)
        return min(int(self._impacts[posting_indices].sum()) * _SCORE_UNIT, 1.0)

    def _pivots(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        entries: np.ndarray,
        min_score: int,
    ) -> np.ndarray:
        """Return each cursor's pivot: the first entry where its query's upper bound reaches ``min_score``, or -1."""
        starts, sizes = _run_starts_and_lengths(queries)
        upper_bounds = self._term_max[terms]
        cumulative_bounds = np.cumsum(upper_bounds)
        pivot_indices = np.searchsorted(
            cumulative_bounds,
            cumulative_bounds[starts] - upper_bounds[starts] + min_score,
        )
        return np.repeat(
            np.where(
                pivot_indices < starts + sizes,
                entries.take(pivot_indices, mode="clip"),
                -1,
            ),
            sizes,
        )

    def _step(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        entries: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
    ) -> tuple[Hits, np.ndarray]:
        """Score or skip each query's pivot. Return the hits and each cursor's next entry, or -1 if exhausted."""
        active = np.flatnonzero(entries <= pivots)
        starts, sizes = _run_starts_and_lengths(queries[active])
        first = active[starts]
        stop = active[starts] + sizes
        active_terms = terms[active]
        pivot_keys = active_terms << 32 | pivots[active]

        blocks = np.searchsorted(self._block_last, pivot_keys)
        in_posting_list = self._block_last[blocks] >> 32 == active_terms
        is_candidate = (
            np.add.reduceat(self._block_max[blocks] * in_posting_list, starts)
            >= min_score
        )

        should_score = np.repeat(is_candidate, sizes)
        posting_indices = np.searchsorted(self._postings, pivot_keys[should_score])
        impacts = np.zeros(len(active), np.int64)
        impacts[should_score] = self._impacts[posting_indices] * (
            self._postings[posting_indices] == pivot_keys[should_score]
        )
        scores = np.add.reduceat(impacts, starts)
        is_hit = scores >= min_score

        # If the block-max bound is too low, no entry can match until a block ends or the next cursor is reached.
        block_ends = np.where(
            in_posting_list, (self._block_last[blocks] & _ENTRY_MASK) + 1, _ENTRY_MASK
        )
        has_next_cursor = (stop < len(queries)) & (
            queries.take(stop, mode="clip") == queries[first]
        )
        next_cursor = np.where(
            has_next_cursor, entries.take(stop, mode="clip"), _ENTRY_MASK
        )
        skip_to = np.minimum(np.minimum.reduceat(block_ends, starts), next_cursor)
        targets = np.repeat(np.where(is_candidate, pivots[first] + 1, skip_to), sizes)
        next_postings = self._postings[
            np.searchsorted(self._postings, active_terms << 32 | targets)
        ]
        entries[active] = np.where(
            next_postings >> 32 == active_terms, next_postings & _ENTRY_MASK, -1
        )
        return (
            Hits(
                queries[first[is_hit]],
                pivots[first[is_hit]],
                np.minimum(scores[is_hit] * _SCORE_UNIT, 1.0),
            ),
            entries,
        )


def _run_starts_and_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return starts, np.diff(starts, append=len(sorted_values))
