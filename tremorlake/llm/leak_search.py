"""Search a batch of texts for items from one bounded-size benchmark shard using BM25 retrieval and verification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.wand import Bm25Index, CollectionStats
from tremorlake.llm.words import TokenizedTexts, find_sorted, find_known_ngrams

BOTH = "question_and_answer"
QUESTION = "question"
ANSWER = "answer"
STRETCH = "stretch"

# Terms are word bigrams, which have far shorter posting lists than unigrams and preserve word order.
_WORDS_PER_TERM = 2

# Long n-gram keys overflow, so this odd base turns them into polynomial hashes. Verification rules out collisions.
_ROLLING_HASH_BASE = 0x2545F4914F6CDD1D


class MatchConfig(NamedTuple):
    """Thresholds for detecting benchmark leaks.

    Questions and answers are indexed separately, in segments of at most ``segment_words``. Passages are twice as long
    and overlap by half, so a copied segment is fully contained in one of them. Every segment scoring at least
    ``min_score`` is retrieved. A word of its item matches if it is part of an n-gram of length ``run_words`` that also
    occurs in or near the passage. The item has leaked if at least ``min_overlap`` of both its question and its answer
    match, with at least ``min_words`` matched in total to rule out chance matches. If at least ``min_words_alone``
    words match, either the question or the answer is sufficient.

    An exact match of ``stretch_words`` consecutive words is also a leak, regardless of position in the item or score.
    """

    segment_words: int = 64
    min_score: float = 0.3
    run_words: int = 3
    min_overlap: float = 0.7
    min_words: int = 8
    min_words_alone: int = 13
    stretch_words: int = 13


class Leak(NamedTuple):
    """A benchmark item found in a text, with its start and end byte offsets."""

    item_id: int | None
    leaked: str
    score: float
    question_overlap: float
    answer_overlap: float
    start: int
    end: int


class SegmentedItems:
    """Benchmark items encoded as token ids and split into segments.

    If an item has no answer, its last third is used as the answer. Item ``i`` spans ``words`` from ``starts[i]`` up to
    ``starts[i + 1]``. Term ``terms[j]``, an index into the sorted ``keys``, occurs in segment ``segments[j]``. All
    terms in a segment start in the same question or the same answer.
    """

    def __init__(
        self, questions: Sequence[bytes], answers: Sequence[bytes], segment_words: int
    ):
        tokens = TokenizedTexts.alphanumeric(
            [field for item in zip(questions, answers) for field in item]
        )
        self.vocabulary = tokens.vocabulary()
        self.words = tokens.numbered(self.vocabulary)
        self.starts = tokens.offsets[0::2]
        item_lengths = np.diff(self.starts)
        answer_lengths = tokens.counts[1::2]
        self.answer_starts = self.starts[1:] - np.where(
            answer_lengths, answer_lengths, -(-item_lengths // 3)
        )

        self.item_of_word = tokens.text_of // 2
        positions, keys = self.term_keys(self.words, self.item_of_word)
        self.keys, first_indices, self.terms = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self._term_starts = positions[first_indices]
        item_indices = self.item_of_word[positions]
        field_ids = 2 * item_indices + (positions >= self.answer_starts[item_indices])
        term_counts = np.bincount(field_ids, minlength=2 * len(item_lengths))
        num_segments = -(-term_counts // segment_words)
        term_offsets = (
            np.arange(len(field_ids))
            - (np.cumsum(term_counts) - term_counts)[field_ids]
        )
        self.segments = (np.cumsum(num_segments) - num_segments)[
            field_ids
        ] + term_offsets * num_segments[field_ids] // term_counts[field_ids]
        self.item_of_segment = np.repeat(
            np.arange(len(num_segments)) // 2, num_segments
        )

    def term_keys(
        self, token_ids: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key of every candidate term in ``token_ids``, encoded with this vocabulary."""
        return find_known_ngrams(
            token_ids, text_indices, _WORDS_PER_TERM, len(self.vocabulary) + 1
        )

    def spelled_terms(self) -> pa.Array:
        """Return the terms as strings, which unlike term ids are consistent across benchmark shards."""
        id_to_word = pa.array(list(self.vocabulary), pa.string())
        words = (
            id_to_word.take(self.words[self._term_starts + offset])
            for offset in range(_WORDS_PER_TERM)
        )
        return pc.binary_join_element_wise(*words, " ")


class ItemIndex:
    """A segment-level index of benchmark items. If they are one shard, ``whole`` has the full benchmark's statistics."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        items: SegmentedItems,
        config: MatchConfig,
        whole: CollectionStats | None = None,
    ):
        self._item_ids = list(item_ids)
        self._items = items
        self._matching = config
        self._index = Bm25Index(items.segments, items.terms, whole=whole)
        positions, keys = find_known_ngrams(
            items.words, items.item_of_word, config.stretch_words, _ROLLING_HASH_BASE
        )
        order = np.argsort(keys)
        self._stretch_keys = keys[order]
        self._stretch_items = items.item_of_word[positions[order]]

    def find(self, texts: Sequence[bytes]) -> list[list[Leak]]:
        """Return, for each text, the best match for every item that leaked into it."""
        tokens = TokenizedTexts.alphanumeric(texts)
        token_ids = tokens.numbered(self._items.vocabulary)
        positions, keys = self._items.term_keys(token_ids, tokens.text_of)
        found, terms = find_sorted(self._items.keys, keys)
        positions = positions[found]

        # A passage's id is its first token's position. Each term belongs to its stride's passage and the previous one.
        stride = self._matching.segment_words
        relative_positions = positions - tokens.offsets[tokens.text_of[positions]]
        passages = positions - relative_positions % stride
        has_previous = relative_positions >= stride
        queries = np.concatenate([passages, passages[has_previous] - stride])
        hits = self._index.search(
            queries,
            np.concatenate([terms, terms[has_previous]]),
            self._matching.min_score,
        )

        scores: dict[tuple[int, int], float] = {}
        for passage, segment, score in zip(*(column.tolist() for column in hits)):
            candidate = passage, int(self._items.item_of_segment[segment])
            scores[candidate] = max(scores.get(candidate, 0.0), score)
        for passage, item in (
            set(self._sharing_a_stretch(tokens, token_ids)) - scores.keys()
        ):
            end = min(passage + 2 * stride, tokens.offsets[tokens.text_of[passage] + 1])
            passage_terms = terms[slice(*np.searchsorted(positions, [passage, end]))]
            segments = range(
                *np.searchsorted(self._items.item_of_segment, [item, item + 1])
            )
            scores[passage, item] = max(
                (self._index.score(segment, passage_terms) for segment in segments),
                default=0.0,
            )

        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for (passage, item), score in scores.items():
            text_idx = tokens.text_of[passage]
            if leak := self._verify(item, score, tokens, token_ids, passage):
                overlap = leak.question_overlap + leak.answer_overlap
                rank_key = (
                    leak.leaked != STRETCH,
                    overlap,
                    score,
                    -leak.start,
                    -leak.end,
                )
                best_matches[text_idx][item] = max(
                    best_matches[text_idx].get(item, ((), None)), (rank_key, leak)
                )
        return [
            [matches[item][1] for item in sorted(matches)] for matches in best_matches
        ]

    def _sharing_a_stretch(
        self, tokens: TokenizedTexts, token_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, item) pairs that share a ``stretch_words``-long n-gram starting in the passage's first half."""
        positions, keys = find_known_ngrams(
            token_ids, tokens.text_of, self._matching.stretch_words, _ROLLING_HASH_BASE
        )
        found, starts = find_sorted(self._stretch_keys, keys)
        positions = positions[found]
        stops = np.searchsorted(self._stretch_keys, keys[found], "right")
        passages = (
            positions
            - (positions - tokens.offsets[tokens.text_of[positions]])
            % self._matching.segment_words
        )
        for passage, start, stop in zip(
            passages.tolist(), starts.tolist(), stops.tolist()
        ):
            yield from (
                (passage, item) for item in self._stretch_items[start:stop].tolist()
            )

    def _verify(
        self,
        item: int,
        score: float,
        tokens: TokenizedTexts,
        token_ids: np.ndarray,
        passage: int,
    ) -> Leak | None:
        config = self._matching
        items = self._items
        text_idx = tokens.text_of[passage]
        start = items.starts[item]
        answer_start = items.answer_starts[item]
        stop = items.starts[item + 1]
        window_start = max(passage - (stop - start), tokens.offsets[text_idx])
        window_stop = min(
            passage + 2 * config.segment_words + (stop - start),
            tokens.offsets[text_idx + 1],
        )
        window = token_ids[window_start:window_stop].tolist()

        overlaps, total_matched, positions = [], 0, []
        for field_tokens in (
            items.words[start:answer_start].tolist(),
            items.words[answer_start:stop].tolist(),
        ):
            num_matched, field_positions = _match_ngrams(
                field_tokens, window, config.run_words
            )
            overlaps.append(num_matched / max(len(field_tokens), 1))
            total_matched += num_matched
            positions += field_positions if overlaps[-1] >= config.min_overlap else []
        has_question, has_answer = (
            overlap >= config.min_overlap for overlap in overlaps
        )
        if positions and total_matched >= (
            config.min_words if has_question and has_answer else config.min_words_alone
        ):
            leak_type = (
                BOTH
                if has_question and has_answer
                else QUESTION if has_question else ANSWER
            )
        else:
            leak_type, (_, positions) = STRETCH, _match_ngrams(
                items.words[start:stop].tolist(), window, config.stretch_words
            )
            if not positions or stop - start < config.stretch_words:
                return None
        span = (
            np.array(
                [
                    tokens.starts[window_start + min(positions)],
                    tokens.ends[window_start + max(positions)],
                ]
            )
            - tokens.text_starts[text_idx]
        )
        return Leak(self._item_ids[item], leak_type, score, *overlaps, *span.tolist())


def _runs(token_ids: list[int], length: int) -> list[tuple[int, ...]]:
    return list(zip(*(token_ids[offset:] for offset in range(length))))


def _match_ngrams(
    item_tokens: list[int], window: list[int], ngram_size: int
) -> tuple[int, list[int]]:
    """Return the number of item tokens covered by shared n-grams, and those n-grams' endpoints in ``window``."""
    length = min(ngram_size, len(item_tokens))
    item_ngrams = _runs(item_tokens, length)
    window_ngrams = _runs(window, length)
    shared = set(item_ngrams).intersection(window_ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(item_ngrams)
        if ngram in shared
        for offset in range(length)
    }
    positions = [
        start + offset
        for start, ngram in enumerate(window_ngrams)
        if ngram in shared
        for offset in (0, length - 1)
    ]
    return len(covered), positions
