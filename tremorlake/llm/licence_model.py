"""A paragraph classifier for licence notices, whose predictions are confirmed against templates."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tremorlake.llm.calibration import PlattScaler
from tremorlake.llm.sparse_logistic import SparseLogisticModel, SparseRows, softmax
from tremorlake.llm.words import (
    TokenizedTexts,
    count_distinct_pairs,
    find_sorted,
    find_known_ngrams,
)

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.7

_NGRAM_SIZES = (1, 2, 3)
_EXAMPLES_PER_FAMILY = 400
_CALIBRATION_FRACTION = 0.2


class Notice(NamedTuple):
    """A paragraph classified as a licence notice, with its start and end byte offsets."""

    family: str
    probability: float
    similarity: float
    confirmed: bool
    start: int
    end: int


class LicenceModel:
    """Logistic regression on word n-grams, with one class per licence family and an unknown class.

    Positive examples are augmented ``templates``, either alone or combined with ``background`` paragraphs. The
    ``hard_negatives`` and the background itself are labelled unknown. A holdout set calibrates the unknown class.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        hard_negatives: Sequence[str],
        background: Sequence[str],
    ):
        self.families = sorted({family for family, _ in templates})
        seed_tokens = _tokenize([*(text for _, text in templates), *hard_negatives])
        self._vocabulary = seed_tokens.vocabulary()
        token_ids = seed_tokens.numbered(self._vocabulary)
        self._keys = np.unique(self._ngrams(token_ids, seed_tokens.text_of)[1])

        self._templates = defaultdict(list)
        for (family, _), (start, stop) in zip(templates, pairwise(seed_tokens.offsets)):
            self._templates[family].append(_bigram_set(token_ids[start:stop]))
        family_counts = Counter(
            bigram
            for bigram_sets in self._templates.values()
            for bigram in frozenset().union(*bigram_sets)
        )
        self._pair_weights = {
            bigram: len(self.families) // count
            for bigram, count in family_counts.items()
        }

        texts, labels = _generate_training_examples(
            templates, self.families, hard_negatives, self._without_notices(background)
        )
        tokens = _tokenize(texts)
        features = self._features(
            tokens.numbered(self._vocabulary), tokens.text_of, len(texts)
        )
        train_size = round(len(texts) * (1 - _CALIBRATION_FRACTION))
        shape = len(self._keys), len(self.families) + 1
        self._classifier = SparseLogisticModel.fit(
            features.between(0, train_size), labels, shape
        )
        margins = _compute_margins(
            self._classifier.logits(features.between(train_size, len(texts)))
        )
        self._known = PlattScaler.fit(margins, labels[train_size:] < len(self.families))

    def scan(self, texts: Sequence[bytes]) -> list[list[Notice]]:
        """Return, for each text, the paragraphs whose probability of being a notice exceeds 0.5."""
        tokens = TokenizedTexts.alphanumeric(texts)
        token_ids = tokens.numbered(self._vocabulary)
        bounds = _find_paragraph_bounds(tokens)
        paragraph_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        logits = self._classifier.logits(
            self._features(token_ids, paragraph_ids, len(bounds) - 1)
        )
        notice_probs = self._known.probability(_compute_margins(logits))

        notices = [[] for _ in texts]
        candidates = np.flatnonzero(notice_probs > 0.5)
        for paragraph, family_probs in zip(
            candidates, softmax(logits[candidates, :-1])
        ):
            start = bounds[paragraph]
            stop = bounds[paragraph + 1]
            text_idx = tokens.text_of[start]
            family = self.families[family_probs.argmax()]
            similarity = self._similarity(_bigram_set(token_ids[start:stop]), family)
            span = (
                np.array([tokens.starts[start], tokens.ends[stop - 1]])
                - tokens.text_starts[text_idx]
            )
            probability = float(notice_probs[paragraph] * family_probs.max())
            notices[text_idx].append(
                Notice(
                    family,
                    probability,
                    similarity,
                    similarity >= MIN_SIMILARITY,
                    *span.tolist(),
                )
            )
        return notices

    def _ngrams(
        self, token_ids: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams_by_size = [
            find_known_ngrams(token_ids, row_ids, length, len(self._vocabulary) + 1)
            for length in _NGRAM_SIZES
        ]
        positions, keys = map(np.concatenate, zip(*ngrams_by_size))
        return row_ids[positions], keys

    def _features(
        self, token_ids: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> SparseRows:
        rows, keys = self._ngrams(token_ids, row_ids)
        found, features = find_sorted(self._keys, keys)
        return SparseRows(*count_distinct_pairs(rows[found], features)[:2], num_rows)

    def _similarity(self, bigrams: frozenset, family: str) -> float:
        """Return the highest weighted containment of any of the family's templates in ``bigrams``.

        Bigrams that occur in fewer families have higher weights.
        """

        def total_weight(bigram_set: frozenset) -> int:
            return sum(map(self._pair_weights.get, bigram_set))

        overlapping = (
            template
            for template in self._templates[family]
            if not template.isdisjoint(bigrams)
        )
        return max(
            (
                total_weight(template & bigrams) / total_weight(template)
                for template in overlapping
            ),
            default=0.0,
        )

    def _without_notices(self, paragraphs: Sequence[str]) -> list[str]:
        """Drop paragraphs that resemble a template, so unlabelled notices aren't used as negative examples."""
        tokens = _tokenize(paragraphs)
        token_ids = tokens.numbered(self._vocabulary)
        bigram_sets = (
            _bigram_set(token_ids[start:stop])
            for start, stop in pairwise(tokens.offsets)
        )
        known_bigram_sets = (
            bigrams.intersection(self._pair_weights) for bigrams in bigram_sets
        )
        return [
            paragraph
            for paragraph, bigrams in zip(paragraphs, known_bigram_sets)
            if not bigrams
            or all(
                self._similarity(bigrams, family) < MIN_SIMILARITY
                for family in self.families
            )
        ]


def _tokenize(texts: Sequence[str]) -> TokenizedTexts:
    return TokenizedTexts.alphanumeric([text.encode() for text in texts])


def _bigram_set(token_ids: np.ndarray) -> frozenset[tuple[int, int]]:
    return frozenset(pairwise(token_ids.tolist()))


def _compute_margins(logits: np.ndarray) -> np.ndarray:
    """Return the highest family logit minus the unknown class logit, which is the last column."""
    return logits[:, :-1].max(axis=1) - logits[:, -1]


def _find_paragraph_bounds(tokens: TokenizedTexts) -> np.ndarray:
    """Return each paragraph's first token index, then the total token count. Mid-sentence line breaks are ignored."""
    data = tokens.data
    terminators = np.frombuffer(b".!?\n", np.uint8)
    line_breaks = np.flatnonzero(data == ord("\n"))
    has_trailing_char = np.isin(
        data[line_breaks - 1], np.frombuffer(b"\r \")'", np.uint8)
    )
    ends_paragraph = np.isin(data[line_breaks - 1 - has_trailing_char], terminators)
    return np.union1d(tokens.before(line_breaks[ends_paragraph]), tokens.offsets)


def _generate_training_examples(
    templates: Sequence[tuple[str, str]],
    families: list[str],
    hard_negatives: Sequence[str],
    background: Sequence[str],
) -> tuple[list[str], np.ndarray]:
    """Return shuffled training texts and their class labels."""
    rng = random.Random(0)
    unknown_label = len(families)

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 15:
            words = [word for word in words if rng.random() > 0.05]
        if background and rng.random() < 0.5:
            words.insert(rng.choice((0, len(words))), rng.choice(background))
        return " ".join(words)

    def scramble(text: str) -> str:
        """Return a random sample of a notice's words, separated by an out-of-vocabulary token."""
        words = text.split()
        return " \N{REPLACEMENT CHARACTER} ".join(
            rng.sample(words, rng.randrange(len(words)) // 2)
        )

    examples = [(text, unknown_label) for text in background]
    for label, family in enumerate(families):
        family_texts = [text for name, text in templates if name == family]
        sampled_texts = family_texts + rng.choices(
            family_texts, [len(text) for text in family_texts], k=_EXAMPLES_PER_FAMILY
        )
        examples += [(augment(text), label) for text in sampled_texts]
        examples += [(scramble(text), unknown_label) for text in sampled_texts[::8]]
    examples += [(augment(text), unknown_label) for text in list(hard_negatives) * 4]
    rng.shuffle(examples)
    return [text for text, _ in examples], np.array([label for _, label in examples])
