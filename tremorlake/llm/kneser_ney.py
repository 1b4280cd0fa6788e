"""Per-class interpolated Kneser-Ney trigram models (Chen and Goodman, 1999) with shared lower orders.

Each n-gram is bit-packed into a single integer, with its last symbol in the least significant bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tremorlake.llm.words import find_sorted

SYMBOL_BITS = 20
DISCOUNT = 0.75

# Padding symbol prepended twice to every text. It is never predicted.
START_SYMBOL = 0


def encode_trigrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the trigram ending at each symbol. ``offsets`` marks where each text starts."""

    def shift_right(values: np.ndarray) -> np.ndarray:
        shifted = np.append(START_SYMBOL, values)
        shifted[offsets] = START_SYMBOL
        return shifted[:-1]

    previous = shift_right(symbols)
    return (shift_right(previous) << SYMBOL_BITS | previous) << SYMBOL_BITS | symbols


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << length * SYMBOL_BITS) - 1


class UnprunedCounts(NamedTuple):
    """Counts computed before pruning, for a model that retains only a subset of the trigrams.

    ``predecessors`` holds the continuation count of each of the sorted ``bigrams``: the number of distinct trigrams
    ending in it. ``context_totals`` holds, per class, the total count of each retained trigram's context.
    """

    bigrams: np.ndarray
    predecessors: np.ndarray
    context_totals: Sequence[np.ndarray]


class _NgramOrder:
    """Discounted probabilities and per-context backoff weights for one n-gram order.

    Pruned counts (the difference between ``context_totals`` and a context's ``counts``) add to the backoff weight.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray | None = None,
    ):
        observed = counts > 0
        self._ngrams = ngrams[observed]
        counts = counts[observed]
        self._contexts, first_indices, context_ids, num_successors = np.unique(
            self._ngrams >> SYMBOL_BITS,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        retained_totals = np.bincount(context_ids, counts)
        totals = (
            retained_totals
            if context_totals is None
            else context_totals[observed][first_indices]
        )
        self._own = (counts - DISCOUNT) / totals[context_ids]
        self._left_over = (
            DISCOUNT * num_successors + (totals - retained_totals)
        ) / totals

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        probabilities = lower_order_probs.copy()
        found, indices = find_sorted(self._contexts, ngrams >> SYMBOL_BITS)
        probabilities[found] *= self._left_over[indices]
        found, indices = find_sorted(self._ngrams, ngrams)
        probabilities[found] += self._own[indices]
        return probabilities


class ClassTrigramModels:
    """One trigram model per class, over symbol ids from 1 to ``symbols``.

    Each class has its own trigram counts, but all back off to continuation counts pooled across classes.
    An n-gram that is rare in one class is therefore scored from the pooled counts, so small classes aren't
    penalised for data sparsity.
    """

    def __init__(
        self,
        sorted_trigrams: np.ndarray,
        class_counts: Sequence[np.ndarray],
        symbols: int,
        unpruned: UnprunedCounts | None = None,
    ):
        if unpruned:
            bigrams, continuation_counts, context_totals = unpruned
        else:
            bigrams, continuation_counts = np.unique(
                _ngram_suffix(sorted_trigrams, 2), return_counts=True
            )
            context_totals = [None] * len(class_counts)
        self._symbols = symbols
        self._unigrams = _NgramOrder(
            *np.unique(_ngram_suffix(bigrams, 1), return_counts=True)
        )
        self._bigrams = _NgramOrder(bigrams, continuation_counts)
        self._classes = [
            _NgramOrder(sorted_trigrams, *class_stats)
            for class_stats in zip(class_counts, context_totals)
        ]

    def probabilities(self, trigrams: np.ndarray) -> list[np.ndarray]:
        """Return, per class, the conditional probability of each trigram's last symbol given its first two."""
        backoff_probs = self._unigrams.interpolate(
            _ngram_suffix(trigrams, 1), np.full(len(trigrams), 1 / self._symbols)
        )
        backoff_probs = self._bigrams.interpolate(
            _ngram_suffix(trigrams, 2), backoff_probs
        )
        return [
            class_model.interpolate(trigrams, backoff_probs)
            for class_model in self._classes
        ]
