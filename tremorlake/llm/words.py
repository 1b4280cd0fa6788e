"""Vectorized word tokenization for batches of texts, with Python-level work per distinct word, not per occurrence."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa

_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Non-ASCII punctuation and symbols, as (UTF-8 lead byte, maximum second byte, sequence length):
# U+0080 to U+00BF, U+2000 to U+2BFF and U+3000 to U+303F.
_WIDE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0xAF, 3), (0xE3, 0x80, 3))

UNKNOWN = -1


class TokenizedTexts:
    """Word boundaries and dictionary-encoded words for a batch of texts.

    ``data`` contains the texts, each surrounded by line feeds and starting at its ``text_starts`` offset. Word ``i``
    is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], data: np.ndarray, word_mask: np.ndarray):
        self.data = data
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = self.before(self.text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize on ASCII whitespace."""
        joined = _join_texts(texts)
        return cls(
            texts,
            np.frombuffer(joined, np.uint8),
            np.frombuffer(joined.translate(_NOT_SPACE), bool),
        )

    @classmethod
    def alphanumeric(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize into sequences of letters and digits, in any script."""
        joined = _join_texts(texts).lower()
        data = np.frombuffer(joined, np.uint8)
        word_mask = np.frombuffer(joined.translate(_ALPHANUMERIC), bool).copy()
        for lead_byte, max_second_byte, length in _WIDE_PUNCTUATION:
            positions = np.flatnonzero(data == lead_byte)
            positions = positions[
                (data[positions + 1] >= 0x80) & (data[positions + 1] <= max_second_byte)
            ]
            word_mask[positions[:, None] + np.arange(length)] = False
        return cls(texts, data, word_mask)

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Count the words that start before each of the given positions in ``data``."""
        return (np.searchsorted(self._edges, positions) + 1) // 2

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """Each word's index into ``spellings``."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def spellings(self) -> list[bytes]:
        """The distinct words."""
        return self._dictionary.dictionary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def folded(self) -> list[str]:
        """The ``spellings`` as case-folded strings."""
        return (
            b"\n".join([*self.spellings, b""])
            .decode(errors="replace")
            .casefold()
            .split("\n")[:-1]
        )

    def numbered(self, vocabulary: Mapping[str, int]) -> np.ndarray:
        """Map each word to its id in a case-folded vocabulary, or to ``UNKNOWN`` if it is out of vocabulary."""
        return np.fromiter(map(vocabulary.get, self.folded, repeat(UNKNOWN)), np.int64)[
            self.codes
        ]

    def vocabulary(self) -> dict[str, int]:
        """Assign an id to each distinct case-folded word, in sorted order."""
        return {word: word_id for word_id, word in enumerate(sorted(set(self.folded)))}


def _join_texts(texts: Sequence[bytes]) -> bytes:
    return b"\n".join([b"", *texts, b""])


def find_known_ngrams(
    word_ids: np.ndarray, group_ids: np.ndarray, length: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and key of every n-gram of ``length`` in-vocabulary words within a single group.

    A key uses each word id plus one as a digit in ``base``, so keys of different n-gram lengths do not collide.
    """
    count = max(len(word_ids) - length + 1, 0)
    is_valid = group_ids[:count] == group_ids[length - 1 :][:count]
    for offset in range(length):
        is_valid &= word_ids[offset : offset + count] != UNKNOWN
    positions = np.flatnonzero(is_valid)
    keys = np.zeros(len(positions), np.int64)
    for offset in range(length):
        keys = keys * base + word_ids[positions + offset] + 1
    return positions, keys


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array. Return a mask of the keys found and their indices in the array."""
    indices = np.searchsorted(sorted_values, keys)
    found = (
        sorted_values.take(indices, mode="clip") == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )
    return found, indices[found]


def count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, and the count of each pair."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
