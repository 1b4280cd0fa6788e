"""Language-agnostic quality statistics that separate prose from boilerplate, spam and noise, computed per batch."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from tremorlake.llm.words import TokenizedTexts, count_distinct_pairs

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "white_space": string.whitespace.encode(),
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "other_marks": b"\"'()+-/=@[\\]^_`{}~",
}
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

_SHORT_WORD, _LONG_WORD = 3, 20
_PHRASE_WORDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Return finite statistics for each full text, keyed by name.

    Most are fractions of the text's bytes, words or lines, and are 0 when the denominator is 0.
    """
    sizes = np.array([len(text) for text in texts])
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_fractions = (
        histograms.reshape(-1, 256) @ _CLASS_OF_BYTE / np.maximum(sizes, 1)[:, None]
    )

    words = TokenizedTexts.between_spaces(texts)
    text_ids = words.text_of
    codes = words.codes
    lengths = words.ends - words.starts
    word_counts = np.maximum(words.counts, 1)

    def mean_per_word(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(texts)) / word_counts

    distinct_word_text_ids, _, frequencies = count_distinct_pairs(text_ids, codes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_word_text_ids, frequencies)
    repeats_previous = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])

    lines_by_text = [[line for line in text.split(b"\n") if line] for text in texts]
    line_counts = np.array([max(len(lines), 1) for lines in lines_by_text])
    return {
        "bytes": sizes,
        "words": words.counts,
        **dict(zip(_BYTE_CLASSES, byte_fractions.T)),
        "mean_word_bytes": mean_per_word(text_ids, lengths),
        "short_words": mean_per_word(text_ids, lengths <= _SHORT_WORD),
        "long_words": mean_per_word(text_ids[lengths >= _LONG_WORD]),
        "distinct_words": mean_per_word(distinct_word_text_ids),
        "commonest_word": max_frequencies / word_counts,
        "stuttered_words": mean_per_word(text_ids[1:][repeats_previous]),
        "repeated_phrases": _count_repeated_phrases(words) / word_counts,
        "words_per_line": words.counts / line_counts,
        "repeated_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        )
        / line_counts,
    }


def _count_repeated_phrases(words: TokenizedTexts) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one, comparing them by 64-bit hash."""
    count = max(len(words.codes) - _PHRASE_WORDS + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(_PHRASE_WORDS):
        hashes = (
            hashes + words.codes[offset : offset + count].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    ngram_counts = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    sorted_hashes = (
        np.sort(hashes[start : start + n])
        for start, n in zip(words.offsets.tolist(), ngram_counts.tolist())
    )
    return np.array(
        [
            np.count_nonzero(text_hashes[1:] == text_hashes[:-1])
            for text_hashes in sorted_hashes
        ]
    )
