"""Tests for the array representation of tokenized text batches, checked against regular expressions."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorlake.llm import tasks
from tremorlake.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(st.text("aB9 \t\n\x0b.-É日—«。 ", max_size=12), max_size=5)


def decode_words(tokenized: TokenizedTexts, vocabulary: list) -> list[list]:
    return [
        [vocabulary[code] for code in tokenized.codes[start:stop]]
        for start, stop in pairwise(tokenized.offsets)
    ]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_whitespace_tokenization_matches_bytes_split(texts):
    encoded = [text.encode() for text in texts]
    tokenized = TokenizedTexts.between_spaces(encoded)
    assert decode_words(tokenized, tokenized.spellings) == [
        text.split() for text in encoded
    ]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_alphanumeric_tokenization_ignores_unicode_case_and_punctuation(texts):
    tokenized = TokenizedTexts.alphanumeric([text.encode() for text in texts])
    assert decode_words(tokenized, tokenized.folded) == [
        re.findall(r"\w+", text.casefold()) for text in texts
    ]


def test_tokenizes_invalid_utf8():
    assert TokenizedTexts.alphanumeric([b"a\xff b \xe2", b"\xc2"]).counts.tolist() == [
        3,
        1,
    ]


def test_batches_are_split_by_size_at_text_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "RUN_BYTES", 10)
    batch = pa.record_batch(
        {"text": [b"aaaa", b"", b"b" * 25, b"cc", b"dddddddd", b"e"]}
    )
    sub_batches = [
        sub_batch["text"].to_pylist()
        for sub_batch in tasks.split_batches_by_size([batch, batch[:0]])
    ]
    assert sub_batches == [[b"aaaa", b"", b"b" * 25], [b"cc"], [b"dddddddd", b"e"]]
