"""Text encoding with a pretrained tokenizer inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tremorlake.llm.words import TokenizedTexts

# Token IDs are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 690_000
_WORDS_PER_CALL = 256
_SEPARATOR = b" \x01 "

# Tokenizer pipeline steps that discard all whitespace and never operate across it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder to all executors. Its size depends on the vocabulary, and workers reuse it across tasks."""
    return spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), eos_id)
    )


def _detach_punctuation(text: bytes) -> bytes:
    """Insert a space between a letter and a period or comma. The pre-tokenizer splits there anyway, and cache hits rise."""
    return re.sub(rb",(?<=[a-z],)", b" ,", re.sub(rb"\.(?<=[a-z]\.)", b" .", text))


class Encoder:
    """Encodes each text to the same IDs as the tokenizers library without special tokens, followed by ``eos_id``.

    If the tokenizer processes words independently, each distinct word is encoded once and cached, which is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self, tokenizer_json: str, eos_id: int, max_cached_words: int = MAX_CACHED_WORDS
    ):
        self._definition = tokenizer_json
        self._end = np.array([eos_id], TOKEN_ID_DTYPE)
        self._max_cached_words = max_cached_words
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether encoding a text is equivalent to concatenating the encodings of its words."""
        config = json.loads(self._definition)
        return (
            (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers", [])[:1]
            == [_WORDWISE_PRE_TOKENIZER]
            and all(
                step["type"] == "ByteLevel"
                for step in config["pre_tokenizer"]["pretokenizers"][1:]
            )
            and not any(
                re.search(r"[\s.,]", token["content"])
                for token in config.get("added_tokens", ())
            )
            and not config["model"].get("dropout")
        )

    @cached_property
    def id_bytes(self) -> int:
        """The number of bytes needed to store the largest token ID: 2 or 4."""
        return (
            2 if max(*self._tokenizer.get_vocab().values(), self._end[0]) < 2**16 else 4
        )

    @cached_property
    def _separator_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text. Invalid UTF-8 is decoded as the replacement character."""
        if not self.is_wordwise:
            return [np.concatenate([self._ids(text), self._end]) for text in texts]
        words = TokenizedTexts.between_spaces(
            [_detach_punctuation(text) for text in texts]
        )
        encoded = pa.array(self._packed_ids(words.spellings), pa.large_binary()).take(
            words.codes
        )
        _, offsets, ids = encoded.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[words.offsets] // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(ids, TOKEN_ID_DTYPE, bounds[-1])
        return [
            np.concatenate([ids[start:stop], self._end])
            for start, stop in pairwise(bounds.tolist())
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(packed) if ids is None], _WORDS_PER_CALL
        ):
            for i, ids in zip(
                miss_indices, self._encode_words([words[i] for i in miss_indices])
            ):
                packed[i] = self._known[words[i]] = ids
        # Evict the newest cache entries first, because frequent words tend to be seen early.
        if len(self._known) > self._max_cached_words:
            while len(self._known) > self._max_cached_words * 0.9:
                self._known.popitem()
        return packed

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one tokenizer call, using a rare single-token separator to split the resulting IDs."""
        ids = self._ids(_SEPARATOR.join(words))
        sep_indices = np.flatnonzero(ids[:, None] == self._separator_ids)
        if len(self._separator_ids) != 1 or len(sep_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        width = TOKEN_ID_DTYPE.itemsize
        return [
            packed[prev_sep + width : stop]
            for prev_sep, stop in pairwise(
                [-width, *(sep_indices * width).tolist(), None]
            )
        ]
