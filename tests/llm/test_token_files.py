"""Tests for encoding and seekable token files, checked against the tokenizers library and a standard zstandard decoder."""

import io
import struct

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_records,
    edge_case_rows,
    prose,
    table,
    token_ids,
    with_conflicting_columns,
)
from tests.samples import rows
from tremorlake.llm.encoding import Encoder, get_tokenizer_path
from tremorlake.llm.queries import TOKENIZER_FILENAME
from tremorlake.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tremorlake.llm.token_files import read_token_files, write_token_files

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "\x01",
    "'",
    "s",
    "ll",
    "Σ",
    "İ",
    "e",
    "́",
    "7",
    ".",
    ",",
    "!",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


def make_encoder(name: str, **options) -> Encoder:
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        return Encoder(file.read(), 2, **options)


@pytest.fixture(scope="module")
def forgetful_encoder() -> Encoder:
    return make_encoder(TOKENIZER_FILENAME, max_cached_words=50)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    assert forgetful_encoder.is_wordwise
    encoded = forgetful_encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [token_ids(text, 2) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    name = "byte_bpe_50k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = make_encoder(name).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        token_ids(text, 2, name) for text in texts
    ]


class ReadCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def make_seekable_file(contents: list[bytes]) -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in contents:
        writer.add(content)
    writer.finish(b"about")
    return stream.getvalue()


def test_reads_only_requested_frames():
    contents = [b"", *(prose(seed, 400).encode() for seed in range(200))]
    compressed = make_seekable_file(contents)
    assert zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    ).read() == b"".join(contents)
    file = ReadCountingFile(compressed)
    reader = FrameReader(file)
    assert reader.metadata() == b"about"
    assert list(reader.frames(np.array([0, 1, 150, 7]))) == [
        contents[index] for index in (0, 1, 150, 7)
    ]
    assert file.bytes_read < len(compressed) / 20


def test_corruption_is_detected_and_isolated_to_one_frame():
    # The second frame is stored uncompressed, so one of its bytes can be corrupted directly.
    file_data = make_seekable_file([b"first", b"second", b"third"])
    reader = FrameReader(io.BytesIO(file_data.replace(b"second", b"secund")))
    assert list(reader.frames(np.array([0, 2]))) == [b"first", b"third"]
    with pytest.raises(CorruptFileError, match="frame 1 fails its checksum"):
        list(reader.frames(np.array([1])))
    for truncated in (file_data[:-1], file_data[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["2-byte ids", "4-byte ids"])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, setting, end_id):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [
        *((seed * 37 % 101, prose(seed, 5 * seed)) for seed in range(100)),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        table(spark, records), "start", "token_ids"
    ).repartition(3)
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(TOKENIZER_FILENAME),
        end_id,
        file_bytes=5000,
    )
    assert manifest_df.count() > 8

    stored_rows = rows(
        read_token_files(spark, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "token_ids",
    )
    expected = [(doc_id, token_ids(text, end_id)) for doc_id, text in records]
    assert sort_records(row[1:] for row in stored_rows) == sort_records(
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, ids in expected
    )
    offsets, doc_ids, token_counts, _ = map(list, zip(*stored_rows))
    assert offsets == np.cumsum([0, *token_counts[:-1]]).tolist()
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    requested_ids = [5, 5, 77, 901, 555, None, -(2**63), 2**63 - 1]
    fetched_df = read_token_files(
        spark, str(tmp_path), table(spark, [(doc_id,) for doc_id in requested_ids])
    )
    expected_subset = [
        row for row in stored_rows if row[1] is not None and row[1] in requested_ids
    ]
    assert (
        rows(fetched_df, "start", "doc_id", "n_tokens", "token_ids") == expected_subset
    )


def test_empty_corpus_produces_empty_dataset(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER_FILENAME), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path), table(spark, [(1,)])).isEmpty()
