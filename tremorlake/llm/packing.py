"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
)

from tremorlake.llm import bin_completion
from tremorlake.llm.encoding import Encoder, broadcast_encoder
from tremorlake.llm.tasks import (
    Batches,
    split_batches_by_size,
    doc_id_as_long,
    map_batches,
    row_key,
    utf8_bytes,
)

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_POOL = 8192

_PACKED_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
_PACKED_ARROW_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int64(),
    pa.int64(),
    pa.binary(),
    pa.int64(),
    pa.int64(),
)
_PIECES_PER_BATCH = 1024
# Each pool gets its own task up to this limit. Beyond it, each task packs several pools sequentially.
_MAX_TASKS = 200_000


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    pool_documents: int = DOCUMENTS_PER_POOL,
    max_steps: int = bin_completion.MAX_STEPS,
) -> DataFrame:
    """Pack documents and return one row per ``piece``, with its ``token_ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as the token ids of its full text followed by ``end_id``, stored as little-endian
    unsigned 32-bit integers. Only documents longer than ``sequence_tokens`` are split, into full-length pieces and
    a remainder. ``start`` is the piece's token offset in the document, and ``offset`` its offset in the sequence.

    Documents are hash-partitioned by id and text into pools of about ``pool_documents``, so every pool has the
    corpus's length distribution and the result is independent of the input partitioning. Each pool is packed with
    bin completion, which is never worse than best-fit decreasing. ``max_steps`` limits the search only; every
    piece is always packed.

    Null text is treated as empty and encodes to just the end id. Duplicate rows and null ids are all packed, an
    empty corpus returns no rows, and other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def generate_packed_rows(batches: Batches) -> Iterator[tuple]:
        for pool, pool_pieces in groupby(
            _tokenize_and_split(batches, encoder.value, sequence_tokens),
            key=lambda pair: pair[0],
        ):
            sequences = _generate_sequences(
                (piece for _, piece in pool_pieces),
                sequence_tokens,
                2 * pool_documents,
                max_steps,
            )
            for sequence_id, sequence in enumerate(sequences, pool << 32):
                offset = 0
                for piece in sequence:
                    yield *piece, sequence_id, offset
                    offset += piece.length

    def pack_pools(batches: Batches) -> Batches:
        for packed_rows in batched(generate_packed_rows(batches), _PIECES_PER_BATCH):
            columns = list(map(pa.array, zip(*packed_rows), _PACKED_ARROW_TYPES))
            yield pa.record_batch(columns, [*_Piece._fields, "sequence_id", "offset"])

    num_pools = max(math.ceil(docs.count() / pool_documents), 1)
    num_tasks = min(num_pools, _MAX_TASKS)
    rows = docs.select(doc_id_as_long(), utf8_bytes(), row_key()).withColumn(
        "pool", pmod("row_key", lit(num_pools))
    )
    partitioned = rows.repartitionById(num_tasks, (col("pool") % num_tasks).cast("int"))
    return map_batches(
        partitioned.sortWithinPartitions("pool", "doc_id", "row_key").drop("row_key"),
        pack_pools,
        _PACKED_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    members = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "members"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            aggregate(
                "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batches: Batches, encoder: Encoder, capacity: int
) -> Iterator[tuple[int, _Piece]]:
    for batch in split_batches_by_size(batches):
        encoded = encoder.encode(batch["text"].to_pylist())
        for pool, doc_id, ids in zip(
            batch["pool"].to_pylist(), batch["doc_id"].to_pylist(), encoded
        ):
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece_ids = ids[start : start + capacity]
                yield pool, _Piece(
                    doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()
                )


def _generate_sequences(
    pieces: Iterable[_Piece], capacity: int, max_buffered: int, max_steps: int
) -> Iterator[list[_Piece]]:
    """Yield full-length pieces directly and pack the rest, in several batches if duplicate rows inflate the pool."""
    buffer = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        buffer.append(piece)
        if len(buffer) == max_buffered:
            yield from _pack_pieces(buffer, capacity, max_steps)
            buffer = []
    yield from _pack_pieces(buffer, capacity, max_steps)


def _pack_pieces(
    pieces: list[_Piece], capacity: int, max_steps: int
) -> Iterator[list[_Piece]]:
    by_length = defaultdict(list)
    for piece in reversed(pieces):
        by_length[piece.length].append(piece)
    for lengths in bin_completion.pack(
        [piece.length for piece in pieces], capacity, max_steps
    ).bins:
        yield [by_length[length].pop() for length in lengths]
