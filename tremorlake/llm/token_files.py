"""Store token ids in seekable Zstandard files, with one frame per document for random access.

A frame contains little-endian token ids of 2 or 4 bytes, depending on vocabulary size. File metadata is one byte for
that width, followed by the doc_ids as little-endian 64-bit integers. Documents with a null doc_id come first.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, least, lit, log2

from tremorlake.llm import file_sets
from tremorlake.llm.encoding import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from tremorlake.llm.seekable import FrameReader, FrameWriter
from tremorlake.llm.tasks import (
    RUN_BYTES,
    Batches,
    split_batches_by_size,
    doc_id_as_long,
    iter_equal_runs,
    map_batches,
    row_key,
    utf8_bytes,
)
from tremorlake.sources.scratch import materialize

_WRITTEN_FILES_SCHEMA = "file string, file_bytes long, documents long, tokens long, first_doc_id long, last_doc_id long"
_MANIFEST_SCHEMA = f"{_WRITTEN_FILES_SCHEMA}, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    file_bytes: int = file_sets.TARGET_FILE_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the token ids in ascending doc_id order.

    Returns the manifest: one row per file, with its doc_id range and global token offset. A file is closed once
    it reaches ``file_bytes``. Null text is treated as empty and produces only ``end_id``. Null doc_ids sort first,
    and rows with the same doc_id are all written, ordered by text hash. An empty corpus produces a file set with
    no files. Other columns are ignored. The texts are shuffled once.
    """
    spark = docs.sparkSession
    folder = file_sets.create_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    rows = docs.select(doc_id_as_long(), utf8_bytes(), row_key())
    sorted_docs = (
        rows.repartitionByRange("doc_id", "row_key")
        .sortWithinPartitions("doc_id", "row_key")
        .drop("row_key")
    )
    written_files = map_batches(
        sorted_docs,
        lambda batches: _write_files(batches, encoder.value, folder, file_bytes),
        _WRITTEN_FILES_SCHEMA,
    )
    # The unpartitioned window sees only one row per file, and file names sort in the same order as their contents.
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    return file_sets.write_manifest(
        materialize(written_files, "token-files").withColumn("start", token_offset),
        folder,
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read the doc_id, global token offset (``start``), ``n_tokens`` and ``token_ids`` of each stored document.

    ``token_ids`` contains little-endian unsigned 32-bit integers. If ``requested_ids`` is given, only the frames
    for its doc_id values are fetched; null, unknown and duplicate values add no rows. A corrupt frame raises
    ``CorruptFileError``.
    """
    manifest = file_sets.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    if requested_ids is None:
        return map_batches(
            file_sets.repartition_by_file_size(manifest).select("path", "start"),
            _read_whole_files,
            _DOCUMENTS_SCHEMA,
        )
    requests = _match_ids_to_files(
        requested_ids.select(doc_id_as_long()).distinct(), manifest
    )
    return map_batches(
        requests.repartition("path").sortWithinPartitions("path", "doc_id"),
        _read_selected_documents,
        _DOCUMENTS_SCHEMA,
    )


def _match_ids_to_files(doc_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Range-join doc_ids to the files that cover them, using an equi-join on bins about as wide as each range."""
    span = col("last_doc_id").cast("decimal(20)") - col("first_doc_id") + 1
    ranges = manifest.where(span.isNotNull()).withColumn(
        "shift", least(ceil(log2(span)), lit(63)).cast("int")
    )
    shifts = [row.shift for row in ranges.select("shift").distinct().collect()]
    binned_ranges = ranges.withColumn(
        "cell", expr("explode(sequence(first_doc_id >> shift, last_doc_id >> shift))")
    )
    return (
        doc_ids.withColumn("shift", explode(lit(shifts).cast("array<int>")))
        .withColumn("cell", expr("doc_id >> shift"))
        .join(binned_ranges, ["shift", "cell"])
        .where(col("doc_id").between(col("first_doc_id"), col("last_doc_id")))
        .select("path", "start", "doc_id")
    )


def _encode_documents(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches_by_size(batches):
        yield from zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
        )


def _write_files(
    batches: Batches, encoder: Encoder, folder: str, file_bytes: int
) -> Batches:
    encoded_docs = _encode_documents(batches, encoder)
    for file_index, first_doc in enumerate(encoded_docs):
        file_name = file_sets.attempt_file_name(file_index, ".tokens.zst")
        doc_ids, doc_count, token_count = array("q"), 0, 0
        with file_sets.open_output(f"{folder}/{file_name}") as stream:
            writer = FrameWriter(stream)
            for doc_id, token_ids in chain([first_doc], encoded_docs):
                writer.add(token_ids.astype(f"<u{encoder.id_bytes}").tobytes())
                doc_count, token_count = doc_count + 1, token_count + len(token_ids)
                if doc_id is not None:
                    doc_ids.append(doc_id)
                if writer.size >= file_bytes:
                    break
            writer.finish(
                bytes([encoder.id_bytes]) + np.array(doc_ids, "<i8").tobytes()
            )
        file_stats = (
            writer.size,
            doc_count,
            token_count,
            min(doc_ids, default=None),
            max(doc_ids, default=None),
        )
        columns = [
            pa.array([file_name]),
            *(pa.array([value], pa.int64()) for value in file_stats),
        ]
        yield pa.record_batch(
            columns,
            [
                "file",
                "file_bytes",
                "documents",
                "tokens",
                "first_doc_id",
                "last_doc_id",
            ],
        )


def _read_whole_files(batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            yield from _read_file(row["path"], row["start"], None)


def _read_selected_documents(batches: Batches) -> Batches:
    for batch in batches:
        token_offsets = batch["start"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        for start, stop in iter_equal_runs(token_offsets):
            yield from _read_file(
                batch["path"][start].as_py(), token_offsets[start], doc_ids[start:stop]
            )


def _read_file(
    path: str, base_offset: int, requested_ids: np.ndarray | None
) -> Batches:
    with file_sets.open_input(path) as file:
        reader = FrameReader(file)
        metadata = reader.metadata()
        id_bytes = metadata[0]
        non_null_ids = np.frombuffer(metadata[1:], "<i8")
        token_counts = reader.sizes // id_bytes
        token_offsets = base_offset + np.cumsum(token_counts) - token_counts
        null_count = len(token_counts) - len(non_null_ids)
        doc_ids = pa.concat_arrays(
            [pa.nulls(null_count, pa.int64()), pa.array(non_null_ids)]
        )
        selected = (
            np.arange(len(token_counts))
            if requested_ids is None
            else null_count + np.flatnonzero(np.isin(non_null_ids, requested_ids))
        )
        for start, stop in iter_equal_runs(
            np.cumsum(token_counts[selected]) * TOKEN_ID_DTYPE.itemsize // RUN_BYTES
        ):
            indices = selected[start:stop]
            token_ids = [
                np.frombuffer(frame, f"<u{id_bytes}").astype(TOKEN_ID_DTYPE).tobytes()
                for frame in reader.frames(indices)
            ]
            columns = [
                doc_ids.take(indices),
                token_offsets[indices],
                token_counts[indices],
                pa.array(token_ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
