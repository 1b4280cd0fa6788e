"""Helpers for running this package's vectorized code in Spark tasks, on size-bounded batches of whole texts."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from tremorlake.sources import files
from tremorlake.sources.scratch import new_scratch_path

# Target bytes of text per batch. Texts are never split, so a batch can exceed this by up to one text.
RUN_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the library to the executors via the shared scratch directory, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def utf8_bytes(name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name and treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def doc_id_as_long() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with null or duplicate ids."""
    return xxhash64(doc_id_as_long(), utf8_bytes()).alias("row_key")


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def _text_batch_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return iter_equal_runs((np.cumsum(sizes) - sizes) // RUN_BYTES)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches so that the binary ``column`` of each holds at most roughly ``RUN_BYTES``."""
    for batch in batches:
        for start, stop in _text_batch_ranges(batch[column]):
            yield batch[start:stop]


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after shipping this package to the executors."""

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        # An idle worker would otherwise keep Arrow's buffers, while later stages need the executor's memory.
        pa.default_memory_pool().release_unused()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run_task, schema)


def map_text_column(
    spark: SparkSession, compute: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF, one size-bounded batch at a time."""

    def compute_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[start:stop].to_pylist())
                for start, stop in _text_batch_ranges(texts)
            ]
        )

    ship_package(spark)
    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(compute_in_batches, result_type).asNondeterministic()(utf8_bytes())
