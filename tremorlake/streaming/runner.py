"""File stream sources and helpers for running checkpointed streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tremorlake.schemas import REPORTS
from tremorlake.sources import files
from tremorlake.sources.csv_files import add_file_metadata
from tremorlake.sources.scratch import scratch_scope
from tremorlake.sources.tables import KeyedTable

# Approximate micro-batch size when processing a backlog, unless files_per_batch is set.
BYTES_PER_BATCH = 256 * 2**30

# Number of previous table versions a stream retains for in-flight readers.
RETAINED_VERSIONS = 20

# Applied unless already set on the session. Reports arrive up to twenty years late and must still count exactly
# once, so no watermark can expire state; RocksDB keeps it on disk instead of in the executors' heaps.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def _build_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataStreamReader:
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_report_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from a single Parquet file or from Parquet files arriving in a folder."""
    # Spark's file source only accepts folders and globs, so wrap the name in a glob that matches only itself.
    parent, _, name = files.escape_glob(files.qualify_path(spark, path)).rpartition("/")
    return (
        _build_stream_reader(spark, path, files_per_batch)
        .schema(REPORTS)
        .parquet(f"{parent}/{{{name}}}")
    )


def read_csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV files arriving in a folder. Each file must arrive complete and with a unique name."""
    return add_file_metadata(
        _build_stream_reader(spark, folder, files_per_batch).text(
            folder, recursiveFileLookup=True
        )
    )


def foreach_batch_with_cleanup(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    *tables: KeyedTable,
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to delete scratch files and expire old table versions, so it can run indefinitely."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)
        for table in (
            tables if batch_id % RETAINED_VERSIONS == RETAINED_VERSIONS - 1 else ()
        ):
            table.expire(RETAINED_VERSIONS)

    return stream.writeStream.foreachBatch(process_and_clean_up)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads its output.

    Each checkpoint folder must be dedicated to one job and its outputs. A job stopped at any point
    resumes from its checkpoint without data loss or duplicates.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _temporary_conf_defaults(self.spark, STREAM_DEFAULTS):
            return (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, checkpoint: str) -> DataFrame:
        """Process all input that arrived since the last run, then stop and return the stored result."""
        self.start(checkpoint).awaitTermination()
        return self.result()
