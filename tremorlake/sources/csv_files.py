"""Read folders of delivered CSV files as numbered lines. Large files are split across tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
)

from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.sources.files import list_hidden_files
from tremorlake.sources.scratch import cached

# Marker, metadata and checksum files that Hadoop and Spark write alongside data files.
_MARKER_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)$"
)
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)

# Maximum concurrent file writers per task. Tasks average an eighth of this to allow for hash partitioning skew.
_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def parse_file_id(path: Column) -> Column:
    """Parse a file's arrival sequence number from its ``file_id=N`` folder, or else the only number in its name.

    Files without a number sort first, and ties are broken by path. The path is a URI, so percent-escapes are ignored.
    """
    path = regexp_replace(path, "%[0-9A-Fa-f]{2}", "_")
    id_from_folder = regexp_extract(path, r"/file_id=(-?\d+)/[^/]*$", 1).try_cast(
        "long"
    )
    id_from_name = regexp_extract(path, r"/[^/\d]*(\d+)[^/\d]*$", 1).try_cast("long")
    return coalesce(id_from_folder, id_from_name)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and split start offset to each line of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def scan_folder(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the lines of a file, or recursively of all files in a folder. Fails fast if the path does not exist."""
    return add_file_metadata(
        spark.read.text(path, recursiveFileLookup=True, lineSep=line_sep)
    )


def find_unread_files(
    spark: SparkSession, path: str, located: DataFrame, read_files_df: DataFrame
) -> DataFrame:
    """Return ``source_file`` and ``reason`` for each file under a scanned path that is not in ``read_files_df``."""

    def normalize_uri(column_name: str) -> Column:
        return regexp_replace(column_name, r"^(\w+):///", "$1:/")

    visible_files = dict.fromkeys(located.inputFiles(), "empty file")
    hidden_files = {
        uri: "name starts with _ or a dot"
        for uri in list_hidden_files(spark, path)
        if not _MARKER_FILE_PATTERN.search(uri)
    }
    columns = (
        pa.array(list(values), pa.string())
        for values in (
            visible_files | hidden_files,
            (visible_files | hidden_files).values(),
        )
    )
    listing_df = spark.createDataFrame(pa.table(list(columns), ["listed", "reason"]))
    return listing_df.join(
        read_files_df,
        normalize_uri("listed") == normalize_uri("source_file"),
        "left_anti",
    ).toDF("source_file", "reason")


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``find_unread_files`` on a single folder listing, whose scan skips empty files. No content is read."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return find_unread_files(
        spark,
        folder,
        listing_df,
        listing_df.selectExpr("_metadata.file_path AS source_file"),
    )


@contextmanager
def numbered_lines(located: DataFrame) -> Iterator[DataFrame]:
    """Yield (source_file, line_no, line_text) with 1-based line numbers per file, without shuffling the lines.

    Each split is read in order, so a line number is the position within the split plus the line counts of the
    preceding splits. Caching the scan also keeps its splits stable when executors are added or removed. Splits that
    don't fit in memory are re-read from their source files, so a large delivery never spills to executor disks.
    """
    with cached(
        located.withColumn("position", monotonically_increasing_id()), _IN_MEMORY
    ) as lines_df:
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("source_file").orderBy("split_start")
        )
        split_offsets_df = (
            lines_df.groupBy("source_file", "split_start")
            .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
            .select(
                "source_file",
                "split_start",
                (cumulative_lines - col("last_position")).alias("offset"),
            )
        )
        joined_df = measure(split_offsets_df, BROADCAST_KEYS).join_to(
            lines_df, ["source_file", "split_start"]
        )
        yield joined_df.selectExpr(
            "source_file", "position + offset AS line_no", "line_text"
        )


def write_file_per_value(
    df: DataFrame, partition_column: str, folder: str, **options: str | bool
) -> None:
    """Write a new folder with one CSV file per value of ``partition_column``, passing ``options`` to the writer.

    By default, Spark sorts each task's rows by output file. Concurrent writers avoid the sort by keeping the files
    open and streaming rows into them, so task memory does not depend on file size.
    """
    spark = df.sparkSession
    num_files = df.select(partition_column).distinct().count()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(8 * num_files / _OPEN_FILES)
    )
    writer = (
        df.repartition(num_partitions, partition_column)
        .write.partitionBy(partition_column)
        .options(maxRecordsPerFile=0, **options)
    )
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        writer.csv(folder)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Reconstruct the delivered files from archived lines (file_id, line_no, line_text)."""
    (
        archive_df.repartition(
            archive_df.sparkSession.sparkContext.defaultParallelism, "file_id"
        )
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder)
    )
