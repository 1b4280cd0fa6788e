"""Sets of binary files written directly by Spark tasks, with a manifest that lists the committed files.

Each task attempt writes to unique file names and reports them. The manifest is written through Spark's commit
protocol, which commits one attempt per task. A lost executor or speculative attempt may therefore leave orphan
files behind, but the set never contains a partial or duplicate file, and no file is renamed or overwritten.
"""

from __future__ import annotations

import math
import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit
from pyspark.sql.types import StructType

from tremorlake.sources import files
from tremorlake.sources.parquet import read_parquet, write_parquet

TARGET_FILE_BYTES = 256 * 2**20
_BUFFER_BYTES = 2**20
_BYTES_PER_READER = 16 * 2**20
_MANIFEST_DIR = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raises if it already contains a manifest."""
    if files.exists(spark, f"{folder}/{_MANIFEST_DIR}"):
        raise FileExistsError(f"{folder} already holds a set of files")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def write_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Commit a file set by writing one row per ``file``, with its ``file_bytes``, and return the stored manifest."""
    return write_parquet(manifest_df, f"{folder}/{_MANIFEST_DIR}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a file set's manifest and add each file's fully qualified ``path``."""
    manifest_df = read_parquet(
        spark, f"{folder}/{_MANIFEST_DIR}", StructType.fromDDL(schema)
    )
    return manifest_df.withColumn(
        "path", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def repartition_by_file_size(manifest_df: DataFrame) -> DataFrame:
    """Repartition a file listing, scaling the number of partitions with its total ``file_bytes``."""
    num_files, total_bytes = manifest_df.agg(count("*"), F.sum("file_bytes")).first()
    target_partitions = max(
        manifest_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _BYTES_PER_READER),
    )
    return manifest_df.repartitionByRange(
        max(min(num_files, target_partitions), 1), "path"
    )


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Generate a file name that is unique to the current task attempt."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def open_output(path: str) -> pa.NativeFile:
    """Open a new file for sequential writing from a task."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reading from a task."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to an Arrow filesystem and a path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(fs_path)}"
    )
