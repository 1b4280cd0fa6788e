"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Paths created by this run. No other paths are ever deleted.
_OWN_PATHS: set[str] = set()


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration. Cached, as a JVM class lookup is slower than most file I/O."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (qualify_path(spark, path).rstrip("/") + "/" for path in (first, second)),
        key=len,
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def claim_path(spark: SparkSession, path: str) -> None:
    """Register a path as owned by this run before creating it, failing if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    _OWN_PATHS.add(path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    claim_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_bytes(spark, temp_path, text.encode())
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(_resolve_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def remove_if_claimed(spark: SparkSession, path: str) -> bool:
    """Recursively delete a path if this run claimed it, and return whether it was claimed."""
    if path not in _OWN_PATHS:
        return False
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
    _OWN_PATHS.remove(path)
    return True


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern under ``folder``, relative to that folder."""
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString()
        for status in _glob_status(spark, f"{escape_glob(folder)}/{pattern}")
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the URIs under a folder that Spark's readers skip because their names start with _ or a dot."""
    hidden_uris, parent_glob = [], escape_glob(folder)
    while _glob_status(spark, f"{parent_glob}/*"):
        hidden_uris += [
            status.getPath().toUri().toString()
            for status in _glob_status(spark, f"{parent_glob}/[_.]*")
        ]
        parent_glob += "/[!_.]*"
    return hidden_uris


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()
