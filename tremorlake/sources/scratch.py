"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tremorlake.sources import files
from tremorlake.sources.parquet import write_parquet

# Streaming queries run on separate threads, and only one may create the application's scratch folder.
_FOLDER_LOCK = threading.Lock()
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(shared: str, application_id: str) -> str:
    return f"{shared}/tremorlake-{application_id}-{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on application exit."""
    with _FOLDER_LOCK:
        app_folder = _get_application_folder(
            get_checkpoint_dir(spark), spark.sparkContext.applicationId
        )
        if not files.exists(spark, app_folder):
            files.make_temp_folder(spark, app_folder)
    return f"{_SCOPE.get() or app_folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the ``with`` block on exit, so long-running jobs don't accumulate it."""
    scope_folder = new_scratch_path(spark, "scope")
    files.claim_path(spark, scope_folder)
    token = _SCOPE.set(scope_folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        files.remove_if_claimed(spark, scope_folder)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage.

    Spark has accurate size statistics for the result, so it is broadcast only if it is actually small.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_count(
    rows: DataFrame, label: str = "step"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    return write_with_count(rows, new_scratch_path(rows.sparkSession, label))


def write_with_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a new Parquet folder and return the DataFrame read back from it, along with its row count."""
    observation = Observation()
    written_df = write_parquet(
        rows.observe(observation, count("*").alias("rows")), path
    )
    return written_df, get_observed_metrics(observation, rows=0)["rows"]


def get_observed_metrics(observation: Observation, **defaults: Any) -> dict[str, Any]:
    """Return the observed metrics, or ``defaults`` if Spark skipped the observation because its input was empty."""
    return observation.get if observation._jo.getRow().size() else defaults


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block so multiple writes can reuse it. Lost blocks are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
