"""Roll back a bad load from the silver and gold tables, as if the daily job had never applied it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from tremorlake import schemas
from tremorlake.functions.times import time_literal
from tremorlake.operators.bitmaps import filter_by_keys
from tremorlake.operators.joins import BROADCAST_KEYS, SizedFrame, measure
from tremorlake.plans.gold import load_gold
from tremorlake.plans.layers import DEFAULT_NAMES, TableNames, silver_table
from tremorlake.plans.refresh import (
    JOURNAL,
    WITHDRAWN,
    finish_started,
    journal_folder,
    ledger_table,
)
from tremorlake.sources.files import escape_glob
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import KeyedTable

SUPERSEDED = "superseded"
RESTORED = "restored"
DELETED = "deleted"


def roll_back_delivery(
    spark: SparkSession, load_time: datetime, names: TableNames = DEFAULT_NAMES
) -> DataFrame:
    """Roll back the rows loaded with one ingest_timestamp, and return each id in that load with an ``outcome``.

    Ids that a later delivery also wrote are superseded and left unchanged. All others are restored to their previous
    version, or deleted if the load inserted them. The ledger prevents the load from being reapplied, and the rollback
    is idempotent. Raises ``ExpiredVersionError`` if silver no longer retains the version the load was applied to,
    and ``LookupError`` if the load time is not in the ledger.
    """
    silver = silver_table(spark, names.silver)
    ledger = ledger_table(spark, names)
    finish_started(silver, ledger, names)
    entries = materialize(ledger.read(), "ledger")
    is_target_load = col("ingest_timestamp").eqNullSafe(time_literal(load_time))
    if (target_entry := entries.where(is_target_load).first()) is None:
        raise LookupError(f"nothing was loaded at {load_time}")

    plan, ids = _plan_rollback(silver, entries, target_entry, is_target_load)
    if target_entry.status == WITHDRAWN or ids.is_empty:
        return materialize(plan.select("id", "outcome"), "withdrawal")

    # Skip rows that another job has modified since the load, so its changes are not overwritten.
    current = silver.lookup(ids, since=target_entry.silver_version).select(
        "id", _event_struct().alias("present")
    )
    compared = plan.join(current, "id", "left").selectExpr(
        "id", "outcome", "heir", "present <=> withdrawn AS is_due"
    )
    plan = materialize(compared, "withdrawal")
    to_revert = plan.where("is_due")
    restored = to_revert.where(col("outcome") == RESTORED).select("heir.*")
    silver.upsert(restored, deleted=to_revert.where(col("outcome") == DELETED))
    load_gold(spark, names)
    ledger_updates = {
        "status": lit(WITHDRAWN),
        "withdrawn_at": lit(silver.log.latest().version),
    }
    ledger.upsert(entries.where(is_target_load).withColumns(ledger_updates))
    return plan.select("id", "outcome")


def _event_struct() -> Column:
    return struct(*schemas.SILVER.names)


def _find_last_clean_version(entries: DataFrame, target_entry: Row) -> int:
    """Return the latest silver version with no rows from the target load or from any rolled-back load."""
    version = target_entry.silver_version
    for entry in (
        entries.where(col("status") == WITHDRAWN)
        .orderBy(desc("withdrawn_at"))
        .toLocalIterator()
    ):
        if entry.withdrawn_at > version:
            version = min(version, entry.silver_version)
    return version


def _plan_rollback(
    silver: KeyedTable, entries: DataFrame, target_entry: Row, is_target_load: Column
) -> tuple[DataFrame, SizedFrame]:
    """Return the rollback plan and the distinct ids in the target load.

    For each id, the plan holds the row the load wrote (``withdrawn``), its replacement (``heir``) and the outcome.
    """
    clean_version = _find_last_clean_version(entries, target_entry)
    runs = (
        entries.where(col("silver_version") >= clean_version)
        .select("journal")
        .distinct()
        .toLocalIterator()
    )
    journal_paths = [escape_glob(journal_folder(silver, run.journal)) for run in runs]
    write_order = struct("silver_version", "delivery").alias("turn")
    history = silver.spark.read.schema(JOURNAL).parquet(*journal_paths)
    history = history.select(
        "id", "delivery.ingest_timestamp", write_order, _event_struct().alias("event")
    )

    def latest_version_where(condition: Column) -> Column:
        """Select an id's latest matching version. Snapshot rows have a null ``turn``, which sorts first in a struct."""
        return max_by(struct("event", "turn"), when(condition, struct("turn")))

    ids = measure(history.where(is_target_load).select("id").distinct(), BROADCAST_KEYS)
    rolled_back_loads = measure(
        entries.where(~is_target_load & (col("status") == WITHDRAWN)).select(
            "ingest_timestamp"
        )
    )
    candidate_versions = rolled_back_loads.join_to(
        history, ["ingest_timestamp"], "left_anti"
    ).unionByName(
        silver.read(clean_version).select("id", _event_struct().alias("event")),
        allowMissingColumns=True,
    )
    versions = filter_by_keys(candidate_versions, ids, ["id"])
    plan = versions.groupBy("id").agg(
        latest_version_where(is_target_load).alias("withdrawn"),
        latest_version_where(~is_target_load).alias("heir"),
    )
    outcome = (
        when(col("heir.turn") > col("withdrawn.turn"), SUPERSEDED)
        .when(col("heir").isNotNull(), RESTORED)
        .otherwise(DELETED)
    )
    event_columns = (col(f"{name}.event").alias(name) for name in ("withdrawn", "heir"))
    return plan.select("id", *event_columns, outcome.alias("outcome")), ids
