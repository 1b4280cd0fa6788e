"""Per-key operations: top-N, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows per task.
    Sorting is fastest when the highest-cardinality column comes first in ``keys``.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_turn").drop("_turn")


def drop_stale_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Keep incoming rows whose key is new or whose ``version`` is at least that of the existing row."""
    existing_versions = existing.select(*keys, version.alias("_to_match"))
    joined = incoming.join(existing_versions, list(keys), "left")
    return joined.where(col("_to_match").isNull() | (version >= col("_to_match"))).drop(
        "_to_match"
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, overwriting every column of matched rows, even with nulls.

    Unmatched rows from both sides are kept. Keys must be unique and non-null on each side. Each side is read once.
    """
    join_condition = " AND ".join(f"stored.{name} = incoming.{name}" for name in keys)
    columns = (
        f"if(incoming.{keys[0]} IS NULL, stored.{name}, incoming.{name}) AS {name}"
        for name in existing.columns
    )
    return (
        existing.alias("stored")
        .join(incoming.alias("incoming"), expr(join_condition), "full")
        .selectExpr(*columns)
    )
