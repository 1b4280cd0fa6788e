"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tremorlake.sources.scratch import materialize, get_observed_metrics

# Broadcast thresholds: row count for full rows, size in bytes, and row count for narrow, mostly key-only rows.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 128 * 2**20
BROADCAST_KEYS = 1_000_000

# A key is hot if it has more than ROWS_PER_SALT rows. The other two limits cap lookup row replication and the
# hot key list, while still giving no task more than 1/10,000 of all rows for a single key.
ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000

# Target row count for a task that holds its rows in memory. A tenth of this justifies using another core.
ROWS_PER_TASK = 150_000

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


class SizedFrame(NamedTuple):
    """A materialized DataFrame and a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @property
    def is_empty(self) -> bool:
        return self.rows.isEmpty()

    def where(self, condition: Column) -> SizedFrame:
        return self._replace(rows=self.rows.where(condition))

    def select(self, *names: str) -> SizedFrame:
        return self._replace(rows=self.rows.select(*names))

    def drop(self, *names: str) -> SizedFrame:
        return self._replace(rows=self.rows.drop(*names))

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: JoinType = "inner"
    ) -> DataFrame:
        """Null-safe join with ``rows`` as the left side: a broadcast join if this side is small, else a salted join."""
        if self.is_small:
            return _join(rows, broadcast(self.rows), keys, how)
        return salted_join(rows, self.rows, keys, how)


def measure(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> SizedFrame:
    """Materialize a DataFrame and check whether it is small enough to broadcast.

    Intended for results that are usually but not always small, such as one row per file. Row count and size are
    observed during a single write, without collecting rows to the driver. Joins broadcast the result if it is
    within ``max_rows`` and ``BROADCAST_BYTES``, and shuffle it otherwise.
    """
    observation = Observation()
    materialized = materialize(rows.observe(observation, *size_aggregates(rows.schema)))
    metrics = get_observed_metrics(observation, rows=0)
    if not metrics["rows"]:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return SizedFrame(materialized.limit(0), True)
    return SizedFrame(
        materialized,
        metrics["rows"] <= max_rows and metrics["bytes"] <= BROADCAST_BYTES,
    )


def count_keys(rows: DataFrame, key: str, hot_threshold: int) -> tuple[int, SizedFrame]:
    """Return the total row count and the ``key`` values with more than ``hot_threshold`` rows, in one pass."""
    observation = Observation()
    counts = (
        rows.groupBy(key)
        .count()
        .observe(observation, expr("coalesce(sum(count), 0) AS rows"))
    )
    hot_keys = measure(counts.where(col("count") > hot_threshold).select(key))
    return get_observed_metrics(observation, rows=0)["rows"], hot_keys


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count for ``rows`` rows.

    Unlike the session's fixed setting, this keeps partition size bounded as the data grows.
    """
    parallelism = min(
        math.ceil(10 * rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    # Spark doesn't treat a single partition as partitioned by its key, and might reshuffle it for a join.
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 2)


def size_aggregates(schema: StructType) -> tuple[Column, Column]:
    """Return aggregate expressions for the row count (``rows``) and estimated in-memory size (``bytes``)."""
    row_bytes = " + ".join(_estimate_bytes_sql(field) for field in schema)
    return expr("count(*) AS rows"), expr(f"coalesce(sum({row_bytes}), 0) AS bytes")


def _estimate_bytes_sql(field: StructField) -> str:
    """Return SQL that estimates the in-memory size of a column value in bytes."""
    column_sql = f"`{field.name.replace('`', '``')}`"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        column_sql = f"string({column_sql})"
    elif not isinstance(field.dataType, StringType | BinaryType):
        return "8L"
    return f"8L + coalesce(octet_length({column_sql}), 0)"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    *,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Null-safe join to a large ``lookup`` with few rows per key, salting hot keys to spread them across tasks.

    An extra pass counts the keys in ``rows``, so it should be cheap to compute. Rows with a hot key are salted
    with a hash of their content, and the matching lookup rows are replicated for each salt.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = measure(
        rows.groupBy(expr(f"{key_hash} AS _hot"))
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_count = df.join(
            broadcast(hot_keys.rows), expr(f"{key_hash} = _hot"), "left"
        )
        return with_salt_count.selectExpr(
            "* EXCEPT (_hot, _salts)", f"{salt_sql} AS _salt"
        )

    if not hot_keys.is_empty:
        hashable_cols = ", ".join(
            f"`{name}`" for name, data_type in rows.dtypes if "map<" not in data_type
        )
        rows = add_salt(rows, f"pmod(xxhash64({hashable_cols}), coalesce(_salts, 1))")
        lookup = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
        keys = [*keys, "_salt"]
    return _join(rows, lookup, keys, how).drop("_salt")


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    join_condition = " AND ".join(f"base.{name} <=> lookup.{name}" for name in keys)
    joined = rows.alias("base").join(lookup.alias("lookup"), expr(join_condition), how)
    lookup_cols = (
        [f"lookup.{name}" for name in lookup.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    return joined.selectExpr("base.*", *lookup_cols)
