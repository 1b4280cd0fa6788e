"""Global row numbering using a distributed sort, since an unpartitioned window would run in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tremorlake.operators.joins import BROADCAST_KEYS, measure
from tremorlake.sources.scratch import materialize


def number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Materialize ``df`` with an increasing, non-consecutive ``rank``. The sort order must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id()),
        "ranked",
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort order must have no ties."""
    id_columns = {"_part": spark_partition_id(), "_mark": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns), "sorted")
    offsets = (
        sorted_df.groupBy("_part")
        .agg(count("*").alias("rows"), F.max("_mark").alias("last"))
        .select(
            "_part",
            (F.sum("rows").over(Window.orderBy("_part")) - col("last")).alias(
                "_offset"
            ),
        )
    )
    row_number = col("_mark") + col("_offset")
    return (
        measure(offsets, BROADCAST_KEYS)
        .join_to(sorted_df, ["_part"])
        .select(*df.columns, row_number.alias(output_column))
    )
