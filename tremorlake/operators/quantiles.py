"""Exact quantiles, computed without collecting all of a group's values into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, log1p, signum, when

# Values are binned on a logarithmic scale, so each bin is about 0.1% wide and the number of bins is bounded.
_BINS_PER_E_FOLD = 1024


def exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a quantile column for each of the named ``probabilities``.

    ``value_counts`` holds the frequency (``times``) of each finite ``value`` per group; keys must not be null.
    Quantile p lies at position p * (n - 1) of the n sorted values and is interpolated linearly. A histogram
    identifies the bins that contain those positions, and only the values in these bins are sorted.
    """
    value, total = col("value"), col("total")
    binned = value_counts.withColumn(
        "bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_E_FOLD)
    )
    positions = {
        name: probability * (total - 1) for name, probability in probabilities.items()
    }

    def contains_position(position: Column) -> Column:
        return (col("before") <= position) & (position < col("before") + col("times"))

    def count_preceding(*partition_by: str, order_by: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("times").over(running_window) - col("times")

    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("times").alias("times"))
        .withColumn("before", count_preceding(*keys, order_by="bin"))
        .withColumn("total", F.sum("times").over(Window.partitionBy(*keys)))
        .where(
            greatest(
                *(
                    contains_position(round_fn(pos))
                    for pos in positions.values()
                    for round_fn in (floor, ceil)
                )
            )
        )
        .drop("times")
    )
    candidates = binned.join(target_bins, [*keys, "bin"]).withColumn(
        "before", col("before") + count_preceding(*keys, "bin", order_by="value")
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_position(round_fn(position)), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return candidates.groupBy(*keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
