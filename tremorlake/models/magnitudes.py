"""Closed-form magnitude models: Gutenberg-Richter b-values and conversions between scales."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    log10,
    lower,
    sqrt,
    trim,
    try_divide,
    when,
)

from tremorlake.analytics.duplicates import aggregate_partner_magnitudes
from tremorlake.analytics.seismicity import compute_magnitude_histogram
from tremorlake.functions.events import MAX_PLAUSIBLE_MAGNITUDE
from tremorlake.operators.joins import measure
from tremorlake.operators.keyed import first_per_key
from tremorlake.operators.proximity import MAX_BUCKET_SIZE

MIN_SAMPLE_SIZE = 10


def fit_b_values(events: DataFrame) -> DataFrame:
    """Fit each country's Gutenberg-Richter law by maximum likelihood (Aki 1965), from its modal magnitude up."""
    tenths = col("magnitude_tenths")
    fitted_count = col("fitted_count")
    b_value = col("b_value")
    descending_window = Window.partitionBy("country").orderBy(tenths.desc())
    mean_tenths = F.sum(tenths * col("event_count")).over(descending_window) / col(
        "at_least_count"
    )
    bins = compute_magnitude_histogram(events).withColumn(
        "excess", (mean_tenths - tenths) / 10
    )
    return (
        first_per_key(bins, ["country"], [desc("event_count"), tenths])
        .select(
            "country",
            (tenths / 10).alias("completeness"),
            col("at_least_count").alias("fitted_count"),
            "excess",
        )
        .withColumn(
            "b_value",
            when(
                fitted_count >= MIN_SAMPLE_SIZE,
                math.log10(math.e) / (col("excess") + 0.05),
            ),
        )
        .withColumns(
            {
                "a_value": log10(fitted_count) + b_value * col("completeness"),
                "b_error": b_value / sqrt(fitted_count),
            }
        )
        .drop("excess")
    )


def _normalized_mag_type() -> Column:
    return trim(lower("mag_type"))


def fit_scale_conversions(
    events: DataFrame, target: str = "mww", *, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Fit a least-squares line from each magnitude scale to ``target``, using earthquakes measured on both."""
    plausible = events.where(col("magnitude") <= MAX_PLAUSIBLE_MAGNITUDE).withColumn(
        "mag_type", _normalized_mag_type()
    )
    is_target_scale = col("mag_type") == target
    pair_stats = aggregate_partner_magnitudes(
        plausible.where(~is_target_scale),
        plausible.where(is_target_scale),
        ["mag_type", "magnitude"],
        crowd=crowd,
    )
    x = col("magnitude")
    pairs = col("pairs")
    count = F.sum("pairs")
    mean_x = F.sum(x * pairs) / count
    mean_y = F.sum("total") / count
    covariance = F.sum(x * col("total")) / count - mean_x * mean_y
    variance = F.sum(x * x * pairs) / count - mean_x * mean_x
    has_slope = (
        (count >= MIN_SAMPLE_SIZE)
        & (F.min(x) < F.max(x))
        & (F.min("lowest") < F.max("highest"))
    )
    return pair_stats.groupBy("mag_type").agg(
        count.alias("pair_count"),
        mean_x.alias("mean_x"),
        mean_y.alias("mean_y"),
        when(has_slope, try_divide(covariance, variance)).alias("slope"),
    )


def convert_magnitudes(events: DataFrame, target: str = "mww") -> DataFrame:
    """Return each event's ``uniform_magnitude`` on the ``target`` scale and the conversion ``method``.

    A scale is converted by regression (fitted_line), or by the mean difference of its pairs (mean_offset) if they
    are insufficient to fit a line. A scale with no earthquakes in common with the target is fitted against the
    converted magnitudes of the other scales instead, and its method is prefixed with indirect_. If conversion
    isn't possible, the value is null and ``method`` gives the reason: implausible, no_scale or no_pairs.
    """
    scale = col("mag_type")
    magnitude = col("magnitude")
    is_plausible = magnitude <= MAX_PLAUSIBLE_MAGNITUDE

    def apply_conversions(df: DataFrame, training: DataFrame, prefix: str) -> DataFrame:
        should_convert = (
            col("uniform_magnitude").isNull()
            & is_plausible
            & col("pair_count").isNotNull()
        )
        predicted = col("mean_y") + coalesce("slope", lit(1.0)) * (
            magnitude - col("mean_x")
        )
        method = when(col("slope").isNull(), f"{prefix}mean_offset").otherwise(
            f"{prefix}fitted_line"
        )
        converted_cols = {"uniform_magnitude": predicted, "method": method}
        joined = measure(fit_scale_conversions(training, target)).join_to(
            df, ["mag_type"], "left"
        )
        updates = {
            name: when(should_convert, value).otherwise(col(name))
            for name, value in converted_cols.items()
        }
        return joined.withColumns(updates).select(*df.columns)

    initial_cols = {
        "uniform_magnitude": when(is_plausible & (scale == target), magnitude),
        "method": (
            when(~is_plausible, "implausible")
            .when(scale.isNull(), "no_scale")
            .when(scale == target, "as_reported")
            .otherwise("no_pairs")
        ),
    }
    direct = apply_conversions(
        events.withColumn("mag_type", _normalized_mag_type()).withColumns(initial_cols),
        events,
        "",
    )
    target_scale_cols = {
        "mag_type": when(col("uniform_magnitude").isNull(), scale).otherwise(target),
        "magnitude": coalesce("uniform_magnitude", magnitude),
    }
    return apply_conversions(
        direct, direct.withColumns(target_scale_cols), "indirect_"
    ).select("id", scale, magnitude, *initial_cols)
