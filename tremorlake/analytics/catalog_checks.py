"""Data quality checks for stored events and the seismic networks that located them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from tremorlake.functions.events import ALERT_LEVELS, MAX_PLAUSIBLE_MAGNITUDE, NO_ALERT
from tremorlake.functions.numbers import finite_or_null, in_range_or_null
from tremorlake.operators.geocoding import CONTINENTS
from tremorlake.operators.quantiles import exact_quantiles

# Inclusive bounds for numeric columns and allowed values for categorical columns.
PLAUSIBLE_RANGES = {
    "magnitude": (float("-inf"), MAX_PLAUSIBLE_MAGNITUDE),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "depth": (-10, 800),
    "gap": (0, 360),
    "cdi": (0, 12),
    "mmi": (0, 12),
    "nst": (0, float("inf")),
    "tsunami": (0, 1),
}
KNOWN_LABELS = {
    "alert": (*ALERT_LEVELS, NO_ALERT),
    "continent": tuple(CONTINENTS.values()),
}


def null_if_implausible(column_name: str) -> Column:
    """Return a numeric column with values outside its plausible range replaced by null."""
    return in_range_or_null(column_name, *PLAUSIBLE_RANGES[column_name])


def find_rule_violations(events: DataFrame) -> DataFrame:
    """Return one row per event and column with an implausible value. Missing values are not violations."""

    def violation_struct(
        column_name: str,
        number_value: Column | None = None,
        text_value: Column | None = None,
    ) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            lit(number_value).cast("double").alias("number_value"),
            lit(text_value).cast("string").alias("text_value"),
        )

    violations = [
        when(
            ~finite_or_null(name).between(*bounds),
            violation_struct(name, number_value=col(name)),
        )
        for name, bounds in PLAUSIBLE_RANGES.items()
    ] + [
        when(~col(name).isin(*labels), violation_struct(name, text_value=col(name)))
        for name, labels in KNOWN_LABELS.items()
    ]
    return events.select("id", inline(array(*violations))).where(
        col("column_name").isNotNull()
    )


def summarize_network_quality(events: DataFrame) -> DataFrame:
    """Summarize station counts, azimuthal gaps and the most common magnitude type per network and year."""
    group_keys = ["net", "event_year"]
    solutions = events.where(col("net").isNotNull()).select(
        "net",
        year("date_time").alias("event_year"),
        "mag_type",
        when(col("nst") > 0, col("nst")).cast("double").alias("nst"),
        null_if_implausible("gap").alias("gap"),
    )
    most_frequent = F.min(
        when(col("mag_type").isNotNull(), struct(-col("events"), "mag_type"))
    )
    counts = (
        solutions.groupBy(*group_keys, "mag_type")
        .agg(count("*").alias("events"), count_if(col("gap") > 180).alias("poor"))
        .groupBy(*group_keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("poor").alias("poorly_located"),
            most_frequent["mag_type"].alias("main_mag_type"),
        )
    )
    histogram = (
        solutions.unpivot(group_keys, ["nst", "gap"], "measure", "value")
        .where(col("value").isNotNull())
        .groupBy(*group_keys, "measure", "value")
        .agg(count("*").alias("times"))
    )
    quantile_specs = (("median", "nst"), ("median", "gap"), ("p90", "gap"))
    quantiles = (
        exact_quantiles(
            histogram, [*group_keys, "measure"], {"median": 0.5, "p90": 0.9}
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(when(col("measure") == metric, col(stat))).alias(
                    f"{stat}_{metric}"
                )
                for stat, metric in quantile_specs
            )
        )
    )
    return counts.join(quantiles, group_keys, "left").select(
        *group_keys,
        "event_count",
        "median_nst",
        "median_gap",
        "p90_gap",
        "poorly_located",
        "main_mag_type",
    )
