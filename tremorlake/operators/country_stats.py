"""Gold-layer transformations: magnitude classes and per-country statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rint

from tremorlake.functions.events import magnitude_class
from tremorlake.functions.numbers import sum_or_zero

_SUM, _COUNT = "decimal(37,21)", "decimal(15,0)"


def with_magnitude_class(events: DataFrame) -> DataFrame:
    """Add the ``mag_class`` column, derived from ``magnitude``."""
    return events.withColumn("mag_class", magnitude_class(col("magnitude")))


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places by scaling, rounding half to even and scaling back.

    Rounding happens in floating point, unlike ``bround``: 6.125 gives 6.12 and 4.015 gives 4.01.
    """
    return rint(value * 100) / 100


def count_by_magnitude(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count events and tsunamis per country and magnitude, excluding events with a null country.

    These partial aggregates are small, additive and sufficient to compute all country statistics.
    """
    return (
        events.where(col("country").isNotNull())
        .groupBy("country", "magnitude", *keys)
        .agg(count("magnitude").alias("events"), F.sum("tsunami").alias("tsunamis"))
    )


def summarize_magnitude_counts(
    counts: DataFrame, *keys: str, rounded: bool = True
) -> DataFrame:
    """Aggregate per-magnitude counts into per-country statistics.

    The mean uses decimal arithmetic, so it doesn't depend on row order. To support values of any size, each
    magnitude is split into a mantissa and a base-10 exponent. Mantissas are summed exactly per exponent, and the
    partial sums are combined with a precision of 21 decimal places relative to the country's largest exponent.
    """
    sci_parts = "split(format_string('%.16e', magnitude), 'e')"
    by_exponent = counts.groupBy(
        "country", *keys, expr(f"int(get({sci_parts}, 1)) AS power")
    ).agg(
        expr(
            f"sum(try_cast({sci_parts}[0] AS decimal(17,16)) * cast(events AS {_COUNT})) AS digits"
        ),
        *map(
            expr,
            (
                "sum(events) events",
                "sum(tsunamis) tsunamis",
                "max(magnitude) high",
                "min(magnitude) low",
            ),
        ),
    )
    scaled_term = _scale_decimal_sql("term.digits", "term.power - max(power)", _SUM)
    total = f"""aggregate(collect_list(struct(digits, power)), cast(0 AS {_SUM}),
        (total, term) -> cast(total + zeroifnull({scaled_term}) AS {_SUM}))"""
    stats = by_exponent.groupBy("country", *keys).agg(
        expr("sum(events) AS eq_count"),
        expr(f"try_divide({total}, cast(sum(events) AS {_COUNT})) AS avg_magnitude"),
        *map(
            expr,
            (
                "max(high) AS max_magnitude",
                "min(low) AS min_magnitude",
                "max(power) AS power",
            ),
        ),
        sum_or_zero("tsunamis").alias("tsunami_count"),
    )
    mean = expr(_scale_decimal_sql("avg_magnitude", "power", "double"))
    return stats.withColumn(
        "avg_magnitude", round_hundredths(mean) if rounded else mean
    ).drop("power")


def _scale_decimal_sql(decimal: str, exponent: str, data_type: str) -> str:
    """Return SQL that multiplies a decimal by a power of ten, casting via a string so it is rounded only once."""
    parts = f"split(string({decimal}), 'E')"
    return f"try_cast({parts}[0] || 'E' || ({exponent} + zeroifnull(int(get({parts}, 1)))) AS {data_type})"


def compute_country_stats(
    events: DataFrame, *keys: str, rounded: bool = True
) -> DataFrame:
    """Compute event count, mean/max/min magnitude and tsunami count, grouped by country and any extra ``keys``."""
    return summarize_magnitude_counts(
        count_by_magnitude(events, *keys), *keys, rounded=rounded
    )
