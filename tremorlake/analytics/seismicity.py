"""Per-country seismicity statistics.

Events can be heavily skewed towards one country, so every report aggregates first. Window functions run only
over partitions whose size is bounded by the calendar or the magnitude scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    months_between,
    percentile_approx,
    sequence,
    stack,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

from tremorlake.functions.events import (
    MAGNITUDE_CLASSES,
    MAX_PLAUSIBLE_MAGNITUDE,
    magnitude_tenths,
)
from tremorlake.functions.numbers import finite_or_null, sum_or_zero
from tremorlake.functions.times import DAY, epoch_micros, time_bucket
from tremorlake.operators.country_stats import with_magnitude_class
from tremorlake.operators.keyed import top_n_per_key
from tremorlake.operators.quantiles import exact_quantiles
from tremorlake.sources.scratch import materialize


def _filter_has_country(events: DataFrame) -> DataFrame:
    return events.where(col("country").isNotNull())


def _filter_plausible(events: DataFrame) -> DataFrame:
    return _filter_has_country(events).where(
        col("magnitude") <= MAX_PLAUSIBLE_MAGNITUDE
    )


def rollup_by_region(events: DataFrame) -> DataFrame:
    """Count events by magnitude class at country, continent and world level, as given by ``rollup_level``."""
    class_counts = {
        f"{name.lower()}_count": count_if(col("mag_class") == name)
        for name in MAGNITUDE_CLASSES
    }
    count_exprs = {"event_count": F.count("*"), **class_counts}
    grouped = with_magnitude_class(events).groupBy("continent", "country")
    country_totals = grouped.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum("magnitude").alias("magnitudes"),
        F.sum("tsunami").alias("tsunamis"),
    )
    rollup_exprs = [
        *(sum_or_zero(name).alias(name) for name in count_exprs),
        (F.sum("magnitudes") / F.sum("event_count")).alias("avg_magnitude"),
        sum_or_zero("tsunamis").alias("tsunami_count"),
    ]
    level = when(grouping_id() == 0, "country").otherwise("continent")
    region_groups = country_totals.groupingSets(
        [("continent", "country"), ("continent",)], "continent", "country"
    )
    # Unlike a rollup's grand total, a global aggregate returns a row even for empty input.
    world_total = country_totals.agg(lit("world").alias("rollup_level"), *rollup_exprs)
    return (
        region_groups.agg(level.alias("rollup_level"), *rollup_exprs)
        .unionByName(world_total, allowMissingColumns=True)
        .select(
            "rollup_level",
            "continent",
            "country",
            *count_exprs,
            "avg_magnitude",
            "tsunami_count",
        )
    )


def compute_monthly_trend(events: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per country, with the trailing 12-month count and the count a year earlier."""
    month = col("month_start")
    count = col("event_count")
    month_window = Window.partitionBy("country").orderBy(month)
    monthly_groups = _filter_has_country(events).groupBy(
        "country", trunc(to_date("date_time"), "month").alias("month_start")
    )
    months_to_next = coalesce(
        months_between(lead(month).over(month_window), month).cast("int"), lit(1)
    )
    has_events = col("later") == 0
    return (
        monthly_groups.agg(
            F.count("*").alias("event_count"), F.max("magnitude").alias("max_magnitude")
        )
        .withColumn("to_next", months_to_next)
        .withColumn("later", explode(sequence(lit(0), col("to_next") - 1)))
        .select(
            "country",
            add_months(month, col("later")).alias("month_start"),
            when(has_events, count).otherwise(0).alias("event_count"),
            when(has_events, col("max_magnitude")).alias("max_magnitude"),
        )
        .withColumn(
            "trailing_year_count", F.sum(count).over(month_window.rowsBetween(-11, 0))
        )
        .withColumn("year_ago_count", lag(count, 12).over(month_window))
    )


def get_strongest_events(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top ``count`` events by magnitude, breaking ties by earliest time."""
    columns = ["id", "magnitude", "date_time", "title", "tsunami"]
    order_by = [desc("magnitude"), "date_time", "id"]
    ranked = top_n_per_key(
        _filter_has_country(events).select("country", *columns),
        ["country"],
        order_by,
        count,
        "event_rank",
    )
    return ranked.select("country", "event_rank", *columns)


def compute_tsunami_risk(events: DataFrame) -> DataFrame:
    """Compute the tsunami rate by country, magnitude class and depth band, alongside the worldwide rate."""
    depth = finite_or_null("depth")
    depth_band = (
        when(depth.isNull(), "unknown")
        .when(depth < 70, "shallow")
        .when(depth < 300, "intermediate")
        .otherwise("deep")
    )
    world_window = Window.partitionBy("mag_class", "depth_band")
    return _filter_has_country(
        with_magnitude_class(events.where(col("tsunami").isin(0, 1)))
        .groupBy("country", "mag_class", depth_band.alias("depth_band"))
        .agg(F.count("*").alias("event_count"), F.sum("tsunami").alias("tsunami_count"))
        .withColumn("tsunami_rate", col("tsunami_count") / col("event_count"))
        .withColumn(
            "world_rate",
            F.sum("tsunami_count").over(world_window)
            / F.sum("event_count").over(world_window),
        )
    )


def compute_magnitude_histogram(events: DataFrame) -> DataFrame:
    """Count events per country and 0.1 magnitude bin; ``at_least_count`` includes all higher bins too."""
    descending_window = Window.partitionBy("country").orderBy(desc("magnitude_tenths"))
    return (
        _filter_plausible(events)
        .groupBy(
            "country", magnitude_tenths(col("magnitude")).alias("magnitude_tenths")
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn("at_least_count", F.sum("event_count").over(descending_window))
    )


def compute_magnitude_frequency(events: DataFrame) -> DataFrame:
    """Compute each country's magnitude-frequency distribution, with the return period in years."""
    catalog_years = events.agg(
        year(F.max("date_time")) - year(F.min("date_time")) + 1
    ).scalar()
    return compute_magnitude_histogram(events).withColumn(
        "return_years", catalog_years / col("at_least_count")
    )


def compute_energy_release(events: DataFrame) -> DataFrame:
    """Compute radiated energy per country and year, its running total and the largest event's share of the year."""
    joules = F.pow(10, 1.5 * col("magnitude") + 4.8)
    cumulative_window = Window.partitionBy("country").orderBy("event_year")
    return (
        _filter_plausible(events)
        .groupBy("country", year("date_time").alias("event_year"))
        .agg(F.sum(joules).alias("energy_joules"), F.max(joules).alias("largest"))
        .withColumn("cumulative_joules", F.sum("energy_joules").over(cumulative_window))
        .withColumn("largest_share", col("largest") / col("energy_joules"))
        .drop("largest")
    )


def _count_interevent_times(events: DataFrame, keys: list[str]) -> DataFrame:
    """Count the occurrences (``times``) of each interval (``value``, in days) between a group's consecutive events.

    Each group is sorted in daily partitions. Intervals across days come from each day's first and last timestamp.
    """
    time = col("time")
    timestamp_counts = (
        events.groupBy(*keys, epoch_micros().alias("time"))
        .agg(F.count("*").alias("events"))
        .withColumn("day", time_bucket("time", DAY))
    )
    since_previous = time - lag(time).over(
        Window.partitionBy(*keys, "day").orderBy(time)
    )
    one = lit(1).cast("long")
    intraday_intervals = timestamp_counts.withColumn("since", since_previous).select(
        *keys,
        stack(lit(2), "since", one, one - 1, col("events") - 1).alias("wait", "times"),
    )
    since_previous_day = col("first") - lag("last").over(
        Window.partitionBy(*keys).orderBy("day")
    )
    interday_intervals = (
        timestamp_counts.groupBy(*keys, "day")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .select(*keys, since_previous_day.alias("wait"), one.alias("times"))
    )
    return (
        intraday_intervals.union(interday_intervals)
        .where(col("wait").isNotNull() & (col("times") > 0))
        .groupBy(*keys, (col("wait") / DAY).alias("value"))
        .agg(F.sum("times").alias("times"))
    )


def compute_recurrence_intervals(events: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum interval between consecutive events per country and magnitude class."""
    keys = ["country", "mag_class"]
    intervals = materialize(
        _count_interevent_times(
            with_magnitude_class(_filter_has_country(events)), keys
        ),
        "waits",
    )
    interval_stats = intervals.groupBy(*keys).agg(
        F.sum("times").alias("interval_count"),
        (F.sum(col("value") * col("times")) / F.sum("times")).alias("mean_days"),
        F.max("value").alias("max_days"),
    )
    return interval_stats.join(
        exact_quantiles(intervals, keys, {"median_days": 0.5}), keys
    ).select(*keys, "interval_count", "mean_days", "median_days", "max_days")


def detect_activity_spikes(
    events: DataFrame, *, baseline_days: int = 30, factor: int = 3, min_events: int = 3
) -> DataFrame:
    """Return the days on which a country's event count was at least ``factor`` times its trailing daily mean."""
    count = col("event_count")
    baseline_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        _filter_has_country(events)
        .groupBy("country", to_date("date_time").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"), F.max("magnitude").alias("max_magnitude")
        )
        .withColumn(
            "baseline_count", coalesce(F.sum(count).over(baseline_window), lit(0))
        )
        .where(
            (count >= min_events)
            & (count * baseline_days >= col("baseline_count") * factor)
        )
        .select("country", "event_date", count, "baseline_count", "max_magnitude")
    )


def compute_approx_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 of magnitude and depth per country, using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    measures = ["magnitude", "depth"]
    summaries = (
        struct(
            F.count(finite_or_null(name)).alias("count"),
            percentile_approx(
                finite_or_null(name), list(quantiles.values()), round(1 / rank_error)
            ).alias("at"),
        ).alias(name)
        for name in measures
    )
    return (
        _filter_has_country(events)
        .groupBy("country")
        .agg(*summaries)
        .unpivot("country", measures, "measure_name", "summary")
        .where(col("summary.count") > 0)
        .select(
            "country",
            "measure_name",
            col("summary.count").alias("value_count"),
            *(
                col("summary.at")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
