"""Queries for per-country catalog statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import seismicity
from tremorlake.queries import sql_parts as sql
from tremorlake.sources.datasets import Dataset


def continent_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts by magnitude class at the country, continent and world levels."""
    return seismicity.rollup_by_region(Dataset(spark, data_dir).catalog)


CONTINENT_COUNTRY_ROLLUP_SQL = """
    SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END
            AS rollup_level,
        continent, country, count(*) AS event_count, count(*) FILTER (magnitude < 3) AS minor_count,
        count(*) FILTER (magnitude >= 3 AND magnitude < 5) AS light_count,
        count(*) FILTER (magnitude >= 5 AND magnitude < 7) AS moderate_count,
        count(*) FILTER (magnitude >= 7) AS strong_count, avg(magnitude) AS avg_magnitude,
        coalesce(sum(tsunami), 0)::BIGINT AS tsunami_count
    FROM quake_catalog GROUP BY ROLLUP (continent, country)"""


def country_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series per country, with trailing 12-month and year-ago counts."""
    return seismicity.compute_monthly_trend(Dataset(spark, data_dir).catalog)


COUNTRY_MONTHLY_TREND_SQL = """
    WITH events AS (SELECT *, date_trunc('month', date_time) AS m FROM quake_catalog WHERE country IS NOT NULL),
    months AS (SELECT country, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM events GROUP BY 1)
    SELECT country, m::DATE AS month_start, count(id) AS event_count, max(magnitude) AS max_magnitude,
        sum(count(id)) OVER (PARTITION BY country ORDER BY m ROWS 11 PRECEDING)::BIGINT AS trailing_year_count,
        lag(count(id), 12) OVER (PARTITION BY country ORDER BY m) AS year_ago_count
    FROM months LEFT JOIN events USING (country, m) GROUP BY country, m"""


def strongest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 events by magnitude for each country."""
    return seismicity.get_strongest_events(Dataset(spark, data_dir).catalog)


STRONGEST_PER_COUNTRY_SQL = """
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY magnitude DESC, date_time, id)::INTEGER
        AS event_rank, id, magnitude, date_time, title, tsunami
    FROM quake_catalog WHERE country IS NOT NULL QUALIFY event_rank <= 10"""


def tsunami_risk_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tsunami flag rate by country, magnitude class and depth band, alongside the worldwide rate."""
    return seismicity.compute_tsunami_risk(Dataset(spark, data_dir).catalog)


TSUNAMI_RISK_BY_DEPTH_SQL = f"""
    WITH {sql.CATALOG_CTE},
    events AS (
        SELECT country, tsunami, {sql.MAG_CLASS} AS mag_class,
            CASE WHEN depth < 70 THEN 'shallow' WHEN depth < 300 THEN 'intermediate' WHEN depth >= 300 THEN 'deep'
                ELSE 'unknown' END AS depth_band,
            avg(tsunami) OVER (PARTITION BY mag_class, depth_band) AS world_rate
        FROM catalog WHERE tsunami IN (0, 1))
    SELECT country, mag_class, depth_band, count(*) AS event_count, sum(tsunami)::BIGINT AS tsunami_count,
        avg(tsunami) AS tsunami_rate, min(world_rate) AS world_rate
    FROM events WHERE country IS NOT NULL GROUP BY ALL"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude-frequency distribution and return periods for each country."""
    return seismicity.compute_magnitude_frequency(Dataset(spark, data_dir).catalog)


MAGNITUDE_FREQUENCY_SQL = """
    SELECT country, floor(magnitude * 10 + 0.5)::INTEGER AS magnitude_tenths, count(*) AS event_count,
        sum(count(*)) OVER (PARTITION BY country ORDER BY magnitude_tenths DESC)::BIGINT AS at_least_count,
        (SELECT max(year(date_time)) - min(year(date_time)) + 1 FROM quake_catalog) / at_least_count AS return_years
    FROM quake_catalog WHERE country IS NOT NULL AND magnitude <= 10 GROUP BY country, magnitude_tenths"""


def energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the seismic energy released per country and year."""
    return seismicity.compute_energy_release(Dataset(spark, data_dir).catalog)


ENERGY_RELEASE_SQL = """
    SELECT country, year(date_time)::INTEGER AS event_year, sum(pow(10, 1.5 * magnitude + 4.8)) AS energy_joules,
        sum(energy_joules) OVER (PARTITION BY country ORDER BY event_year) AS cumulative_joules,
        pow(10, 1.5 * max(magnitude) + 4.8) / energy_joules AS largest_share
    FROM quake_catalog WHERE country IS NOT NULL AND magnitude <= 10 GROUP BY country, event_year"""


def recurrence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between consecutive events by country and magnitude class."""
    return seismicity.compute_recurrence_intervals(Dataset(spark, data_dir).catalog)


RECURRENCE_INTERVALS_SQL = f"""
    WITH waits AS (
        SELECT country, {sql.MAG_CLASS} AS mag_class,
            epoch(date_time - lag(date_time) OVER (PARTITION BY country, mag_class ORDER BY date_time)) / 86400 AS days
        FROM quake_catalog WHERE country IS NOT NULL)
    SELECT country, mag_class, count(*) AS interval_count, avg(days) AS mean_days, median(days) AS median_days,
        max(days) AS max_days
    FROM waits WHERE days IS NOT NULL GROUP BY ALL"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a country's event count is far above its daily average for the previous 30 days."""
    return seismicity.detect_activity_spikes(Dataset(spark, data_dir).catalog)


ACTIVITY_SPIKES_SQL = """
    SELECT country, event_date, event_count,
        (SELECT count(*) FROM quake_catalog e
         WHERE e.country = days.country AND event_date - e.date_time::DATE BETWEEN 1 AND 30) AS baseline_count,
        max_magnitude
    FROM (SELECT country, date_time::DATE AS event_date, count(*) AS event_count, max(magnitude) AS max_magnitude
          FROM quake_catalog WHERE country IS NOT NULL GROUP BY ALL HAVING count(*) >= 3) days
    WHERE 10 * event_count >= baseline_count"""


def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude and depth for each country."""
    return seismicity.compute_approx_quantiles(Dataset(spark, data_dir).catalog)
