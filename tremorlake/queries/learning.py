"""Queries that fit statistical and machine learning models to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models import (
    alerts,
    features,
    forecast,
    intensity,
    magnitudes,
    suspects,
    tsunami,
    zones,
)
from tremorlake.queries import sql_parts as sql
from tremorlake.queries.relations import CROSS_NETWORK_DUPLICATES_SQL
from tremorlake.sources.datasets import Dataset
from tremorlake.sources.scratch import new_scratch_path


def tsunami_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tsunami classifier on events before 2020, save the model, and use it to score later events."""
    catalog = Dataset(spark, data_dir).catalog
    model_path = new_scratch_path(spark, "tsunami-model")
    tsunami.train(catalog, model_path)
    return tsunami.score(
        catalog.where(~features.is_before(features.TRAINING_END)), model_path
    )


def alert_level_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the alert level for events where it is missing, and for the holdout set."""
    return alerts.impute_alerts(Dataset(spark, data_dir).catalog)


def intensity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shaking intensity for events where it is missing, and for the holdout set."""
    return intensity.estimate_intensity(Dataset(spark, data_dir).catalog)


def source_zone_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the epicentres into 32 source zones, and assign each event to the nearest zone."""
    return zones.cluster_source_zones(Dataset(spark, data_dir).catalog)


def b_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter magnitude-frequency law for each country."""
    return magnitudes.fit_b_values(Dataset(spark, data_dir).catalog)


B_VALUE_FIT_SQL = """
    WITH events AS (
        SELECT country, floor(magnitude * 10 + 0.5) / 10 AS binned
        FROM quake_catalog WHERE country IS NOT NULL AND magnitude <= 10),
    peaks AS (
        SELECT country, binned AS completeness FROM events GROUP BY country, binned
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, binned) = 1)
    SELECT country, completeness, count(*) AS fitted_count,
        CASE WHEN count(*) >= 10 THEN log10(exp(1)) / (avg(binned) - completeness + 0.05) END AS b_value,
        log10(count(*)) + b_value * completeness AS a_value, b_value / sqrt(count(*)) AS b_error
    FROM events JOIN peaks USING (country) WHERE binned >= completeness GROUP BY country, completeness"""


def magnitude_scale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear conversion from each magnitude scale to mww, using events two networks measured on different scales."""
    return magnitudes.fit_scale_conversions(Dataset(spark, data_dir).catalog)


MAGNITUDE_SCALE_CONVERSION_SQL = f"""
    WITH pairs AS MATERIALIZED ({CROSS_NETWORK_DUPLICATES_SQL}),
    events AS (SELECT id, magnitude, trim(lower(mag_type), ' ') AS scale FROM quake_catalog WHERE magnitude <= 10)
    SELECT x.scale AS mag_type, count(*) AS pair_count, avg(x.magnitude) AS mean_x, avg(y.magnitude) AS mean_y,
        CASE WHEN count(*) >= 10 AND count(DISTINCT x.magnitude) > 1 AND count(DISTINCT y.magnitude) > 1
            THEN regr_slope(y.magnitude, x.magnitude) END AS slope
    FROM (SELECT id_a, id_b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs)
    JOIN events x ON x.id = id_a JOIN events y ON y.id = id_b
    WHERE y.scale = 'mww' AND x.scale <> 'mww' GROUP BY x.scale"""


def uniform_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's magnitude to the mww scale, so that events from different networks are comparable."""
    return magnitudes.convert_magnitudes(Dataset(spark, data_dir).catalog)


def _converted_magnitudes_sql(events: str, calibration_events: str, prefix: str) -> str:
    return f"""MATERIALIZED (
        SELECT e.* REPLACE (
            coalesce(uniform_magnitude, mean_y + coalesce(slope, 1) * (magnitude - mean_x)) AS uniform_magnitude,
            if(pair_count IS NULL, method, '{prefix}' || if(slope IS NULL, 'mean_offset', 'fitted_line')) AS method)
        FROM {events} e LEFT JOIN ({sql.over(MAGNITUDE_SCALE_CONVERSION_SQL, calibration_events)}) l
            ON l.mag_type = e.mag_type AND method = 'no_pairs')"""


UNIFORM_MAGNITUDES_SQL = f"""
    WITH given AS (
        SELECT *, CASE WHEN magnitude > 10 THEN 'implausible' WHEN mag_type IS NULL THEN 'no_scale'
                WHEN mag_type = 'mww' THEN 'as_reported' ELSE 'no_pairs' END AS method,
            if(method = 'as_reported', magnitude, NULL) AS uniform_magnitude
        FROM (SELECT * REPLACE (trim(lower(mag_type), ' ') AS mag_type) FROM quake_catalog)),
    direct AS {_converted_magnitudes_sql("given", "given", "")},
    relabelled AS (
        SELECT * REPLACE (
            if(uniform_magnitude IS NULL, mag_type, 'mww') AS mag_type,
            coalesce(uniform_magnitude, magnitude) AS magnitude) FROM direct),
    indirect AS {_converted_magnitudes_sql("direct", "relabelled", "indirect_")}
    SELECT id, mag_type, magnitude, uniform_magnitude, method FROM indirect"""


def suspect_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all events for review by a multivariate outlier score of their measurements."""
    return suspects.rank_outliers(Dataset(spark, data_dir).catalog)


def aftershock_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a self-exciting model to the catalog, and forecast next week's event rate for each grid cell."""
    return forecast.forecast_week(Dataset(spark, data_dir).catalog).rates
