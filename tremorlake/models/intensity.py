"""Estimate shaking intensity from an event's magnitude and distance from land with a fitted attenuation law."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, hypot, least, lit, log, log1p

from tremorlake.functions.numbers import in_range_or_null
from tremorlake.models import features
from tremorlake.models.features import TRAINING_END

LOWEST, HIGHEST = 1.0, 12.0


def valid_intensity(name: str) -> Column:
    """Return the named intensity column with out-of-range values set to null."""
    return in_range_or_null(name, LOWEST, HIGHEST)


def _feature_columns() -> list[Column]:
    magnitude = features.repaired_magnitude()
    depth = features.depth_km()
    log_dist = log(hypot(features.station_distance_km(), depth) + 10)
    is_dist_missing = features.station_distance_degrees().isNull()
    return [
        magnitude,
        magnitude * magnitude,
        log_dist,
        log_dist * log_dist,
        magnitude * log_dist,
        log1p(depth),
        is_dist_missing,
    ]


def fit_intensity(events: DataFrame, training_end: datetime = TRAINING_END) -> Column:
    """Fit the attenuation law by single-pass least squares and return the prediction as a column expression.

    Falls back to the magnitude if there is no training data.
    """
    feature_cols = _feature_columns()
    estimate = features.repaired_magnitude()
    training = features.build_training_set(
        features.with_features(events, feature_cols),
        valid_intensity("mmi"),
        training_end,
    )
    if training is not None:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(training)
        terms = (
            feature.cast("double") * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        )
        estimate = sum(terms, lit(model.intercept))
    return least(greatest(estimate, lit(LOWEST)), lit(HIGHEST))


def estimate_intensity(
    events: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return ``predicted_mmi`` for each event outside the training set, along with its reported mmi if valid."""
    predicted = fit_intensity(events, training_end)
    unseen = events.where(
        ~features.is_before(training_end) | valid_intensity("mmi").isNull()
    )
    return unseen.select(
        "id", valid_intensity("mmi").alias("mmi"), predicted.alias("predicted_mmi")
    )
