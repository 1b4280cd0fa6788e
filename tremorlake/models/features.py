"""Build non-null model features from events that may have missing or placeholder values."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit, when

from tremorlake.analytics.catalog_checks import null_if_implausible
from tremorlake.functions.events import MAX_PLAUSIBLE_MAGNITUDE
from tremorlake.functions.numbers import in_range_or_null
from tremorlake.functions.times import time_literal

log = logging.getLogger(__name__)

# Models are trained on events before this time and evaluated on events at or after it.
TRAINING_END = datetime(2020, 1, 1)

_KM_PER_DEGREE = 111.2
_USUAL_DEPTH_KM = 15.0
_USUAL_STATION_DEGREES = 1.0


def is_before(end: datetime) -> Column:
    """Return whether an event falls in the training period, which excludes ``end``."""
    return col("date_time") < time_literal(end)


def repaired_magnitude() -> Column:
    """Return the magnitude, correcting a misplaced decimal point and capping it at the plausible maximum."""
    raw = col("magnitude")
    corrected = when(raw > MAX_PLAUSIBLE_MAGNITUDE, raw / 10).otherwise(raw)
    return least(corrected, lit(MAX_PLAUSIBLE_MAGNITUDE))


def depth_km() -> Column:
    """Return the depth below the surface, imputing a typical value if it is missing or implausible."""
    return greatest(
        coalesce(null_if_implausible("depth"), lit(_USUAL_DEPTH_KM)), lit(0.0)
    )


def station_distance_degrees() -> Column:
    """Return the distance to the nearest station, or null. Stations are on land, so this is a proxy for remoteness."""
    return in_range_or_null("dmin", 0, 180)


def station_distance_km() -> Column:
    """Return the distance to the nearest station, imputing a typical value if it is missing or out of range."""
    return (
        coalesce(station_distance_degrees(), lit(_USUAL_STATION_DEGREES))
        * _KM_PER_DEGREE
    )


def with_features(events: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    """Assemble the given columns into a ``features`` vector column."""
    return events.withColumn(
        "features",
        array_to_vector(array(*(column.cast("double") for column in feature_cols))),
    )


def build_training_set(
    features_df: DataFrame, label: Column, end: datetime
) -> DataFrame | None:
    """Select the features and ``label`` of labeled events before ``end``. Warn and return None if there are none."""
    training_df = features_df.where(is_before(end) & label.isNotNull()).select(
        "features", label.cast("double").alias("label")
    )
    if training_df.isEmpty():
        log.warning(
            "No event before %s is labelled, so the model falls back on a fixed guess.",
            end,
        )
        return None
    return training_df
