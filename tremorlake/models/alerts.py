"""Impute missing alert levels from measured or estimated shaking intensity."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, rint, when

from tremorlake.functions.events import ALERT_LEVELS
from tremorlake.models import features
from tremorlake.models.features import TRAINING_END
from tremorlake.models.intensity import fit_intensity, valid_intensity


def _build_features(events: DataFrame, training_end: datetime) -> DataFrame:
    """Add the feature vector, rounded to one decimal so training can iterate over a bounded table of counts."""
    predicted_intensity = fit_intensity(events, training_end)
    estimate = col("expected")
    imputed_intensity = coalesce(
        valid_intensity("mmi"), (valid_intensity("cdi") + 2 * estimate) / 3, estimate
    )
    intensity = rint(col("shaking") * 10) / 10 - 5
    magnitude = rint(features.repaired_magnitude() * 10) / 10
    has_mmi = valid_intensity("mmi").isNotNull().cast("double")
    events = events.withColumn("expected", predicted_intensity).withColumn(
        "shaking", imputed_intensity
    )
    return features.with_features(
        events, [intensity, has_mmi, intensity * has_mmi, magnitude]
    )


def impute_alerts(
    events: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return ``predicted_alert`` for events outside the training set. ``held_out`` marks those with a true label."""
    levels = lit(list(ALERT_LEVELS))
    has_level = col("alert").isin(*ALERT_LEVELS)
    features_df = _build_features(events, training_end)
    label = when(has_level, array_position(levels, col("alert")) - 1)
    training_df = features.build_training_set(features_df, label, training_end)
    inference_df = features_df.where(~(features.is_before(training_end) & has_level))
    if training_df is None:
        scored_df = inference_df.withColumn("prediction", lit(0))
    else:
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=1e-4, tol=1e-4, maxIter=50
        )
        scored_df = estimator.fit(
            training_df.groupBy("features", "label").count()
        ).transform(inference_df)
    predicted_alert = levels[col("prediction").cast("int")]
    return scored_df.select(
        "id",
        "alert",
        has_level.alias("held_out"),
        predicted_alert.alias("predicted_alert"),
    )
