"""Predict the probability that an event has the tsunami flag, which is high for large, shallow offshore events."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log, regexp_extract

from tremorlake.analytics.catalog_checks import null_if_implausible
from tremorlake.models import features
from tremorlake.models.features import TRAINING_END


def _feature_columns() -> list[Column]:
    """Return the model features. The distance to the nearest town comes from the title, which omits it in open sea."""
    town_km = regexp_extract("title", r" - (\d{1,5}) km ", 1).try_cast("int")
    return [
        features.repaired_magnitude(),
        features.depth_km() / 100,
        log(features.station_distance_km() + 10),
        log(coalesce(town_km, lit(300)) + 10),
        town_km.isNull(),
    ]


def train(
    events: DataFrame, model_path: str, training_end: datetime = TRAINING_END
) -> None:
    """Fit a logistic regression to the events before ``training_end`` and save it to ``model_path``.

    The path must not already exist. If there is no training data, the model predicts a probability of 0.5.
    """
    feature_cols = _feature_columns()
    training = features.build_training_set(
        features.with_features(events, feature_cols),
        null_if_implausible("tsunami"),
        training_end,
    )
    if training is None:
        training = features.with_features(
            events.sparkSession.range(2).toDF("label"), [lit(0)] * len(feature_cols)
        )
    LogisticRegression(regParam=1e-4, tol=1e-5).fit(training).save(model_path)


def score(events: DataFrame, model_path: str) -> DataFrame:
    """Return each event's stored tsunami flag and the ``probability`` predicted by a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        features.with_features(events, _feature_columns())
    )
    return scored.select(
        "id", "tsunami", vector_to_array(col("probability"))[1].alias("probability")
    )
