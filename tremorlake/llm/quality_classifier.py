"""Quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorlake.llm.boosting import BoostingParams, Forest, fit_forest
from tremorlake.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from tremorlake.llm.tasks import map_text_column
from tremorlake.llm.text_statistics import compute_text_statistics


def _features(texts: Sequence[bytes]) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for the 0/1 ``label_column`` on at most ``max_training_rows`` labelled documents.

    Features are computed on the executors, and only the small feature matrix is collected to the driver. See
    ``sample_training_data`` for label edge cases. With a single class the model predicts the smoothed class prior
    for every text, and with no labels it predicts 0.5.
    """
    features = map_text_column(
        docs.sparkSession,
        lambda texts: pa.array(list(_features(texts))),
        "array<double>",
    )
    sample = sample_training_data(docs, labels, label_column, max_training_rows)
    table = (
        sample.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        np.array(list(table["features"].to_numpy())),
        table["label"].to_numpy(),
        settings,
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing one. Does not shuffle.

    The score depends only on the full text, so duplicate rows get the same score and other columns may be null.
    Null text is scored as an empty string.
    """
    scores = map_text_column(
        docs.sparkSession,
        lambda texts: pa.array(model.probability(_features(texts))),
        "double",
    )
    return docs.withColumn("score", scores)
