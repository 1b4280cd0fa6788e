"""Probability calibration for raw classifier margins."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tremorlake.operators.ranking import with_row_number


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


class PlattScaler(NamedTuple):
    """Maps margins to probabilities with a fitted logistic curve (Platt, 1999)."""

    slope: float
    intercept: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each margin."""
        return sigmoid(self.slope * margins + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, max_iter: int = 100
    ) -> PlattScaler:
        """Fit with damped Newton's method. Label smoothing keeps the slope finite for separable classes."""
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (np.logaddexp(0.0, logits) - targets * logits).sum()

        weights = np.zeros(2)
        for _ in range(max_iter):
            probs = sigmoid(inputs @ weights)
            hessian = inputs.T @ (
                inputs * (probs * (1 - probs))[:, None]
            ) + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*weights.tolist())

    @classmethod
    def fit_table(cls, scored_df: DataFrame, max_iter: int = 100) -> PlattScaler:
        """Fit on a materialized DataFrame of ``margin`` and ``label``. Each iteration runs one full aggregation."""
        is_positive = col("label") == 1
        margin = col("margin")
        num_positives, num_negatives = scored_df.agg(
            count_if(is_positive), count_if(~is_positive)
        ).first()
        target = when(is_positive, (num_positives + 1) / (num_positives + 2)).otherwise(
            1 / (num_negatives + 2)
        )

        def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logit = float(weights[0]) * margin + float(weights[1])
            softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
            error = exp(logit - softplus) - target
            variance = exp(logit - 2 * softplus)
            terms = (
                softplus - target * logit,
                error * margin,
                error,
                variance * margin**2,
                variance * margin,
                variance,
            )
            sums = np.array(
                scored_df.agg(*(zeroifnull(F.sum(term)) for term in terms)).first()
            )
            return sums[0], np.linalg.solve(
                np.array([sums[3:5], sums[4:6]]) + 1e-9 * np.eye(2), sums[1:3]
            )

        weights = np.zeros(2)
        loss, step = compute_loss_and_step(weights)
        for _ in range(max_iter):
            if np.abs(step).max() < 1e-8:
                weights -= step
                break
            next_loss, next_step = compute_loss_and_step(weights - step)
            if next_loss > loss * (1 + 1e-9):
                step /= 2
            else:
                weights, loss, step = weights - step, next_loss, next_step
        # Round because the last digits depend on the order in which the tasks' partial sums are merged.
        return cls(*weights.round(10).tolist())


class RobustPlattScaler(NamedTuple):
    """A ``PlattScaler`` for heavy-tailed margins, where a few outliers would otherwise flatten the curve.

    Margins are arcsinh-transformed: roughly linear up to ``unit``, the median absolute margin, and logarithmic beyond.
    """

    unit: float
    curve: PlattScaler

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each margin."""
        return self.curve.probability(np.arcsinh(margins / self.unit))

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> RobustPlattScaler:
        """Fit ``unit`` and ``curve``. ``unit`` defaults to 1 if all margins are zero."""
        unit = float(np.median(np.abs(margins[margins != 0]))) if margins.any() else 1.0
        return cls(unit, PlattScaler.fit(np.arcsinh(margins / unit), labels))

    @classmethod
    def fit_table(cls, scored_df: DataFrame) -> RobustPlattScaler:
        """Fit on a materialized DataFrame of ``margin`` and ``label`` without collecting its rows to the driver."""
        abs_margins_df = scored_df.where(col("margin") != 0).select(
            F.abs("margin").alias("size")
        )
        is_median_row = F.abs(2 * col("place") - 1 - abs_margins_df.count()) <= 1
        unit = (
            with_row_number(abs_margins_df, ["size"], "place")
            .where(is_median_row)
            .agg(avg("size"))
            .first()[0]
            or 1.0
        )
        return cls(
            unit,
            PlattScaler.fit_table(
                scored_df.withColumn("margin", asinh(col("margin") / unit))
            ),
        )
