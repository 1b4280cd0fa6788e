"""Rank events for review by multivariate outlier score.

The baseline is a multivariate normal distribution over scaled measurements. Each event is scored only on its
non-null measurements, so missing values are not anomalous in themselves. Placeholder values are, as are values
that are plausible alone but inconsistent with the others, such as violent shaking from a tiny earthquake.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, desc, pandas_udf, struct

from tremorlake.analytics.catalog_checks import PLAUSIBLE_RANGES
from tremorlake.functions.numbers import finite_or_null, in_range_or_null
from tremorlake.operators.ranking import with_row_number

MEASUREMENTS = ("magnitude", "depth", "mmi", "cdi", "nst", "gap", "dmin")
_SKEWED_UNITS = {"depth": 5.0, "nst": 1.0, "gap": 1.0, "dmin": 0.02}
_RANGES = PLAUSIBLE_RANGES | {"dmin": (0, 180)}
_LARGEST_OFFSET = 1e100


def _scale_measurement(name: str, value: Column) -> Column:
    """Apply asinh to skewed measurements, since it is logarithmic above their unit and accepts negative values."""
    return asinh(value / _SKEWED_UNITS[name]) if name in _SKEWED_UNITS else value


@dataclass(frozen=True)
class BaselineStats:
    """The mean vector and covariance matrix of the scaled measurements."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, events: DataFrame) -> BaselineStats:
        """Fit to all plausible values in two passes. Each covariance uses pairwise-complete observations."""
        scaled = events.select(
            *(
                _scale_measurement(name, in_range_or_null(name, *_RANGES[name])).alias(
                    name
                )
                for name in MEASUREMENTS
            )
        )

        def compute_means(exprs: Iterable[str]) -> np.ndarray:
            return np.array(
                scaled.selectExpr(
                    *(f"coalesce(avg({expr}), 0)" for expr in exprs)
                ).first()
            )

        mean = compute_means(MEASUREMENTS)
        deviations = [
            f"({name} - {column_mean!r}D)"
            for name, column_mean in zip(MEASUREMENTS, mean.tolist())
        ]
        covariance = np.zeros((len(mean), len(mean)))
        covariance[np.triu_indices(len(mean))] = compute_means(
            map(" * ".join, combinations_with_replacement(deviations, 2))
        )
        # A pairwise covariance matrix may not be positive definite, so clip its eigenvalues to a minimum.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        return cls(mean, eigenvectors * np.maximum(eigenvalues, 0.01) @ eigenvectors.T)

    def _precisions(self) -> np.ndarray:
        """Return the zero-padded precision (inverse covariance) matrix for each bitmask of non-null measurements."""
        size = len(MEASUREMENTS)
        matrices = np.zeros((2**size, size, size))
        for bitmask, matrix in enumerate(matrices):
            present = np.ix_(
                *[[index for index in range(size) if bitmask >> index & 1]] * 2
            )
            matrix[present] = np.linalg.inv(self.covariance[present])
        return matrices

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``score``, in standard deviations, and ``suspect_column``, the column least consistent with the rest."""
        mean, precisions = self.mean, self._precisions()

        @pandas_udf("score double, suspect_column string")
        def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
            present = batch.notna().to_numpy()
            deviations = (
                (batch - mean)
                .fillna(0)
                .clip(-_LARGEST_OFFSET, _LARGEST_OFFSET)
                .to_numpy()
            )
            precision = precisions[present @ 2 ** np.arange(len(mean))]
            weighted_deviations = np.einsum("nij,nj->ni", precision, deviations)
            squared_residuals = weighted_deviations**2 / np.where(
                present, precision.diagonal(axis1=1, axis2=2), 1
            )
            # The Wilson-Hilferty transform makes Mahalanobis distances comparable across degrees of freedom.
            dof = present.sum(axis=1).clip(min=1)
            variance = 2 / (9 * dof)
            score = (
                np.cbrt((weighted_deviations * deviations).sum(axis=1) / dof)
                - 1
                + variance
            ) / np.sqrt(variance)
            return pd.DataFrame(
                {
                    "score": score,
                    "suspect_column": batch.columns[squared_residuals.argmax(axis=1)],
                }
            )

        scaled = struct(
            *(
                _scale_measurement(name, finite_or_null(name).cast("double")).alias(
                    name
                )
                for name in MEASUREMENTS
            )
        )
        return events.withColumn("assessment", score_batch(scaled)).select(
            *events.columns, "assessment.*"
        )


def rank_outliers(events: DataFrame) -> DataFrame:
    """Return each event's measurements, score and suspect column, with review_rank 1 as the most anomalous."""
    scored = BaselineStats.fit(events).score(events.select("id", *MEASUREMENTS))
    ranked = with_row_number(scored, [desc("score"), "id"], "review_rank")
    return ranked.select("id", "review_rank", "score", "suspect_column", *MEASUREMENTS)
