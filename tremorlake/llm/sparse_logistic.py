"""Multinomial logistic regression over sparse binary features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse binary matrix with ``count`` rows, stored as (row, feature) index pairs sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    count: int

    def between(self, start: int, stop: int) -> SparseRows:
        """Return the rows in ``[start, stop)``, reindexed from 0."""
        lo, hi = np.searchsorted(self.rows, [start, stop])
        return SparseRows(
            self.rows[lo:hi] - start,
            self.features[lo:hi],
            min(stop, self.count) - start,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SparseLogisticModel(NamedTuple):
    """A linear model with a (features, classes) weight matrix and a bias per class."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, inputs: SparseRows) -> np.ndarray:
        """Compute the class logits for each input row."""
        logits = np.tile(self.bias, (inputs.count, 1))
        row_starts = np.flatnonzero(np.diff(inputs.rows, prepend=-1))
        logits[inputs.rows[row_starts]] += np.add.reduceat(
            self.weights[inputs.features], row_starts, axis=0
        )
        return logits

    @classmethod
    def fit(
        cls,
        inputs: SparseRows,
        labels: np.ndarray,
        shape: tuple[int, int],
        *,
        epochs: int = 8,
        batch_size: int = 128,
        learning_rate: float = 0.5,
        l2: float = 1e-3,
    ) -> SparseLogisticModel:
        """Fit weights of the given (features, classes) ``shape`` with AdaGrad. Input rows must already be shuffled."""
        model = cls(np.zeros(shape), np.zeros(shape[1]))
        accumulators = [np.full_like(param, 1.0) for param in model]
        for start in list(range(0, inputs.count, batch_size)) * epochs:
            batch = inputs.between(start, start + batch_size)
            errors = softmax(model.logits(batch))
            errors[np.arange(batch.count), labels[start : start + batch.count]] -= 1
            class_gradients = [
                np.bincount(batch.features, class_errors[batch.rows], shape[0])
                for class_errors in errors.T
            ]
            gradients = np.column_stack(
                class_gradients
            ) + l2 * model.weights, errors.sum(axis=0)
            for param, gradient, accumulator in zip(model, gradients, accumulators):
                accumulator += gradient**2
                param -= learning_rate * gradient / np.sqrt(accumulator)
        return model
