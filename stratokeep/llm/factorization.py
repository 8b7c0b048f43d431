"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from stratokeep.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    row_sums,
)

_BATCH_ROWS = 64
_MIN_STEPS = 200


class SparseRows(NamedTuple):
    """Sparse rows in CSR format: feature indices, their values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        starts = self.offsets[row_indices]
        ends = self.offsets[row_indices + 1]
        _, positions = expand_ranges(starts, ends)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(ends - starts),
        )


@dataclass
class FactorizationMachine:
    """A model with a bias, linear weights and latent factors for pairwise feature interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        *,
        rank: int = 8,
        epochs: int = 3,
        learning_rate: float = 0.1,
        l2_penalty: float = 0.02,
    ) -> Self:
        """Minimize log loss with AdaGrad. With no training rows, the model always predicts 0.5."""
        rng = np.random.default_rng(0)
        prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        factors = rng.normal(0, 0.02 if len(labels) else 0, (num_features, rank))
        model = cls(
            prior_log_odds,
            np.zeros(num_features, np.float32),
            factors.astype(np.float32),
        )
        if not len(labels):
            return model
        sum_squared_gradients = np.ones((num_features, 1 + rank), np.float32)
        num_batches = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // num_batches)):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), num_batches
            ):
                gradient = model.gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += l2_penalty * np.column_stack([model.weights, model.factors])
                sum_squared_gradients += gradient**2
                update = learning_rate * gradient / np.sqrt(sum_squared_gradients)
                model.weights -= update[:, 0]
                model.factors -= update[:, 1:]
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log loss, one row per feature: weight, then factors."""
        probabilities, scaled_factors, factor_sums = self._forward(rows)
        row_indices = offsets_to_row_indices(rows.offsets)
        weight_grads = (probabilities - labels)[row_indices] * rows.values
        grads = [
            weight_grads,
            *((factor_sums[row_indices] - scaled_factors).T * weight_grads),
        ]
        num_features = len(self.weights)
        return np.column_stack(
            [np.bincount(rows.features, grad, num_features) for grad in grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a linear-time forward pass: interactions = (squared sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = row_sums(scaled_factors, rows.offsets)
        sum_of_squares = row_sums(
            np.einsum("ij,ij->i", scaled_factors, scaled_factors), rows.offsets
        )
        linear = row_sums(self.weights[rows.features] * rows.values, rows.offsets)
        logits = (
            self.bias + linear + ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), scaled_factors, factor_sums
