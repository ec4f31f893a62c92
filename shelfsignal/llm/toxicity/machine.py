"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse rows.

Each feature has a weight and a short vector of latent factors. Two features in the same row contribute the dot
product of their vectors, so an interaction can matter even if neither feature does alone. The sum over all pairs
takes time linear in the row's number of non-zero entries.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SLICE_ENTRIES = 1 << 20


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the ``row`` (ascending), ``feature`` and ``value`` of each non-zero entry."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def totals_by_feature(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``row_values`` over the rows that contain each feature."""
        totals = np.zeros(n_features)
        for start in range(0, len(self.row), SLICE_ENTRIES):
            chunk = slice(start, start + SLICE_ENTRIES)
            totals += np.bincount(
                self.feature[chunk], row_values[self.row[chunk]], n_features
            )
        return totals

    def only(self, features: np.ndarray, n_features: int) -> "SparseRows":
        """Select the entries of ``features``, reindexing the features in the order given."""
        index_map = np.full(n_features, -1, np.int32)
        index_map[features] = np.arange(len(features))
        mask = (index_map >= 0)[self.feature]
        return SparseRows(
            self.n_rows, self.row[mask], index_map[self.feature[mask]], self.value[mask]
        )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum each row of ``values`` by group."""
    return np.stack([np.bincount(groups, row, n_groups) for row in values])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose ``parameters`` have one column per feature: the weight in row 0, followed by the factors."""

    bias: float
    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each entry's scaled parameters, and their per-row sums."""
        scaled_parameters = self.parameters.take(rows.feature, axis=1) * rows.value
        sums = _sum_by_group(rows.row, scaled_parameters, rows.n_rows)
        sum_of_squares = np.bincount(
            rows.row, np.square(scaled_parameters[1:]).sum(axis=0), rows.n_rows
        )
        logits = (
            self.bias + sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        )
        return logits, scaled_parameters, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self._forward(rows)[0])

    def losses(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the cross-entropy loss of each row."""
        return np.logaddexp(0, (1 - 2 * labels) * self._forward(rows)[0])

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to the bias and the parameters."""
        logits, scaled_parameters, sums = self._forward(rows)
        errors = (_sigmoid(logits) - labels) / rows.n_rows
        partials = sums.take(rows.row, axis=1) - scaled_parameters
        partials[0] = 1
        return errors.sum(), _sum_by_group(
            rows.feature,
            partials * (errors[rows.row] * rows.value),
            self.parameters.shape[1],
        )
