"""Fit a factorization machine over all features, with sparsity penalties that keep most parameters at exactly zero.

Gradient descent updates an active set of features, which grows while the gain of any other feature or pair exceeds
its penalty. Zero factors have zero gradient, so pairs are found from the residuals and initialised explicitly.
"""

from typing import NamedTuple

import numpy as np

from shelfsignal.llm.toxicity.machine import FactorizationMachine, SparseRows
from shelfsignal.llm.toxicity.pairs import (
    FeaturePair,
    compute_pair_gain,
    find_candidate_interactions,
    log_likelihood_ratio,
)

STEPS = 300
LEARNING_RATE = 0.3
# Each round adds up to this many features, or up to the active set's size if that is larger. The rest are deferred.
MIN_NEW_FEATURES = 256
# Minimum decrease in total cost that counts as an improvement.
TOLERANCE = 1.0


class Penalties(NamedTuple):
    """Penalty strengths for the total loss: L1 on weights, L0 per feature with factors, and L2 on weights and factors."""

    weight: float
    factors: float
    square: float


class Fit(NamedTuple):
    """A factorization machine with a column for each of the sorted ``features``. All others have zero parameters."""

    features: np.ndarray
    machine: FactorizationMachine

    def widened(self, new_features: np.ndarray) -> "Fit":
        features = np.union1d(self.features, new_features)
        parameters = np.zeros((len(self.machine.parameters), len(features)))
        parameters[:, np.searchsorted(features, self.features)] = (
            self.machine.parameters
        )
        return Fit(features, FactorizationMachine(self.machine.bias, parameters))

    def without_zeros(self) -> "Fit":
        is_nonzero = self.machine.parameters.any(axis=0)
        return Fit(
            self.features[is_nonzero],
            FactorizationMachine(
                self.machine.bias, self.machine.parameters[:, is_nonzero]
            ),
        )

    def with_pair(self, pair: FeaturePair, rng: np.random.Generator) -> "Fit":
        """Initialise an interaction by shifting both features' factors along a shared random direction."""
        pair_features = np.array([pair.one, pair.other])
        fit = self.widened(pair_features)
        factors = fit.machine.parameters[1:]
        direction = rng.normal(size=len(factors))
        direction /= np.linalg.norm(direction)
        factors[:, np.searchsorted(fit.features, pair_features)] += np.outer(
            direction, [1, pair.sign]
        )
        return fit


def _adaptive_lasso_scales(
    rows: SparseRows, n_features: int, labels: np.ndarray
) -> np.ndarray:
    """Compute adaptive lasso scales: each feature's gradient noise level times the probability that it is benign.

    This stops spurious weights from accumulating in long rows, while clearly predictive features share the weight.
    """
    n, n_positive = (
        rows.totals_by_feature(row_values, n_features)
        for row_values in (np.ones_like(labels), labels)
    )
    expected = n * n_positive.sum() / n.sum()
    null_odds = rows.n_rows * np.exp(
        -log_likelihood_ratio(n, n_positive, expected) * (n_positive > expected)
    )
    p_benign = 1 - n_positive / n / (1 + null_odds)
    return np.sqrt(1 + n - n_positive) * p_benign


class _Objective:
    """The training objective: total cross-entropy of the labelled rows plus the penalties."""

    def __init__(
        self,
        rows: SparseRows,
        n_features: int,
        labels: np.ndarray,
        penalties: Penalties,
    ):
        self.rows = rows
        self.n_features = n_features
        self.labels = labels
        self.penalties = penalties
        self.weight_costs = penalties.weight * _adaptive_lasso_scales(
            rows, n_features, labels
        )

    def losses(self, fit: Fit) -> np.ndarray:
        return fit.machine.losses(
            self.rows.only(fit.features, self.n_features), self.labels
        )

    def cost(self, fit: Fit) -> float:
        parameters = fit.machine.parameters
        return (
            self.losses(fit).sum()
            + self.weight_costs[fit.features] @ parameters[0]
            + self.penalties.factors * parameters[1:].any(axis=0).sum()
            + self.penalties.square * np.square(parameters).sum()
        )

    def descend(self, fit: Fit) -> Fit:
        """Run full-batch proximal Adam, soft-thresholding the weights by their L1 penalties after each step."""
        rows = self.rows.only(fit.features, self.n_features)
        l1_penalties = self.weight_costs[fit.features]
        result = fit.machine.parameters.copy()
        has_factors = result[1:].any(axis=0)
        trainable = result if has_factors.any() else result[:1]
        theta = np.append(fit.machine.bias, trainable)
        parameters = theta[1:].reshape(trainable.shape)
        mean = np.zeros_like(theta)
        variance = np.zeros_like(theta)
        for step in range(1, STEPS + 1):
            bias_grad, parameter_grad = FactorizationMachine(
                theta[0], parameters
            ).gradient(rows, self.labels)
            parameter_grad[1:] *= has_factors
            gradient = rows.n_rows * np.append(bias_grad, parameter_grad)
            gradient[1:] += 2 * self.penalties.square * theta[1:]
            mean += 0.2 * (gradient - mean)
            variance += 0.05 * (np.square(gradient) - variance)
            step_sizes = (
                LEARNING_RATE
                * (1 - (step - 1) / STEPS)
                / (np.sqrt(variance / (1 - 0.95**step)) + 1e-8)
            )
            theta -= step_sizes * mean / (1 - 0.8**step)
            parameters[0] = np.maximum(
                parameters[0] - step_sizes[1 : 1 + len(l1_penalties)] * l1_penalties, 0
            )
        trainable[:] = parameters
        return Fit(fit.features, FactorizationMachine(float(theta[0]), result))

    def settle(self, fit: Fit) -> Fit:
        """Optimise and grow the active set until no inactive feature's weight would lower the cost."""
        while True:
            fit = self.descend(fit)
            residuals = self.labels - fit.machine.probabilities(
                self.rows.only(fit.features, self.n_features)
            )
            gradient_ratios = self.rows.totals_by_feature(
                residuals, self.n_features
            ) / np.maximum(self.weight_costs, 1e-12)
            gradient_ratios[fit.features] = 0
            candidates = np.flatnonzero(gradient_ratios > 1)
            if not len(candidates):
                return fit.without_zeros()
            max_new_features = max(MIN_NEW_FEATURES, len(fit.features))
            fit = fit.widened(
                candidates[
                    np.argsort(-gradient_ratios[candidates], kind="stable")[
                        :max_new_features
                    ]
                ]
            )

    def pair_up(self, fit: Fit, rng: np.random.Generator) -> Fit:
        """Greedily add pairs, best first, while they lower the cost. Return the same ``fit`` object if none does."""
        data = self.rows, self.n_features, self.labels
        losses, cost = self.losses(fit), self.cost(fit)
        for pair in find_candidate_interactions(*data, losses, self.penalties.factors):
            if compute_pair_gain(pair, *data, losses) > self.penalties.factors:
                trial = self.descend(fit.with_pair(pair, rng))
                if (trial_cost := self.cost(trial)) > cost - TOLERANCE:
                    break
                fit = trial
                losses = self.losses(trial)
                cost = trial_cost
        return fit


def fit_factorization_machine(
    rows: SparseRows,
    n_features: int,
    labels: np.ndarray,
    n_factors: int,
    penalties: Penalties,
    seed: int,
) -> Fit:
    """Minimise the total cross-entropy plus ``penalties``, for rows whose values are all 1.

    Weights are constrained to be non-negative. Otherwise, enough benign text could mask a toxic term.
    """
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    fit = Fit(
        np.zeros(0, np.int64), FactorizationMachine(bias, np.zeros((1 + n_factors, 0)))
    )
    if not len(rows.row):
        return fit
    objective = _Objective(rows, n_features, labels, penalties)
    rng = np.random.default_rng(seed)
    fit = objective.settle(fit)
    while n_factors and (fit_with_pairs := objective.pair_up(fit, rng)) is not fit:
        fit = objective.settle(fit_with_pairs)
    return fit
