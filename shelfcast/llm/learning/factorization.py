"""Second-order factorization machine for binary classification, based on Rendle, "Factorization Machines" (2010)."""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.learning.descent import (
    logistic_loss,
    minimise,
    prior_margin,
    sigmoid,
)
from shelfcast.llm.learning.sparse import SparseRows


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier with log-odds ``intercept + sum(w[i] x[i]) + sum(dot(v[i], v[j]) x[i] x[j] for i < j)``.

    ``w`` is ``weights``, and ``v[i]`` is column ``i`` of ``factors``.
    """

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.margins(rows, self.factor_sums(rows)))

    def factor_sums(self, rows: SparseRows) -> np.ndarray:
        """Compute ``sum(v[i] x[i])`` for each latent factor and row."""
        return np.array([rows.dot(factor) for factor in self.factors]).reshape(
            len(self.factors), len(rows)
        )

    def margins(self, rows: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        """Return the log-odds, computing pairwise interactions as (square of the sum - sum of squares) / 2."""
        interactions = (factor_sums**2).sum(axis=0) - _square_values(rows).dot(
            (self.factors**2).sum(axis=0)
        )
        return self.intercept + rows.dot(self.weights) + interactions / 2


def fit_factorization(
    rows: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rank: int,
    penalty: float,
    factor_penalties: np.ndarray,
    max_iter: int = 80,
) -> FactorizationMachine:
    """Fit an L2-regularized factorization machine with ``rank`` latent factors per feature.

    ``penalty`` applies to the linear weights, and ``factor_penalties`` holds one penalty per feature for its factors.
    The linear weights are fitted first as a warm start, then jointly with factors initialized from a fixed seed.
    If either class is missing, the model predicts the smoothed positive rate for every row.
    """
    dim = len(factor_penalties)

    def build_model(params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(
            params[0], params[1 : dim + 1], params[dim + 1 :].reshape(rank, dim)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        sums = model.factor_sums(rows)
        loss, margin_grads = logistic_loss(
            model.margins(rows, sums), labels, sample_weights
        )
        diag = squares.transposed_dot(margin_grads, dim)
        factor_grads = (
            rows.transposed_dot(margin_grads * sums[k], dim) - diag * model.factors[k]
            for k in range(rank)
        )
        gradient = (
            np.concatenate([rows.transposed_dot(margin_grads, dim), *factor_grads])
            + penalties * params[1:]
        )
        return loss + penalties @ params[1:] ** 2 / 2, np.append(
            margin_grads.sum(), gradient
        )

    initial = np.append(
        prior_margin(labels, sample_weights), np.zeros((rank + 1) * dim)
    )
    if len(set(labels)) < 2:
        return build_model(initial)
    squares = _square_values(rows)
    penalties = np.append(np.full(dim, penalty), np.tile(factor_penalties, rank))
    if rank:
        linear = fit_factorization(
            rows, labels, sample_weights, 0, penalty, factor_penalties, max_iter
        )
        initial = np.hstack(
            [
                linear.intercept,
                linear.weights,
                np.random.default_rng(0).normal(0, 0.1, rank * dim),
            ]
        )
    return build_model(minimise(objective, initial, max_iter, convex=not rank))


def _square_values(rows: SparseRows) -> SparseRows:
    return SparseRows(rows.offsets, rows.buckets, rows.amounts**2)
