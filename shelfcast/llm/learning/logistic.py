"""Logistic regression on sparse features, calibrated with Platt scaling."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.learning.descent import (
    logistic_loss,
    minimise,
    prior_margin,
    sigmoid,
)
from shelfcast.llm.learning.samples import Sample
from shelfcast.llm.learning.sparse import SparseRows

CALIBRATION_SHARE = 0.25
# Calibration is unreliable with fewer rows per class than this.
MIN_CALIBRATION_ROWS = 5
BLOCK_ROWS = 256


@dataclass(frozen=True)
class LogisticModel:
    """One weight per hash bucket plus an intercept, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, feature_groups: Iterable[SparseRows]) -> np.ndarray:
        """Return the positive-class probability for each row, using the sum of ``feature_groups`` as its features."""
        return sigmoid(
            self.intercept + sum(group.dot(self.weights) for group in feature_groups)
        )


def fit_logistic(
    sample: Sample, dim: int, penalty: float, max_iter: int = 60
) -> LogisticModel:
    """Fit ``dim`` weights with an L2 ``penalty`` and calibrate them on a 25% holdout set.

    If the sample is too small for a holdout set, train on all of it and skip calibration. If either class is
    missing, the model predicts the smoothed positive rate for every row.
    """
    labels, weights = sample.labels, sample.weights
    if len(set(labels)) < 2:
        return LogisticModel(np.zeros(dim, np.float32), prior_margin(labels, weights))
    split = int(len(labels) * CALIBRATION_SHARE)
    if (
        min(
            (subset == label).sum()
            for subset in np.split(labels, [split])
            for label in (0, 1)
        )
        < MIN_CALIBRATION_ROWS
    ):
        split = 0
    coefs = _fit_coefficients(
        _blocks(sample.features[split:]),
        labels[split:],
        weights[split:],
        dim,
        penalty,
        max_iter,
    )
    slope, intercept = 1.0, 0.0
    if split:
        holdout_margins = _compute_margins(_blocks(sample.features[:split]), coefs)
        slope, intercept = platt_scaling(
            holdout_margins, labels[:split], weights[:split]
        )
    return LogisticModel(
        (slope * coefs[:-1]).astype(np.float32), slope * coefs[-1] + intercept
    )


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map ``margins`` to calibrated log-odds.

    Label smoothing keeps both finite when the classes are perfectly separable.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    smoothed_labels = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = logistic_loss(
            params[0] * margins + params[1], smoothed_labels, sample_weights
        )
        return loss, np.array([margin_grads @ margins, margin_grads.sum()])

    return minimise(objective, np.array([1.0, 0.0]), steps=100)


def _blocks(features: pa.Table) -> list[SparseRows]:
    return [SparseRows.from_arrow(batch) for batch in features.to_batches(BLOCK_ROWS)]


def _compute_margins(blocks: list[SparseRows], coefs: np.ndarray) -> np.ndarray:
    return np.concatenate([block.dot(coefs) for block in blocks]) + coefs[-1]


def _fit_coefficients(
    blocks: list[SparseRows],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    dim: int,
    penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Return the fitted weights, with the intercept as the last element."""
    split_indices = np.cumsum([len(block) for block in blocks])[:-1]
    # Precondition the problem by scaling the weights so that their curvature is similar to the intercept's.
    weight_scale = np.sqrt(penalty)
    scales = np.append(np.full(dim, weight_scale), 1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = logistic_loss(
            _compute_margins(blocks, params / scales), labels, sample_weights
        )
        block_grads = zip(
            blocks, np.split(margin_grads / weight_scale, split_indices), strict=True
        )
        gradient = (
            sum(block.transposed_dot(grads, dim) for block, grads in block_grads)
            + params[:-1]
        )
        return loss + params[:-1] @ params[:-1] / 2, np.append(
            gradient, margin_grads.sum()
        )

    return (
        minimise(
            objective,
            np.append(np.zeros(dim), prior_margin(labels, sample_weights)),
            max_iter,
        )
        / scales
    )
