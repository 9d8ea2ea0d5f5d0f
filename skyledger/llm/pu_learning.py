"""Positive-unlabelled (PU) learning on dense features.

Unlabelled rows are a mixture in which a fraction, the class *prior*, is positive. With no labelled
negatives, the negative-class loss is estimated as the loss on unlabelled rows minus the prior times
the loss on positives. This unbiased estimate can go negative when the model overfits, in which case
it is corrected by gradient ascent (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Knots of each feature's curve, in standard deviations on either side of the positive-class mean.
_KNOTS = np.array([0.0, 1, 2, 3, 4, 6, 9])
_MIN_SCALE = 0.03
# Expected drop in the curve over each segment between knots. Near the mean, a drop supported by
# few positives is more likely to be noise.
_PRIOR_DROPS = np.array([0.1, 0.2, 0.5, 1, 3, 6])
_STEPS, _RATE = 300, 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """Additive model of the log odds, with one piecewise linear curve per feature.

    Each curve is non-increasing with distance from the positive-class mean, so out-of-distribution
    rows are not classified as positive through extrapolation.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log odds, independent of the other rows in the batch."""
        return (
            _piecewise_linear_basis(rows, self.centre, self.spread) * self.weights
        ).sum(axis=1)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability."""
        return _sigmoid(self.margins(rows))


def non_negative_risk(
    pos_margins: np.ndarray, unl_margins: np.ndarray, prior: float
) -> float:
    """Compute the non-negative logistic risk from the margins of positive and unlabelled rows."""
    positive_risk = prior * np.logaddexp(0, -pos_margins).mean()
    return positive_risk + max(
        0.0, _negative_class_risk(pos_margins, unl_margins, prior)
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> AdditiveModel:
    """Fit a model that minimises :func:`non_negative_risk`."""

    def loss_gradients(
        pos_margins: np.ndarray, unl_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if _negative_class_risk(pos_margins, unl_margins, prior) < 0:
            return prior * _sigmoid(pos_margins), -_sigmoid(unl_margins)
        return np.full_like(pos_margins, -prior), _sigmoid(unl_margins)

    return _fit_projected_adam(positives, unlabelled, loss_gradients)


def fit_positive_vs_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray
) -> AdditiveModel:
    """Fit a positive-vs-unlabelled classifier, which ranks rows as the true classifier would."""
    return _fit_projected_adam(
        positives, unlabelled, lambda p, u: (_sigmoid(p) - 1, _sigmoid(u))
    )


def estimate_class_prior(pos_counts: np.ndarray, unl_counts: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled rows from two histograms in ascending score order.

    Above any threshold, the fraction of unlabelled rows is at least the prior times the fraction of
    positives, with equality once no negatives remain. Uses the threshold that minimises the upper
    confidence bound on their ratio (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
    """
    totals = pos_counts.sum(), unl_counts.sum()
    tails = [
        counts[::-1].cumsum() / counts.sum() for counts in (pos_counts, unl_counts)
    ]
    pos_tail, unl_tail = (fractions[tails[0] > 0] for fractions in tails)
    error_bound = sum(np.sqrt(np.log(40) / (2 * total)) for total in totals)
    best_bin = np.argmin((unl_tail + error_bound) / pos_tail)
    return float(min(unl_tail[best_bin] / pos_tail[best_bin], 1.0))


def _negative_class_risk(
    pos_margins: np.ndarray, unl_margins: np.ndarray, prior: float
) -> float:
    return (
        np.logaddexp(0, unl_margins).mean()
        - prior * np.logaddexp(0, pos_margins).mean()
    )


def _fit_projected_adam(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    loss_gradients: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> AdditiveModel:
    """Fit with projected Adam, given ``loss_gradients`` with respect to the margins of both sets."""
    mean = positives.mean(axis=0)
    std = np.maximum(positives.std(axis=0), _MIN_SCALE)
    bases = [
        _piecewise_linear_basis(rows, mean, std).astype(np.float32)
        for rows in (positives, unlabelled)
    ]
    weights, moment1, moment2 = np.zeros((3, bases[0].shape[1]), np.float32)
    ridge = np.append(0, np.tile(_PRIOR_DROPS**-2, 2 * len(mean))) / len(positives)
    for step in range(1, _STEPS + 1):
        margin_grads = loss_gradients(*[basis @ weights for basis in bases])
        gradient = sum(
            grad @ basis / len(basis) for grad, basis in zip(margin_grads, bases)
        )
        gradient += ridge * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-6)
        )
        weights -= _RATE * (1 - step / _STEPS) * update
        weights[1:] = np.minimum(weights[1:], 0)
    return AdditiveModel(mean, std, weights)


def _piecewise_linear_basis(
    rows: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Expand rows to an intercept plus a 0-1 ramp per feature, side of the mean and knot interval."""
    z_scores = (rows - mean) / std
    knot_offsets = np.hstack([z_scores, -z_scores])[:, :, None] - _KNOTS[:-1]
    ramps = (knot_offsets / np.diff(_KNOTS)).clip(0, 1)
    return np.column_stack([np.ones(len(rows)), ramps.reshape(len(rows), -1)])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
