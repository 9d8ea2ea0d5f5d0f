"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size.

The models are plain arrays, so inference can run in the same task that computes the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row; the children of node ``n`` are ``2n`` and ``2n + 1``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Minimise logistic loss using Newton boosting with histogram-based splits."""
        bin_edges = np.array([_cuts(column, labels) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        shape = (num_trees, 1 << depth)
        model = cls(bias, np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        margins = np.full(len(samples), bias)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.ones(len(samples), int)
            for width in 1 << np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes - width, width, residuals, hessians
                )
                features[width : 2 * width] = feature
                thresholds[width : 2 * width] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            leaf_indices = nodes - len(leaves)
            residual_sums, hessian_sums = (
                np.bincount(leaf_indices, weights, len(leaves))
                for weights in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[leaf_indices]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        margins = np.full(len(samples), self.bias)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return margins


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing mapping from log odds to the observed fraction of positive labels."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
        unique_margins, group_ids = np.unique(margins, return_inverse=True)
        pools = []
        for margin, positives, size in zip(
            unique_margins, np.bincount(group_ids, labels), np.bincount(group_ids)
        ):
            min_margin = margin
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_size = pools.pop()
                positives = positives + prev_positives
                size = size + prev_size
            pools.append((min_margin, margin, positives, size))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities.

        A small weight on the raw probability preserves the ranking within each pool.
        """
        return 0.999 * np.interp(margins, self.margins, self.shares) + 0.001 * _sigmoid(
            margins
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _cuts(column: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return bin edges midway between per-class quantiles, so both classes get equal resolution."""
    levels = np.linspace(0, 1, _NUM_BINS // 2)
    quantiles = np.unique(
        [np.quantile(column[labels == label], levels) for label in np.unique(labels)]
    )
    return np.pad(
        (quantiles[1:] + quantiles[:-1]) / 2,
        (0, _NUM_BINS + 1 - len(quantiles)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a tree level."""
    node_bins = bins + nodes * _NUM_BINS

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(indices, values, width * _NUM_BINS) for indices in node_bins]
        )
        return (
            histograms.reshape(len(bins), width, _NUM_BINS)
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    left_resid = compute_left_sums(residuals)
    left_hess = compute_left_sums(hessians)
    gain = left_resid**2 / (left_hess + _L2_PENALTY)
    gain += (left_resid[..., -1:] - left_resid) ** 2 / (
        left_hess[..., -1:] - left_hess + _L2_PENALTY
    )
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), _NUM_BINS)
