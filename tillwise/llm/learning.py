"""Lightweight models for in-memory training data: logistic regression and gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_reg: float = 0.1, num_iters: int = 30
) -> np.ndarray:
    """Fit logistic regression weights with Newton's method. L2 regularisation keeps them finite on separable data."""
    weights = np.zeros(features.shape[1])
    penalty = l2_reg * np.eye(features.shape[1])
    for _ in range(num_iters):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
    return weights


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted symmetric trees: all nodes of a level share a split, so each level is one bit of the leaf index.

    Tree `t` tests whether the feature `columns[t, level]` exceeds `cuts[t, level]`, and adds `leaves[t, leaf]`.
    """

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the log loss with a Newton step per tree. Each tree samples a random half of the features."""
        quantiles = np.arange(_BINS) / _BINS
        thresholds = [
            np.unique(np.quantile(np.unique(values), quantiles, method="lower"))
            for values in features.T
        ]
        bins = [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
        model = cls(
            np.zeros((num_trees, depth), int),
            np.zeros((num_trees, depth), features.dtype),
            np.zeros((num_trees, 2**depth)),
        )
        log_odds = np.zeros(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(num_trees):
            probs = sigmoid(log_odds)
            grad, hess, leaf_ids = (
                probs - labels,
                probs * (1 - probs),
                np.zeros(len(labels), int),
            )
            sampled_columns = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
            for level in range(depth):
                gains = {
                    column: _compute_split_gains(
                        leaf_ids,
                        2**level,
                        bins[column],
                        len(thresholds[column]),
                        grad,
                        hess,
                    )
                    for column in sampled_columns
                }
                column = max(gains, key=lambda candidate: gains[candidate].max())
                best_split = gains[column].argmax()
                model.columns[tree, level], model.cuts[tree, level] = (
                    column,
                    thresholds[column][best_split],
                )
                leaf_ids = 2 * leaf_ids + (bins[column] > best_split)
            grad_sums, hess_sums = (
                np.bincount(leaf_ids, values, 2**depth) for values in (grad, hess)
            )
            model.leaves[tree] = -learning_rate * grad_sums / (hess_sums + 1)
            log_odds += model.leaves[tree][leaf_ids]
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        by_column = np.ascontiguousarray(features.T)
        scores = np.zeros(len(features))
        for columns, thresholds, leaf_values in zip(
            self.columns, self.cuts, self.leaves
        ):
            leaf_ids = np.zeros(len(features), np.uint16)
            for column, threshold in zip(columns, thresholds):
                leaf_ids = 2 * leaf_ids + (by_column[column] > threshold)
            scores += leaf_values[leaf_ids]
        return scores


def _compute_split_gains(
    leaf_ids: np.ndarray,
    num_leaves: int,
    bins: np.ndarray,
    num_thresholds: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> np.ndarray:
    """Return the loss reduction, up to a constant, from splitting every leaf at each of a feature's thresholds."""
    histogram_idx = leaf_ids * (num_thresholds + 1) + bins
    cum_grad, cum_hess = (
        np.bincount(histogram_idx, values, num_leaves * (num_thresholds + 1))
        .reshape(num_leaves, -1)
        .cumsum(axis=1)
        for values in (grad, hess)
    )
    left_gain = cum_grad**2 / (cum_hess + 1)
    right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (cum_hess[:, -1:] - cum_hess + 1)
    return (left_gain + right_gain).sum(axis=0)[:-1]
