"""A classifier chain of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, 2009).

Each classifier predicts one label from the features and the probabilities of the preceding labels.
Training uses out-of-fold probabilities, so a classifier does not rely on them more than their
accuracy on unseen rows justifies.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lossbook.llm.arrays import sigmoid

_NEWTON_STEPS = 25
_GRADIENT_STEPS = 30


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. ``vector`` has one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns and reindex them from 0."""
        index_map = np.full(self.shape[1], -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        selected = np.flatnonzero((index_map >= 0)[self.columns])
        entries = (
            self.rows[selected],
            index_map[self.columns[selected]],
            self.values[selected],
        )
        return SparseRows(*entries, (self.shape[0], len(columns)))

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return the matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.append(self.rows, rows),
            np.append(self.columns, columns + self.shape[1]),
            np.append(self.values, dense),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


@dataclass(frozen=True)
class ChainConfig:
    """Hyperparameters for training the classifier chain."""

    folds: int = 3
    penalty: float = 1.0
    # Minimum ratio of a feature's frequency in positive rows to its frequency in negative rows.
    min_ratio: float = 5.0
    # Minimum likelihood-ratio statistic for a feature to be selected (p < 0.005).
    min_statistic: float = 7.9
    # Maximum number of features per classifier; the most significant are selected.
    max_features: int = 20_000


@dataclass(frozen=True)
class ChainClassifier:
    """Logistic regression on selected features, preceding label probabilities and an intercept."""

    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        """Predict the probability of this classifier's label for each row."""
        return sigmoid(_inputs(features, self.columns, prev_probs).times(self.weights))


def predict_chain(
    classifiers: list[ChainClassifier], features: SparseRows
) -> np.ndarray:
    """Predict label probabilities for each row, with one column per label."""
    probs = np.zeros((features.shape[0], len(classifiers)))
    for label_idx, classifier in enumerate(classifiers):
        probs[:, label_idx] = classifier.probabilities(features, probs[:, :label_idx])
    return probs


def fit_chain(
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    groups: np.ndarray,
    config: ChainConfig = ChainConfig(),
) -> list[ChainClassifier]:
    """Fit one classifier per column of the boolean ``labels``. Rows in a group share a fold."""
    folds = groups % config.folds
    out_of_fold = np.zeros(labels.shape)
    classifiers = []
    for label_idx, label in enumerate(labels.T):
        prev_probs = out_of_fold[:, :label_idx]
        # Count rows by fold, label value and feature.
        bins = (folds * 2 + label)[features.rows] * features.shape[1] + features.columns
        counts = np.bincount(bins, minlength=config.folds * 2 * features.shape[1])
        counts = counts.reshape(config.folds, 2, features.shape[1])
        # The extra last fold is empty, so the final model is trained on all rows.
        for fold in range(config.folds + 1):
            is_train = folds != fold
            train_counts = counts[np.arange(config.folds) != fold].sum(axis=0)
            columns, scales = _select_features(
                train_counts, np.bincount(label[is_train], minlength=2), config
            )
            inputs = _inputs(features, columns, prev_probs)
            # Features that are more predictive on their own are regularized less.
            prior_stds = np.concatenate([scales, np.ones(label_idx), [10.0]])
            coefs = _fit_logistic_regression(
                inputs, label, weights * is_train, config.penalty / prior_stds**2
            )
            out_of_fold[~is_train, label_idx] = sigmoid(inputs.times(coefs))[~is_train]
        classifiers.append(ChainClassifier(columns, coefs))
    return classifiers


def commonness_ratio(counts: Sequence, totals: Sequence[int]):
    """Return a feature's frequency ratio of positive to negative rows, smoothed towards 1.

    Both arguments are (negative, positive) row counts. ``counts`` may hold arrays or columns.
    """
    smoothed_total = sum(totals) + 2
    neg_freq, pos_freq = (
        counts[i] * (smoothed_total / (totals[i] + 1)) + 1 for i in (0, 1)
    )
    return pos_freq / neg_freq


def _inputs(
    features: SparseRows, columns: np.ndarray, prev_probs: np.ndarray
) -> SparseRows:
    return features.only(columns).beside(
        np.column_stack([prev_probs, np.ones(len(prev_probs))])
    )


def _select_features(
    counts: np.ndarray, totals: np.ndarray, config: ChainConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features positively associated with the label and their log frequency ratios."""
    prior = (totals[:, None] + 1) / (totals.sum() + 2)
    ratios = commonness_ratio(counts, totals)
    columns = np.flatnonzero(ratios >= config.min_ratio)
    observed = np.stack([counts[:, columns], totals[:, None] - counts[:, columns]])
    expected = observed.sum(axis=1, keepdims=True) * prior
    log_ratio = np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    statistic = 2 * (observed * log_ratio).sum(axis=(0, 1))
    top_indices = np.argsort(-statistic, kind="stable")[: config.max_features]
    columns = columns[top_indices[statistic[top_indices] >= config.min_statistic]]
    return columns, np.log(ratios[columns])


def _fit_logistic_regression(
    inputs: SparseRows, label: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with the Newton conjugate gradient method."""
    transposed = inputs.transposed()
    squared = transposed._replace(values=inputs.values**2)

    def loss(candidate: np.ndarray) -> float:
        logits = inputs.times(candidate)
        return (
            weights @ (np.logaddexp(0, logits) - label * logits)
            + penalties @ candidate**2 / 2
        )

    coefs = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs.times(coefs))
        curvature = weights * probs * (1 - probs)
        residual = transposed.times(weights * (label - probs)) - penalties * coefs
        diagonal = squared.times(curvature) + penalties
        step = np.zeros_like(coefs)
        direction = residual / diagonal
        sq_norm = initial_sq_norm = residual @ direction
        if sq_norm < 1e-8:
            break
        for _ in range(_GRADIENT_STEPS):
            hess_vec = (
                transposed.times(curvature * inputs.times(direction))
                + penalties * direction
            )
            step_size = sq_norm / (direction @ hess_vec)
            step = step + step_size * direction
            residual = residual - step_size * hess_vec
            sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
            if sq_norm < 1e-4 * initial_sq_norm:
                break
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        current_loss = loss(coefs)
        while loss(coefs + step) > current_loss:
            step /= 2
        coefs += step
    return coefs
