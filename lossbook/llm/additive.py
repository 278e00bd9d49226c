"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds of a row is a sum of lookup table entries: one table per feature, indexed by the
feature's bin, and one per selected feature pair (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lossbook.llm.arrays import sigmoid

# L2 regularisation added to each leaf's Hessian, to shrink updates for leaves with few samples.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Each round fits one shallow tree for each term in turn."""

    rounds: int = 60
    learning_rate: float = 0.05
    bins: int = 32
    pairs: int = 8
    pair_bins: int = 8


@dataclass(frozen=True)
class Term:
    """The lookup table for a feature or feature pair, with the bin ``edges`` along each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = map(np.searchsorted, self.edges, samples.T[list(self.features)])
        return np.ravel_multi_index(tuple(bin_indices), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An interpretable model: each of the ``terms`` holds its features' log-odds contribution."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: Boosting = Boosting(),
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by estimated gain, then boost the top pairs.

    Unless both classes are present, return an intercept-only model of the smoothed positive rate.
    """
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    weights = weights / weights.mean()
    logits = np.full(len(samples), intercept)

    def compute_histograms(term: Term, cell_indices: np.ndarray) -> list[np.ndarray]:
        """Sum the gradient and negative Hessian of the log-likelihood in each cell."""
        probabilities = sigmoid(logits)
        return [
            np.bincount(cell_indices, weights * values, term.table.size).reshape(
                term.table.shape
            )
            for values in (labels - probabilities, probabilities * (1 - probabilities))
        ]

    def boost(terms: list[Term], fit_tree) -> None:
        indices_per_term = [term.cells(samples) for term in terms]
        for _ in range(config.rounds):
            for term, cell_indices in zip(terms, indices_per_term, strict=True):
                step = config.learning_rate * fit_tree(
                    *compute_histograms(term, cell_indices)
                )
                term.table[...] += step
                logits[...] += step.ravel()[cell_indices]

    def estimate_gain(term: Term) -> float:
        gradient, hessian = compute_histograms(term, term.cells(samples))
        return float((_fit_quadrant_tree(gradient, hessian) * gradient).sum())

    features = range(samples.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (config.bins, config.pair_bins)
    )
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    boost(main_effects, _fit_interval_tree)
    interactions = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(interactions, key=estimate_gain, reverse=True)[: config.pairs]
    boost(interactions, _fit_quadrant_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, midway between adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Greedily fit a tree of the given depth and return the Newton step for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(
            len(gradient), gradient.sum() / (hessian.sum() + _LEAF_L2_PENALTY)
        )
    gains = (
        _compute_split_sums(gradient, 0) ** 2
        / (_compute_split_sums(hessian, 0) + _LEAF_L2_PENALTY)
    ).sum(axis=0)
    split_index = gains[:-1].argmax() + 1
    child_slices = slice(split_index), slice(split_index, None)
    return np.concatenate(
        [_fit_interval_tree(gradient[s], hessian[s], depth - 1) for s in child_slices]
    )


def _fit_quadrant_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Find the best pair of splits, one per axis, and return the Newton step for each cell."""
    gradient_sums, hessian_sums = (
        _compute_split_sums(_compute_split_sums(histogram, -1), -2)
        for histogram in (gradient, hessian)
    )
    steps = gradient_sums / (hessian_sums + _LEAF_L2_PENALTY)
    split_row, split_col = np.unravel_index(
        (steps * gradient_sums).sum(axis=(0, 1)).argmax(), gradient.shape
    )
    row_indices, col_indices = np.indices(gradient.shape)
    return steps[
        (row_indices > split_row).astype(int),
        (col_indices > split_col).astype(int),
        split_row,
        split_col,
    ]


def _compute_split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Stack the left (inclusive) and right sums of each split along ``axis`` on a new axis 0."""
    left_sums = histogram.cumsum(axis=axis)
    return np.stack([left_sums, histogram.sum(axis=axis, keepdims=True) - left_sums])
