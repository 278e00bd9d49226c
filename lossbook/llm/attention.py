"""A small causal self-attention network in numpy, with its gradients and optimizer.

One attention layer and one hidden layer predict the class of the next token (``piece``). Each text
is split into overlapping windows. The first ``overlap`` positions of a window are context only,
and each later position predicts the next token, so every token is predicted exactly once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from lossbook.llm.arrays import sizes_to_offsets, list_parent_indices, list_positions

Weights = dict[str, np.ndarray]

# Softmax needs no max subtraction while its denominator is between this and its reciprocal.
_MAX_SOFTMAX_SUM = math.exp(40)
# Lower scores are then negligible, and are clamped to this value so that no probability is zero.
_MIN_ATTENTION_SCORE = -60.0
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The defaults are small enough to train on every token of a corpus."""

    width: int = 8
    hidden: int = 16
    classes: int = 96
    window: int = 24
    overlap: int = 4

    @property
    def stride(self) -> int:
        """The number of tokens predicted per window."""
        return self.window - self.overlap

    def initial_weights(self, vocabulary: int, seed: int = 0) -> Weights:
        """Return randomly initialized weights for a vocabulary of size ``vocabulary``."""
        rng = np.random.default_rng(seed)
        shapes_and_stds = {
            "pieces": ((vocabulary, self.width), 0.3),
            "places": ((self.window, self.width), 0.3),
            "query": ((self.width, self.width), 1 / self.width),
            "own": ((self.width, self.hidden), self.width**-0.5),
            "attended": ((self.width, self.hidden), self.width**-0.5),
            "output": ((self.hidden, self.classes), 0.3 * self.hidden**-0.5),
        }
        return {
            name: rng.normal(0, std, shape).astype(np.float32)
            for name, (shape, std) in shapes_and_stds.items()
        }


class Windows(NamedTuple):
    """One row per window: its tokens plus the next token, its text index and its loss mask."""

    pieces: np.ndarray
    texts: np.ndarray
    counted: np.ndarray

    def batches(
        self, batch_size: int, order: np.ndarray | None = None
    ) -> Iterator["Windows"]:
        """Yield the windows in batches of ``batch_size``."""
        fields = (
            self if order is None else [field.take(order, axis=0) for field in self]
        )
        for start in range(0, len(self.texts), batch_size):
            yield Windows(*(field[start : start + batch_size] for field in fields))


def build_windows(
    token_ids: np.ndarray, offsets: np.ndarray, boundary_id: int, arch: Architecture
) -> Windows:
    """Build the windows that predict each text's tokens followed by a final ``boundary_id``.

    Texts are also left-padded with the boundary token, so no window spans two texts.
    """
    n_targets = np.diff(offsets) + 1
    window_offsets = sizes_to_offsets(-(-n_targets // arch.stride))
    text_idx = list_parent_indices(window_offsets)
    pos = list_positions(window_offsets) * arch.stride
    pad_size = arch.window + 1
    padded = np.insert(token_ids, np.repeat(offsets, pad_size), boundary_id)
    starts = offsets[text_idx] + pad_size * (text_idx + 1) + pos - arch.overlap - 1
    pieces = np.lib.stride_tricks.sliding_window_view(padded, pad_size)[starts]
    return Windows(
        pieces, text_idx, np.arange(arch.stride) < (n_targets[text_idx] - pos)[:, None]
    )


class ForwardPass:
    """A forward pass over a batch of windows (rows of ``pieces``)."""

    def __init__(self, weights: Weights, pieces: np.ndarray, overlap: int):
        self.weights, self.overlap = weights, overlap
        self.seen = weights["pieces"].take(pieces, axis=0)
        self.seen += weights["places"]
        batch_size, window, width = self.seen.shape
        self.own = self.seen[:, overlap:].reshape(-1, width)
        self.queries = (self.own @ weights["query"]).reshape(batch_size, -1, width)

        mask = _build_causal_mask(window, overlap, self.seen.dtype)
        self.attention, sums = _softmax_terms(
            self.queries, self.seen.transpose(0, 2, 1), mask
        )
        self.attention *= (1 / sums)[..., None]
        self.attended = (self.attention @ self.seen).reshape(-1, width)

        self.hidden = self.own @ weights["own"]
        self.hidden += self.attended @ weights["attended"]
        self.hidden.clip(0, np.inf, out=self.hidden)
        self.odds, self.total_odds = _softmax_terms(self.hidden, weights["output"])

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each prediction position."""
        exp_logits = np.maximum(
            self.odds.take(self._cells(targets)), math.exp(_MIN_ATTENTION_SCORE)
        )
        return (np.log(exp_logits) - np.log(self.total_odds)).reshape(targets.shape)

    def gradients(self, targets: np.ndarray, loss_mask: np.ndarray) -> Weights:
        """Return the gradients of the loss summed over the positions selected by ``loss_mask``.

        This overwrites ``odds``, so the forward pass cannot be reused. The ``pieces`` gradient is
        indexed by window and position, not by token id.
        """
        weights = self.weights
        d_logits_unscaled = self.odds
        # The logit gradient is ``d_logits_unscaled * scale``; scaling the narrow hidden layer
        # instead is cheaper.
        d_logits_unscaled.ravel()[self._cells(targets)] -= self.total_odds
        scale = (loss_mask.ravel() / self.total_odds).repeat(self.hidden.shape[1])
        scale = scale.reshape(self.hidden.shape)
        d_hidden = d_logits_unscaled @ weights["output"].T
        d_hidden *= scale
        d_hidden *= self.hidden > 0

        d_attended = d_hidden @ weights["attended"].T
        baseline = _row_sums(d_attended * self.attended).reshape(*targets.shape, 1)
        d_attended = d_attended.reshape(self.queries.shape)
        d_scores = d_attended @ self.seen.transpose(0, 2, 1)
        d_scores -= baseline
        d_scores *= self.attention
        d_queries = (d_scores @ self.seen).reshape(self.own.shape)
        d_query_inputs = d_hidden @ weights["own"].T + d_queries @ weights["query"].T

        d_embeddings = self.attention.transpose(0, 2, 1) @ d_attended
        d_embeddings += d_scores.transpose(0, 2, 1) @ self.queries
        d_embeddings[:, self.overlap :] += d_query_inputs.reshape(self.queries.shape)
        return {
            "pieces": d_embeddings,
            "places": d_embeddings.sum(axis=0),
            "query": self.own.T @ d_queries,
            "own": self.own.T @ d_hidden,
            "attended": self.attended.T @ d_hidden,
            "output": (self.hidden * scale).T @ d_logits_unscaled,
        }

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, self.odds.size, self.odds.shape[1]) + targets.ravel()


class RMSPropOptimizer:
    """RMSProp with weight decay. Token embeddings are updated only for tokens in the batch."""

    def __init__(self, weights: Weights):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.mean_squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(
        self, gradients: Weights, pieces: np.ndarray, learning_rate: float
    ) -> None:
        """Update the weights using the gradients from one batch of windows."""
        for name, gradient in gradients.items():
            rows = slice(None)
            values = self.weights[name]
            mean_squares = self.mean_squares[name]
            if name == "pieces":
                rows, gradient = _sum_by_id(
                    pieces.ravel(), gradient.reshape(pieces.size, -1)
                )
                values = values.take(rows, axis=0)
                mean_squares = mean_squares.take(rows, axis=0)
            mean_squares = 0.9 * mean_squares + 0.1 * gradient**2 + 1e-9
            self.mean_squares[name][rows] = mean_squares
            update = gradient / np.sqrt(mean_squares) + _WEIGHT_DECAY * values
            self.weights[name][rows] = values - learning_rate * update


def _sum_by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids = ids.astype(np.intp)
    lookup = np.bincount(ids)
    unique_ids = np.flatnonzero(lookup > 0)
    lookup[unique_ids] = np.arange(len(unique_ids))
    group_indices = lookup[ids]
    sums = [np.bincount(group_indices, column) for column in vectors.T]
    return unique_ids, np.stack(sums, axis=1, dtype=vectors.dtype)


@cache
def _build_causal_mask(window: int, overlap: int, dtype: np.dtype) -> np.ndarray:
    """Return a mask with ones at the positions that each prediction position may attend to."""
    return np.tri(window - overlap, window, overlap, dtype)


def _softmax_terms(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise softmax numerators and denominators of ``left @ right``.

    If ``mask`` is given, only entries where it is one contribute. Finding the row maximum is slow,
    so only numerically unstable rows are recomputed with it subtracted. Clipping would not work:
    gradients keep pushing a clipped score further out of range, and the weights diverge.
    """
    terms = left @ right
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp(terms, out=terms)
        if mask is not None:
            terms *= mask
        sums = _row_sums(terms)
    is_stable = (sums >= 1 / _MAX_SOFTMAX_SUM) & (sums <= _MAX_SOFTMAX_SUM)
    if not is_stable.all():
        unstable = np.nonzero(~is_stable)
        scores = (left[unstable][:, None] @ right[unstable[:-1]])[:, 0]
        masked = np.where(True if mask is None else mask[unstable[-1]], scores, -np.inf)
        terms[unstable] = np.exp(
            np.maximum(masked - masked.max(axis=1, keepdims=True), _MIN_ATTENTION_SCORE)
        )
        terms[unstable] *= np.isfinite(masked)
        sums[unstable] = _row_sums(terms[unstable])
    return terms, sums


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is several times faster."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        values.shape[:-1]
    )
