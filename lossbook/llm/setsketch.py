"""SetSketch: a mergeable, locality-sensitive sketch of a set (Ertl, VLDB 2021).

Each element draws an exponential random variable per register. A register stores only the minimum
draw, quantized on a log scale as ``floor(1 - log_BASE(minimum))`` and clipped to 16 bits. The
probability that two sets match in a register is at least roughly their Jaccard similarity.
"""

import numpy as np

from lossbook.llm.arrays import mix64, list_parent_indices

BASE = 1.001
RATE = 20.0

_SIMILARITY_GRID_STEPS = 128
_MAX_DRAWS_PER_BATCH = 64


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Sketch each set of 64-bit hashes as a row of ``n_registers`` values. Empty sets give zeros.

    Each element's draws are generated in ascending order by a Poisson process and assigned to
    random registers. Sampling stops once the element can no longer lower any minimum, which for a
    large set happens after one draw.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = list_parent_indices(offsets)
    seeds = mix64(elements)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(seeds):
        batch_size = min(max(n_draws, 1), _MAX_DRAWS_PER_BATCH)
        bits = mix64(
            seeds + np.arange(n_draws, n_draws + batch_size, dtype=np.uint64)[:, None]
        )
        uniform = ((bits >> np.uint64(20)).view(np.int64) + 0.5) / 2.0**44
        points = last_points - np.log(uniform).cumsum(axis=0) / (RATE * n_registers)
        registers = ((bits & np.uint64(2**20 - 1)).view(np.int64) * n_registers) >> 20
        np.minimum.at(
            minima.ravel(), (set_ids * n_registers + registers).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        seeds = seeds[active]
        last_points = points[-1, active]
        n_draws = n_draws + batch_size
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 2**16 - 1).astype(
        np.uint16
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def compute_log_likelihoods(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each Jaccard similarity (columns) for each sketch pair (rows).

    The likelihood depends on the set sizes and on how many registers are greater, smaller and
    equal. Similarities that are infeasible for the given sizes get ``-inf``.
    """
    left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
    left_only = left_fraction - (1 - left_fraction) * similarities
    right_only = (1 - left_fraction) - left_fraction * similarities
    p_greater, p_smaller = (
        -np.log1p(-diff * (BASE - 1) / BASE) / np.log(BASE)
        for diff in (left_only, right_only)
    )
    outcomes = (
        (left > right, p_greater),
        (left < right, p_smaller),
        (left == right, 1 - p_greater - p_smaller),
    )
    log_likelihoods = sum(
        mask.sum(axis=1, keepdims=True) * np.log(np.maximum(probability, 1e-12))
        for mask, probability in outcomes
    )
    return np.where(
        np.minimum(left_only, right_only) > -1e-12, log_likelihoods, -np.inf
    )


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood Jaccard similarity and a log-likelihood ratio.

    The ratio measures the evidence that the similarity is below ``threshold``. It is 0 when the
    estimate is at or above the threshold.
    """
    grid = np.append(np.linspace(0, 1, _SIMILARITY_GRID_STEPS + 1), threshold)
    scores = compute_log_likelihoods(left, right, left_sizes, right_sizes, grid)
    return grid[scores.argmax(axis=1)], scores.max(axis=1) - scores[
        :, grid >= threshold
    ].max(axis=1)
