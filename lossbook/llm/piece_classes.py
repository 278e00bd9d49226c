"""Clustering of subword pieces into classes, using bigram counts from the full corpus.

A language model that predicts a class instead of the piece itself loses any information the context
carries about the choice within that class. Clustering pieces by the distribution of their
predecessors keeps that loss small (Dhillon, Mallela and Kumar, JMLR 2003).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lossbook.llm.arrays import flatten_bytes, iter_text_slices

# The most frequent predecessors each get their own context; all others share the last one.
_NUM_CONTEXTS = 256
_CLUSTERING_ROUNDS = 20
# Small enough for a slice's cell indices to fit in the CPU cache.
_SLICE_BYTES = 2**16
# Additive smoothing, so pieces and contexts unseen in training have nonzero probability.
_PIECE_PSEUDO_COUNT = 0.1
_CONTEXT_PSEUDO_COUNT = 0.01


def unpack_piece_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into 16-bit piece ids and row offsets. Nulls are treated as empty."""
    data, offsets = flatten_bytes(packed)
    return data.view(np.uint16), offsets // 2


def fit_piece_classes(
    encoded_docs: DataFrame, vocabulary: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece id's class, out of ``n_classes``, and its within-class log probability.

    Counts all ``packed_pieces`` of all rows; the last id is the boundary token that ends each text.
    Only aggregated counts are collected to the driver, at most 256 per vocabulary piece. Unseen
    pieces are assigned to classes round-robin.
    """
    counts = _count_pieces_by_cell(
        encoded_docs, vocabulary - 1, vocabulary, lambda _, ids: ids
    )
    ids_by_frequency = np.argsort(-counts, kind="stable")
    rank = np.argsort(ids_by_frequency)
    n_seen = np.count_nonzero(counts)
    row_start = rank * _NUM_CONTEXTS
    context = np.minimum(rank, _NUM_CONTEXTS - 1)

    def get_bigram_cell(prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return row_start[ids] + context[prev_ids]

    classes = rank % n_classes
    if n_seen > n_classes:
        bigram_counts = _count_pieces_by_cell(
            encoded_docs, vocabulary - 1, n_seen * _NUM_CONTEXTS, get_bigram_cell
        )
        classes[ids_by_frequency[:n_seen]] = cluster_rows(
            bigram_counts.reshape(n_seen, _NUM_CONTEXTS), n_classes
        )
    counts += _PIECE_PSEUDO_COUNT
    return classes, np.log(counts / np.bincount(classes, counts)[classes])


def cluster_rows(counts: np.ndarray, n_clusters: int) -> np.ndarray:
    """Assign each row of ``counts`` to a cluster using k-means with Kullback-Leibler divergence.

    The first ``n_clusters`` rows initialize the centroids. Ties go to the lowest cluster index.
    """
    centroids = counts[:n_clusters] + _CONTEXT_PSEUDO_COUNT
    for _ in range(_CLUSTERING_ROUNDS):
        labels = (
            counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        centroids = (
            labels == np.arange(n_clusters)[:, None]
        ) @ counts + _CONTEXT_PSEUDO_COUNT
    return labels


def _count_pieces_by_cell(
    encoded_docs: DataFrame,
    boundary_id: int,
    n_cells: int,
    cell_index_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count pieces per cell, where ``cell_index_fn`` maps (previous id, id) to a cell index."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(n_cells, np.int64)
        for packed in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            ids = np.insert(*unpack_piece_ids(packed), boundary_id).astype(np.intp)
            np.add.at(cell_counts, cell_index_fn(ids[:-1], ids[1:]), 1)
        nonzero_cells = np.flatnonzero(cell_counts > 0)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": cell_counts[nonzero_cells]}
        )

    partial_counts = encoded_docs.select("packed_pieces").mapInArrow(
        count_partition, "cell bigint, uses bigint"
    )
    totals = partial_counts.groupBy("cell").sum("uses").toArrow()
    counts = np.zeros(n_cells)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
