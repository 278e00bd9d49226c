"""Text scoring with a causal self-attention language model trained on the corpus.

The network predicts the class of the next subword piece, and corpus counts give the piece's
probability within its class (Goodman, ICASSP 2001). Together they define a distribution over the
full vocabulary at the cost of a small softmax. The classes are also learned from the corpus.

Training runs one epoch over every piece of every document, split into a few rounds. In each round,
all tasks start from the same weights and train on their own partition, then Spark averages their
weight deltas.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lossbook.llm.arrays import (
    to_binary_array,
    to_struct_array,
    iter_text_slices,
    split_words,
    make_text_udf,
)
from lossbook.llm.attention import (
    Architecture,
    RMSPropOptimizer,
    ForwardPass,
    Weights,
    Windows,
    build_windows,
)
from lossbook.llm.columns import with_struct_fields
from lossbook.llm.piece_classes import fit_piece_classes, unpack_piece_ids
from lossbook.llm.pieces import PieceModel

_SLICE_BYTES = 2**23
_REMEMBERED_WORD_BYTES = 2**22
# Small enough for a batch's class scores to fit in the CPU cache.
_SCORING_BATCH_SIZE = 96


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters."""

    # Cumulative percentage of documents used by the end of each round. Early rounds are short
    # because per-task weights drift apart when starting from a poor model.
    round_ends: tuple[int, ...] = (2, 15, 100)
    batch_windows: int = 192
    learning_rate: float = 0.03
    # Timescale, in steps, of the inverse square root learning rate decay.
    cooling_steps: int = 100


@dataclass(frozen=True)
class AttentionModel:
    """The network, plus the class and within-class log probability of each piece id.

    The last id is the boundary token that separates texts.
    """

    sizes: Architecture
    weights: Weights
    classes: np.ndarray
    log_shares: np.ndarray
    steps: float = 0.0

    def windows(self, packed: pa.Array) -> Windows:
        """Build context windows from texts encoded by ``with_packed_pieces``."""
        return build_windows(
            *unpack_piece_ids(packed), len(self.classes) - 1, self.sizes
        )

    def score(self, packed: pa.Array) -> pa.StructArray:
        """Return each text's piece count and log10 probability, including the boundary token."""
        windows = self.windows(packed)
        overlap = self.sizes.overlap
        totals = np.zeros(len(packed))
        for batch in windows.batches(_SCORING_BATCH_SIZE):
            targets = batch.pieces[:, overlap + 1 :].astype(np.intp)
            forward = ForwardPass(self.weights, batch.pieces[:, :-1], overlap)
            log_probs = (
                forward.log_probabilities(self.classes[targets])
                + self.log_shares[targets]
            )
            np.add.at(totals, batch.texts, (log_probs * batch.counted).sum(axis=1))
        counts = np.bincount(windows.texts, windows.counted.sum(axis=1), len(packed))
        return to_struct_array(
            n_pieces=counts.astype(np.int64), log10_probability=totals / np.log(10)
        )


class _WordEncoder:
    """Word encoder that caches the first words seen, which include those common to all slices."""

    def __init__(self, pieces: PieceModel):
        self.pieces = pieces
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint16()))

    def encode(self, distinct_words: pa.Array) -> pa.ListArray:
        distinct_words = distinct_words.cast(self.words.type)
        indices = pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy()
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        ids = pa.concat_arrays(
            [self.ids, self.pieces.encode(new_words).cast(self.ids.type)]
        )
        indices = np.where(is_new, len(self.words) + is_new.cumsum() - 1, indices)
        if self.words.nbytes < _REMEMBERED_WORD_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(indices)


def with_packed_pieces(
    docs: DataFrame, pieces: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``packed_pieces``: the 16-bit piece ids of the text's lowercased words.

    Persist the result if it is used for both training and scoring. Null text is treated as empty.
    """
    if len(pieces) >= 2**16:
        raise ValueError("The vocabulary must have fewer than 65,536 pieces.")

    encoder = _WordEncoder(pieces)

    def pack(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ids = encoder.encode(words.distinct).take(words.codes)
        return to_binary_array(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]
        )

    return docs.withColumn(
        "packed_pieces", make_text_udf(pack, "binary", _SLICE_BYTES)(text_col)
    )


def fit_attention_model(
    encoded_docs: DataFrame,
    pieces: PieceModel,
    arch: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train on all ``packed_pieces`` of all rows. Empty input gives a valid, untrained model.

    The weights depend slightly on how the rows are partitioned.
    """
    encoded_docs = encoded_docs.select("packed_pieces")
    classes, in_class_log_probs = fit_piece_classes(
        encoded_docs, len(pieces) + 1, arch.classes
    )
    model = AttentionModel(
        arch, arch.initial_weights(len(classes)), classes, in_class_log_probs
    )
    bucket = pmod(xxhash64("packed_pieces"), lit(100))
    for start, end in pairwise((0, *config.round_ends)):
        model = _train_round(
            model, encoded_docs.filter(bucket.between(start, end - 1)), config
        )
    return model


def score_texts(encoded_docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or replace ``n_pieces`` and ``log10_probability`` for each text plus its boundary token.

    Null and empty texts contain only the boundary token. Each row is scored independently and
    without truncation, so identical texts get identical scores. No shuffle is needed.
    """
    score = make_text_udf(model.score, "n_pieces bigint, log10_probability double")
    return with_struct_fields(encoded_docs, score("packed_pieces"))


def _train_round(
    model: AttentionModel, encoded_docs: DataFrame, config: TrainingConfig
) -> AttentionModel:
    """Train on each partition and apply the average delta, weighted by each task's step count."""
    overlap = model.sizes.overlap
    initial_weights = _flatten_weights(model.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = RMSPropOptimizer(model.weights)
        rng = np.random.default_rng(0)
        steps = 0
        for packed in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            windows = model.windows(packed)
            order = rng.permutation(len(windows.texts))
            for batch in windows.batches(config.batch_windows, order):
                inputs = batch.pieces[:, :-1]
                labels = model.classes[batch.pieces[:, overlap + 1 :]]
                forward = ForwardPass(optimizer.weights, inputs, overlap)
                lr_decay = (1 + (model.steps + steps) / config.cooling_steps) ** 0.5
                gradients = forward.gradients(labels, batch.counted)
                optimizer.step(gradients, inputs, config.learning_rate / lr_decay)
                steps += 1
        # Two extra entries hold the task's step count and its weight in the average.
        deltas = steps * np.append(
            _flatten_weights(optimizer.weights) - initial_weights, [steps, 1.0]
        )
        nonzero_indices = np.flatnonzero(deltas)
        yield pa.record_batch(
            {"entry": nonzero_indices, "change": deltas[nonzero_indices]}
        )

    partition_deltas = encoded_docs.mapInArrow(
        train_partition, "entry bigint, change double"
    )
    summed_deltas = partition_deltas.groupBy("entry").sum("change").toArrow()
    if not len(summed_deltas):
        return model
    totals = np.zeros(len(initial_weights) + 2)
    totals[summed_deltas[0].to_numpy()] = summed_deltas[1].to_numpy()
    updated_weights = (initial_weights + totals[:-2] / totals[-1]).astype(np.float32)
    parts = np.split(
        updated_weights,
        np.cumsum([values.size for values in model.weights.values()])[:-1],
    )
    weights = {
        name: part.reshape(values.shape)
        for (name, values), part in zip(model.weights.items(), parts, strict=True)
    }
    return replace(
        model, weights=weights, steps=model.steps + float(totals[-2] / totals[-1])
    )


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])
