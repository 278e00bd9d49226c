"""An interpretable quality classifier: an additive model over simple text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lossbook.llm.additive import AdditiveModel, Boosting, fit_additive_model
from lossbook.llm.arrays import (
    distinct_per_list,
    flatten_bytes,
    to_list_array,
    list_parent_indices,
    hash_ngrams,
    split_words,
    make_text_udf,
)
from lossbook.llm.training import sample_labelled_docs

# ASCII character classes. Each yields one feature: its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#$%&*+<=>@[\\]^_`{|}~",
}


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the features of each full text, keyed by name in the model's feature order."""
    texts = texts.fill_null("")
    return _character_features(texts) | _word_features(texts) | _line_features(texts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents_per_class: int = 10_000,
    config: Boosting = Boosting(),
) -> AdditiveModel:
    """Fit a quality classifier on a bounded sample of labelled documents.

    ``labels`` provides a 0 or 1 ``label_col`` per ``doc_id``. Features are extracted on the
    executors, so texts are never collected. Null labels and ids are ignored. With no labelled
    documents, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    sample = sample_labelled_docs(docs, labels, label_col, max_documents_per_class)
    features = make_text_udf(featurize, "array<double>")("text").alias("features")
    table = sample.select(
        "doc_id", features, col(label_col).cast("double"), "weight"
    ).toArrow()
    table = table.sort_by("doc_id")
    matrix = np.array(table["features"].to_pylist())
    return fit_additive_model(
        matrix, table[label_col].to_numpy(), table["weight"].to_numpy(), config
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score``, the probability that the full text is high quality.

    Null text is scored as an empty string, whose features are all 0. Rows are scored independently
    regardless of length, so identical texts get identical scores. No shuffle is required.
    """
    return docs.withColumn("quality_score", _score(model, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, without adding columns."""
    return docs.filter(_score(model, text_col) >= min_score)


def _score(model: AdditiveModel, text_col: str) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return make_text_udf(score, "double")(text_col)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    bin_indices = list_parent_indices(offsets) * n_classes + byte_to_class[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        f"{name}_share": counts[:, i] / sizes
        for i, name in enumerate(_CHARACTER_CLASSES)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    doc_idx = list_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    divisor = np.maximum(word_counts, 1)

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts)) / divisor

    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(doc_idx, prepend=-1) == 0
    )
    _, term_counts, distinct_offsets = distinct_per_list(words.codes, words.offsets)
    max_term_counts = np.zeros(len(texts), term_counts.dtype)
    np.maximum.at(max_term_counts, list_parent_indices(distinct_offsets), term_counts)
    return {
        "log_words": np.log1p(word_counts),
        "mean_word_length": mean_per_doc(lengths),
        "short_word_share": mean_per_doc((lengths == 2) | (lengths == 3)),
        "long_word_share": mean_per_doc(lengths > 20),
        "letterless_word_share": mean_per_doc(
            ~_matches(words.distinct, r"\pL")[words.codes]
        ),
        "echoed_word_share": mean_per_doc(repeats_previous),
        "distinct_word_share": np.diff(distinct_offsets) / divisor,
        "top_word_share": max_term_counts / divisor,
        "repeated_run_share": _duplicate_fraction(
            *hash_ngrams(words.hashes(), words.offsets, 3)
        ),
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(parts.values)
    non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_empty)
    doc_idx = list_parent_indices(parts.offsets.to_numpy())[non_empty]
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    n_terminated = np.bincount(
        doc_idx, _matches(lines, r"""[.!?…。"”)]$"""), len(texts)
    )
    codes = lines.dictionary_encode().indices.to_numpy()
    return {
        "log_lines": np.log1p(np.diff(offsets)),
        "finished_line_share": n_terminated / np.maximum(np.diff(offsets), 1),
        "repeated_line_share": _duplicate_fraction(codes, offsets),
    }


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each list that duplicate an earlier value."""
    _, _, distinct_offsets = distinct_per_list(values, offsets)
    return (np.diff(offsets) - np.diff(distinct_offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
