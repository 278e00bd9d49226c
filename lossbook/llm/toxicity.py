"""Toxicity detection with a classifier chain: abuse categories first, then the overall label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    split,
    when,
    xxhash64,
)

from lossbook.llm.arrays import (
    distinct_per_list,
    to_list_array,
    sizes_to_offsets,
    list_parent_indices,
    to_struct_array,
    split_words,
    hash_strings,
    make_text_udf,
)
from lossbook.llm.chain import (
    ChainConfig,
    ChainClassifier,
    SparseRows,
    commonness_ratio,
    fit_chain,
    predict_chain,
)
from lossbook.llm.columns import let, with_struct_fields
from lossbook.llm.training import sample_labelled_docs
from lossbook.sources.scratch import materialize

# Keywords used to infer category labels for texts already labelled toxic.
SEED_WORDS = {
    "obscenity": (
        "asshole",
        "bastard",
        "bitch",
        "crap",
        "damn",
        "fuck",
        "fucking",
        "shit",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Hash the full word and its 4- and 6-byte prefixes, so that inflected forms share features.
_STEM_BYTES = (None, 4, 6)
_FEATURES_SCHEMA = "hashes array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A chain with one classifier per label, over the word and stem hashes in ``vocabulary``."""

    labels: tuple[str, ...]
    vocabulary: pa.Array
    links: list[ChainClassifier]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each label for each full text."""
        features = _build_feature_matrix(
            _extract_features(texts, self.vocabulary), self.vocabulary
        )
        scores = predict_chain(self.links, features)
        return to_struct_array(
            **{f"{label}_score": scores[:, i] for i, label in enumerate(self.labels)}
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = tuple(SEED_WORDS),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_documents_per_class: int = 5_000,
    config: ChainConfig = ChainConfig(),
) -> ToxicityModel:
    """Fit a classifier chain for ``categories`` in order, then ``toxic``, on a bounded sample.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Each category is read from its column in
    ``labels``, treating null as 0. If the column is missing, toxic documents containing one of the
    category's seed words are labelled positive. Rows with a null ``doc_id`` or ``toxic`` are
    ignored; if no rows remain, all probabilities are 0.5.
    """
    category_cols = [name for name in categories if name in labels.columns]
    sample = sample_labelled_docs(
        docs, labels, "toxic", max_documents_per_class, category_cols
    )
    is_toxic = col("toxic").cast("boolean")

    def build_flags(words: Column) -> Column:
        category_flags = [
            (
                coalesce(col(name).cast("boolean"), lit(False))
                if name in category_cols
                else arrays_overlap(words, lit(list(seed_words[name])))
            )
            for name in categories
        ]
        return array(*category_flags, is_toxic)

    toxic_words = split(when(is_toxic, lower("text")).otherwise(""), r"\P{L}+")
    fold = pmod(xxhash64("text"), lit(config.folds))
    examples = materialize(
        sample.withColumns({"flags": let(toxic_words, build_flags), "fold": fold})
    )
    candidates = _select_candidate_features(examples, len(categories) + 1, config)
    featurize = make_text_udf(
        partial(_extract_features, vocabulary=candidates), _FEATURES_SCHEMA
    )
    table = examples.select(
        "doc_id", "flags", "weight", "fold", featurize("text").alias("features")
    )
    table = table.toArrow().sort_by("doc_id")
    targets = np.array(table["flags"].to_pylist(), bool).reshape(
        -1, len(categories) + 1
    )
    features = _build_feature_matrix(table["features"].combine_chunks(), candidates)
    weights = table["weight"].to_numpy()
    folds = table["fold"].to_numpy()
    chain = fit_chain(features, targets, weights, folds, config)
    selected = np.unique(np.concatenate([clf.columns for clf in chain]))
    chain = [
        ChainClassifier(np.searchsorted(selected, clf.columns), clf.weights)
        for clf in chain
    ]
    return ToxicityModel((*categories, "toxic"), candidates.take(selected), chain)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``<category>_score`` for each category, ``toxic_score`` and ``is_toxic``.

    A text is toxic if its score is strictly above ``threshold``. Null and empty texts score the
    same as texts with no in-vocabulary features. Each row is scored independently on its full
    text, without a shuffle.
    """
    scored = with_struct_fields(docs, _predict_toxicity(model, text_col))
    return scored.withColumn("is_toxic", col("toxic_score") > threshold)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows with toxicity at most ``threshold``, without adding columns."""
    return docs.filter(_predict_toxicity(model, text_col)["toxic_score"] <= threshold)


def _predict_toxicity(model: ToxicityModel, text_col: str) -> Column:
    schema = ", ".join(f"`{label}_score` double" for label in model.labels)
    return make_text_udf(model.probabilities, schema)(text_col)


def _select_candidate_features(
    examples: DataFrame, n_labels: int, config: ChainConfig
) -> pa.Array:
    """Return the features any classifier could select in any fold, so only those are collected."""
    counts = [
        count_if((col("fold") != fold) & (col("flags")[label_idx] == is_positive))
        for fold in range(config.folds + 1)
        for label_idx in range(n_labels)
        for is_positive in (False, True)
    ]
    ratios = map(
        commonness_ratio, batched(counts, 2), batched(examples.agg(*counts).first(), 2)
    )
    hashes = make_text_udf(_extract_features, _FEATURES_SCHEMA)("text")["hashes"]
    return (
        examples.select("fold", "flags", explode(hashes).alias("feature"))
        .groupBy("feature")
        .agg(greatest(*ratios).alias("ratio"))
        .filter(col("ratio") >= config.min_ratio)
        .toArrow()["feature"]
        .combine_chunks()
        .sort()
    )


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> pa.StructArray:
    """Return each text's word and stem hashes and their values, limited to ``vocabulary`` if given.

    Values are log-scaled term frequencies with mild length normalization, so that a single word
    does not cause a long text to be classified as toxic.
    """
    words = split_words(texts)
    tokens = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    hashes = np.column_stack(
        [hash_strings(tokens.values, size) for size in _STEM_BYTES]
    )
    hashes = hashes.astype(np.int32).ravel()
    keep_mask = np.repeat(
        pc.binary_length(tokens.values).to_numpy() > 0, len(_STEM_BYTES)
    )
    if vocabulary is not None:
        keep_mask &= pc.is_in(hashes, vocabulary).to_numpy(zero_copy_only=False)
    hash_offsets = sizes_to_offsets(keep_mask)[
        tokens.offsets.to_numpy() * len(_STEM_BYTES)
    ]
    hashes_per_word = to_list_array(hashes[keep_mask], hash_offsets).take(words.codes)
    hashes, counts, offsets = distinct_per_list(
        hashes_per_word.values.to_numpy(),
        hashes_per_word.offsets.to_numpy()[words.offsets],
    )
    lengths = np.maximum(np.diff(words.offsets) / 100, 1)[list_parent_indices(offsets)]
    values = (np.log2(1 + counts) / lengths**0.25).astype(np.float32)
    return to_struct_array(
        hashes=to_list_array(hashes, offsets), values=to_list_array(values, offsets)
    )


def _build_feature_matrix(features: pa.StructArray, vocabulary: pa.Array) -> SparseRows:
    hashes = features.field("hashes")
    columns = pc.index_in(hashes.values, vocabulary)
    rows = pc.list_parent_indices(hashes).cast(pa.int32())
    in_vocab = columns.is_valid()
    coo_arrays = (
        arr.filter(in_vocab) for arr in (rows, columns, features.field("values").values)
    )
    return SparseRows(
        *(arr.to_numpy() for arr in coo_arrays), (len(features), len(vocabulary))
    )
