"""A naive Bayes classifier that predicts the loss type from a notice's description.

The model is two count-based tables, and scoring joins a notice's words to them. Every word is
therefore used, however rare, and the vocabulary does not have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    map_values,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    upper,
    when,
    zeroifnull,
)

from lossbook.feeds import UNKNOWN
from lossbook.models.predictors import normalize_category
from lossbook.models.regression import is_held_out
from lossbook.operators.joins import lookup_join
from lossbook.operators.skew import broadcast_threshold
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse

WORD_EVIDENCE = Dataset(
    "models",
    "notice_word_evidence",
    "For each word, how much it adds to the log-likelihood of each kind of loss that has it.",
    key=("word",),
)
TYPE_PRIORS = Dataset(
    "models",
    "notice_type_priors",
    "For each kind of loss, its log prior and the log-likelihood of a word that it never had.",
)

# Laplace smoothing: added to every count to avoid zero probabilities.
_SMOOTHING = 1.0
_CLASSES_PER_BLOCK = 16
_BYTES_PER_VALUE = 8


def predicted_types(warehouse: Warehouse, notices: DataFrame) -> DataFrame:
    """Fit and persist the model, and return each silver notice's known and predicted type."""
    event_type = normalize_category("event_type")
    labeled_df = materialize(
        notices.select(
            "event_id",
            when(~event_type.isin("", UNKNOWN), event_type).alias("known_type"),
            is_held_out("event_id").alias("held_out"),
            "description",
        )
    )
    fit(warehouse, labeled_df.filter(~col("held_out") & isnotnull("known_type")))
    return labeled_df.drop("description").join(score(warehouse, labeled_df), "event_id")


def fit(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Train on ``description`` with ``known_type`` as the label, and overwrite both model tables."""
    evidence = struct("known_type", log1p(col("count") / _SMOOTHING))
    vocabulary = warehouse.table(WORD_EVIDENCE).replace(
        train_df.select("known_type", explode(_tokenize()).alias("word"))
        .groupBy("word", "known_type")
        .count()
        .groupBy("word")
        .agg(map_from_entries(collect_list(evidence)).alias("evidence"))
    )
    unseen_word_prob = _SMOOTHING / (
        F.sum(size(_tokenize())) + _SMOOTHING * vocabulary.count()
    )
    warehouse.table(TYPE_PRIORS).replace(
        train_df.groupBy("known_type").agg(
            log(count("*") + _SMOOTHING).alias("prior"),
            log(unseen_word_prob).alias("per_word"),
        )
    )


def score(warehouse: Warehouse, notices: DataFrame) -> DataFrame:
    """Return the ``predicted_type`` for each ``event_id``, or null if the stored model is empty.

    Classes are scored in blocks, with one column per class. This allows map-side aggregation of a
    notice's word weights, so only the partial sums are shuffled.
    """
    priors = warehouse.read(TYPE_PRIORS)
    if not (block_size := min(priors.count(), _CLASSES_PER_BLOCK)):
        null_prediction = lit(None).cast("string")
        return (
            notices.select("event_id")
            .distinct()
            .withColumn("predicted_type", null_prediction)
        )
    blocks = priors.agg(sort_array(collect_list(struct("*"))).alias("kinds")).select(
        explode(sequence(lit(1), size("kinds"), lit(block_size))).alias("panel"),
        "kinds",
    )
    blocks = broadcast(
        blocks.withColumn("kinds", F.slice("kinds", col("panel"), block_size))
    )
    class_params = {f"weight_{i}": get("kinds", i) for i in range(block_size)}

    weight_cols = (
        (params["per_word"] + zeroifnull(col("evidence")[params["known_type"]])).alias(
            name
        )
        for name, params in class_params.items()
    )
    weights = (
        warehouse.read(WORD_EVIDENCE)
        .crossJoin(blocks)
        .select("word", "panel", *weight_cols)
    )
    weight_sums = (
        _join_word_weights(warehouse, notices, materialize(weights), blocks.count())
        .groupBy("event_id", "panel")
        .agg(*(F.sum(name).alias(name) for name in class_params))
    )
    # Round so that floating-point summation order cannot break ties. Unused slots in the last
    # block have a null likelihood, which sorts below any other value.
    likelihoods = (
        struct(
            F.round(params["prior"] + col(name), 6).alias("likelihood"),
            params["known_type"].alias("type"),
        )
        for name, params in class_params.items()
    )
    best_class = F.max(array_max(array(*likelihoods)))["type"]
    return (
        weight_sums.join(blocks, "panel")
        .groupBy("event_id")
        .agg(best_class.alias("predicted_type"))
    )


def _join_word_weights(
    warehouse: Warehouse, notices: DataFrame, weights: DataFrame, n_blocks: int
) -> DataFrame:
    """Join each notice's in-vocabulary words to ``weights``, giving one row per word and block.

    The most frequent words are broadcast, up to the broadcast threshold, and only the rest are
    shuffled. Every notice has a row because the end token is always in the vocabulary.
    """
    words = notices.select("event_id", explode(_tokenize()).alias("word"))
    vocabulary = warehouse.read(WORD_EVIDENCE)
    bytes_per_word = n_blocks * len(weights.columns) * _BYTES_PER_VALUE
    max_broadcast_words = max(broadcast_threshold(warehouse.spark) // bytes_per_word, 0)
    if vocabulary.count() <= max_broadcast_words:
        return words.join(broadcast(weights), "word")
    if not max_broadcast_words:
        return lookup_join(words, weights, ["word"], "event_id", "inner")
    frequency_desc = array_max(map_values("evidence")).desc()
    common_words = materialize(
        vocabulary.orderBy(frequency_desc).limit(max_broadcast_words).select("word")
    )
    common_words = broadcast(common_words)
    rare_word_weights = lookup_join(
        words.join(common_words, "word", "left_anti"),
        weights,
        ["word"],
        "event_id",
        "inner",
    )
    return words.join(
        broadcast(weights.join(common_words, "word")), "word"
    ).unionByName(rare_word_weights)


def _tokenize() -> Column:
    # Lowercasing and then uppercasing also normalizes letters with two forms in either case.
    text = upper(lower("description"))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    # Append an end token so that even blank descriptions have one token.
    return array_append(array_distinct(words), ".")
