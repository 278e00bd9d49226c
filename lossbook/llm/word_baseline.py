"""A smoothed word-unigram score, used as a baseline for the language model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from lossbook.llm.arrays import (
    distinct_per_list,
    to_list_array,
    list_parent_indices,
    to_struct_array,
    iter_text_slices,
    split_words,
    make_text_udf,
)
from lossbook.llm.columns import unique_column_name
from lossbook.operators.joins import lookup_join
from lossbook.sources.scratch import materialize

_SLICE_BYTES = 2**23
_WORD_STATS_SCHEMA = "n_words long, n_common long, logs double, rare array<struct<word string, times long>>"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count occurrences of each lowercased ``word``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            words = split_words(texts)
            distinct_words = words.distinct.cast(pa.string())
            yield pa.record_batch(
                {"word": distinct_words, "uses": np.bincount(words.codes)}
            )

    partial_counts = docs.select(text_col).mapInArrow(
        count_partition, "word string, uses bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    max_common_words: int = 2_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Score ``docs`` using word counts from all of ``train_docs``, and drop the text column.

    Tokens are a text's words plus an end token. Adds or replaces ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` and the log10 probability ``base_score``. Null text is
    treated as empty, rows are scored independently, and either input may be empty.

    Words with at least a ``1 / max_common_words`` share of the tokens are shipped in the UDF
    closure. Only the remaining words are joined, so hot keys are never shuffled.
    """
    word_counts = materialize(count_words(train_docs, text_col))
    n_end_tokens = train_docs.count()
    vocab_size, total_words = word_counts.agg(
        count("*"), coalesce(F.sum("uses"), lit(0))
    ).first()
    total_tokens = total_words + n_end_tokens
    log_total = np.log10(
        total_tokens + smoothing * (vocab_size + (n_end_tokens > 0) + 1)
    )
    common_words = (
        word_counts.filter(col("uses") >= total_tokens / max_common_words)
        .toArrow()
        .combine_chunks()
    )

    def compute_word_stats(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        common_indices = (
            pc.index_in(words.distinct, common_words["word"]).fill_null(-1).to_numpy()
        )
        log_counts = np.append(
            np.log10(common_words["uses"].to_numpy() + smoothing), 0
        )[common_indices]
        rare_positions = np.flatnonzero((common_indices < 0)[words.codes])
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        codes, counts, offsets = distinct_per_list(
            words.codes[rare_positions], rare_offsets
        )
        rare_words = words.distinct.take(codes).cast(pa.string())
        return to_struct_array(
            n_words=np.diff(words.offsets),
            n_common=np.diff(words.offsets - rare_offsets),
            logs=np.bincount(
                list_parent_indices(words.offsets), log_counts[words.codes], len(texts)
            ).astype(float),
            rare=to_list_array(to_struct_array(word=rare_words, times=counts), offsets),
        )

    row_id_col, stats_col, rare_stats_col = (
        unique_column_name(docs, name) for name in ("row", "own", "rest")
    )
    word_stats = make_text_udf(compute_word_stats, _WORD_STATS_SCHEMA, _SLICE_BYTES)(
        text_col
    )
    doc_stats = materialize(
        docs.withColumns(
            {row_id_col: monotonically_increasing_id(), stats_col: word_stats}
        ).drop(text_col)
    )
    train_count = coalesce("uses", lit(0))
    rare_stats = struct(
        F.sum(when(train_count > 0, col("times"))).alias("n_known"),
        F.sum(col("times") * log10(train_count + smoothing)).alias("logs"),
    )
    rare_counts = lookup_join(
        doc_stats.select(row_id_col, inline(f"{stats_col}.rare")),
        word_counts,
        ["word"],
        row_id_col,
    )
    n_tokens = col(f"{stats_col}.n_words") + 1
    log_count_sum = (
        col(f"{stats_col}.logs")
        + zeroifnull(f"{rare_stats_col}.logs")
        + float(np.log10(n_end_tokens + smoothing))
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": col(f"{stats_col}.n_common")
        + zeroifnull(f"{rare_stats_col}.n_known")
        + int(n_end_tokens > 0),
        "train_tokens": lit(total_tokens).cast("long"),
        "base_score": log_count_sum - n_tokens * float(log_total),
    }
    joined = doc_stats.join(
        rare_counts.groupBy(row_id_col).agg(rare_stats.alias(rare_stats_col)),
        row_id_col,
        "left",
    )
    return joined.withColumns(scores).drop(row_id_col, stats_col, rare_stats_col)
