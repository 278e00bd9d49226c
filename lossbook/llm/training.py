"""Fold assignment and stratified sampling of training data."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, floor, lit, pmod, xxhash64

from lossbook.functions.literals import collection_literal
from lossbook.llm.columns import null_to_empty

# Each class is hashed into buckets, sized so that about this many make up a full sample.
_NUM_HASH_BUCKETS = 4096


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of string ``doc_id`` mod ``n_folds`` is ``fold``. False for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_class: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``max_per_class`` full documents per ``label_col`` value, by id hash.

    Returns ``doc_id``, ``text``, the label, ``extra_cols`` from ``labels``, and a ``weight`` that
    restores the original class proportions. Rows with a null id or label are dropped. Rows are
    deduplicated by id, keeping the maximum label and text.
    """
    labelled = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in (label_col, *extra_cols)))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_key = col(label_col).cast("string")
    class_sizes = dict(labelled.groupBy(class_key).count().collect())
    uniform = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    bucket = floor(
        uniform
        * collection_literal(class_sizes, "map<string,bigint>")[class_key]
        * _NUM_HASH_BUCKETS
        / max_per_class
    )
    # Take whole buckets up to the limit. This needs only bucket counts and avoids ranking rows.
    bucket_counts = (
        labelled.filter(bucket < 2 * _NUM_HASH_BUCKETS)
        .groupBy(class_key, bucket)
        .count()
    )
    running_counts = Counter()
    cutoffs = {}
    weights = {}
    for key, bucket_id, bucket_size in sorted(bucket_counts.collect()):
        running_counts[key] += bucket_size
        if running_counts[key] <= max_per_class:
            cutoffs[key], weights[key] = (
                bucket_id,
                class_sizes[key] / running_counts[key],
            )
    sampled = labelled.filter(
        bucket <= collection_literal(cutoffs, "map<string,bigint>")[class_key]
    )
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy(sampled.columns)
        .agg(F.max("text").alias("text"))
        .withColumn(
            "weight", collection_literal(weights, "map<string,double>")[class_key]
        )
    )
