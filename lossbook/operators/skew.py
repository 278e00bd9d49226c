"""Detect hot keys, such as a fleet policy or a null id, and distribute them across tasks.

Key frequencies are estimated from a sample. The estimates only affect partitioning, never the
results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lossbook.functions.literals import collection_literal

Transform = Callable[[DataFrame], DataFrame]

# Hot keys are split into buckets, sized so that about this many fill an average task.
_BUCKETS_PER_TASK = 6
# Smaller buckets are not worth replicating the matching rows on the other side of the join.
_MIN_ROWS_PER_BUCKET = 1_000
# Sample one row in 2**7.
_PROBE_BITS = 7


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    Input size is an upper bound for any plan that does not multiply rows. Spark's own estimate for
    a join is the product of its sides, which is too loose to be useful.
    """
    return input_bytes(df) <= broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys, and return ``df``, ``lookup_df`` and an equivalent, balanced join key.

    A hot key's rows are hashed into buckets by their ``spread_by`` id, and its lookup rows are
    replicated to each bucket. This adds only a few replicas per shuffle partition, regardless of
    the number of hot keys.
    """
    # Spark pushes a filter on the row's id below deduplication, which it cannot do for `sample`.
    is_sampled = shiftrightunsigned(xxhash64(spread_by), 64 - _PROBE_BITS) == 0
    hot_keys = (
        {}
        if is_broadcastable(df)
        else _count_hot_key_buckets(df.filter(is_sampled), key)
    )
    if not hot_keys:
        return df, lookup_df, list(key)
    hashes = collection_literal(list(hot_keys), "array<bigint>")
    bucket_counts = collection_literal(list(hot_keys.values()), "array<int>")
    hashed_key = key_hash(df, key)
    num_buckets = when(
        hashed_key.isin(*hot_keys), map_from_arrays(hashes, bucket_counts)[hashed_key]
    ).otherwise(1)
    return (
        df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets)),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1))),
        [*key, "_salt"],
    )


def apply_skew_aware(
    df: DataFrame,
    key: str,
    process_regular_keys: Transform,
    process_hot_keys: Transform,
) -> DataFrame:
    """Apply separate transforms to regular and hot keys, and union the results.

    Both must compute the same result. ``process_regular_keys`` receives rows partitioned by
    ``key``, so all its steps share one shuffle; ``process_hot_keys`` must reduce each key in
    stages, with one shuffle per stage.
    """
    hot_keys = (
        {}
        if is_broadcastable(df)
        else _count_hot_key_buckets(df.sample(2.0**-_PROBE_BITS, 0), [key])
    )
    if not hot_keys:
        return process_regular_keys(df.repartition(key))
    is_hot = key_hash(df, [key]).isin(*hot_keys)
    return process_regular_keys(df.filter(~is_hot).repartition(key)).unionByName(
        process_hot_keys(df.filter(is_hot))
    )


def key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key columns, cast to their types in ``df`` so wider or narrower ids hash equally."""
    return xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))


def _count_hot_key_buckets(sample_df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Return the bucket count by key hash, for keys that fill at least two buckets.

    The number of buckets per task is capped across all rows, which bounds the size of the result.
    """
    num_partitions = int(
        sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = sample_df.groupBy(
        key_hash(sample_df, key).alias("key_hash")
    ).count()
    target_size = key_counts_df.agg(
        F.sum("count") / (num_partitions * _BUCKETS_PER_TASK)
    ).scalar()
    bucket_size = greatest(target_size, lit(_MIN_ROWS_PER_BUCKET >> _PROBE_BITS))
    bucket_counts_df = key_counts_df.select(
        "key_hash", floor(col("count") / bucket_size).alias("parts")
    )
    return dict(sorted(bucket_counts_df.filter("parts >= 2").collect()))
