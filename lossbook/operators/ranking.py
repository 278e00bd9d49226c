"""Exact ranks and exact-size samples, without an unpartitioned window."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from lossbook.functions.literals import collection_literal
from lossbook.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_BITS = 33
_HASH_BUCKET_BITS = 10


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based row number in ``rank``, along with the total row count.

    Rows are range-partitioned and sorted in parallel; only one count per partition is collected.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = Counter(dict(indexed_df.groupBy(partition_id).count().collect()))
    ordered_sizes = (partition_sizes[i] for i in range(max(partition_sizes, default=0)))
    first_ranks = collection_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    rank = first_ranks[partition_id] + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn("rank", rank).drop("_id"), partition_sizes.total()


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    rates: Mapping[str, Fraction],
    seed: int,
) -> DataFrame:
    """Sample each stratum at its rate, rounding the size up, and add a ``sample_weight`` column.

    The rows with the lowest hashes of the seed and their unique id are selected, so the sample is
    reproducible regardless of data layout. A fixed-size histogram of the hashes gives a cutoff for
    each stratum, and only rows up to the cutoff are sorted. ``df`` is read twice.
    """
    row_hash = xxhash64(lit(seed), id_col)
    hash_bucket = shiftright(row_hash, 64 - _HASH_BUCKET_BITS)
    df = df.filter(col(stratum_col).isin(list(rates)))
    histogram = sorted(df.groupBy(stratum_col, hash_bucket).count().collect())

    max_buckets, max_ranks, weights = {}, {}, {}
    rank_offset = 0
    for stratum in sorted(rates):
        counts = {
            bucket: count
            for bucket_stratum, bucket, count in histogram
            if bucket_stratum == stratum
        }
        stratum_size = sum(counts.values())
        sample_size = math.ceil(stratum_size * rates[stratum])
        cumulative_counts = zip(counts, accumulate(counts.values()))
        max_buckets[stratum], candidate_count = next(
            (pair for pair in cumulative_counts if pair[1] >= sample_size), (0, 0)
        )
        max_ranks[stratum] = rank_offset + sample_size
        weights[stratum] = stratum_size / max(sample_size, 1)
        rank_offset += candidate_count

    def lookup_by_stratum(values: Mapping[str, float]) -> Column:
        return collection_literal(values, "map<string,double>")[col(stratum_col)]

    ranked_df, _ = with_rank(
        df.filter(hash_bucket <= lookup_by_stratum(max_buckets)),
        [stratum_col, row_hash, id_col],
    )
    sample_df = ranked_df.filter(col("rank") <= lookup_by_stratum(max_ranks))
    return sample_df.select(
        *df.columns, lookup_by_stratum(weights).alias("sample_weight")
    )
