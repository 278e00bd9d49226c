"""Many-to-one joins that broadcast only after a size check and otherwise salt hot keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from lossbook.operators.skew import (
    broadcast_threshold,
    input_bytes,
    is_broadcastable,
    salt_hot_keys,
)
from lossbook.sources.scratch import materialize

# Target on-disk size of each key range broadcast when filtering a table to a batch's keys.
_KEY_RANGE_BYTES = 2**26


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str | None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise hot keys are salted using the ``spread_by`` column.
    Pass ``None`` for ``spread_by`` if ``df`` cannot have hot keys.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if spread_by:
        df, lookup_df, on = salt_hot_keys(df, lookup_df, on, spread_by)
    return df.join(lookup_df, list(on), how).drop("_salt")


def semi_join_filter(
    other_df: DataFrame, key: str, spread_by: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps rows whose ``key`` is in ``other_df``. See ``lookup_join``."""
    keys_df = other_df.select(key).distinct()

    def apply_filter(df: DataFrame) -> DataFrame:
        if not is_broadcastable(keys_df) and _should_avoid_shuffle(df, other_df):
            return _filter_by_broadcast_keys(df, keys_df, key)
        return lookup_join(df, keys_df, [key], spread_by, "left_semi")

    return apply_filter


def anti_join(df: DataFrame, existing_df: DataFrame | None, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``existing_df``. Both sides must have unique keys."""
    if existing_df is None:
        return df
    return df.join(prune_to_keys(existing_df.select(key), df, key), key, "left_anti")


def prune_to_keys(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table_df`` to the keys in ``batch_df`` if worthwhile, else return it unchanged.

    Spark cannot broadcast the preserved side of an outer or anti join, so each batch would shuffle
    the whole stored table. Pre-filtering the table to the batch's keys avoids that.
    """
    if not _should_avoid_shuffle(table_df, batch_df):
        return table_df
    return _filter_by_broadcast_keys(table_df, batch_df.select(key).distinct(), key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def _should_avoid_shuffle(table_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether shuffling the table is avoidable and far costlier than shuffling the batch."""
    broadcast_enabled = broadcast_threshold(table_df.sparkSession) >= 0
    return (
        broadcast_enabled
        and not is_broadcastable(table_df)
        and input_bytes(table_df) > 4 * input_bytes(batch_df)
    )


def _filter_by_broadcast_keys(
    table_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Materialize the rows of ``table_df`` that match ``keys_df``, without shuffling the table.

    Keys are broadcast one range at a time. Tables are clustered by key, so each scan skips the
    files and row groups of the other ranges.
    """
    keys_df = materialize(keys_df.dropna())
    ranges_df = (
        keys_df.repartitionByRange(input_bytes(keys_df) // _KEY_RANGE_BYTES + 1, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
    )
    matched_dfs = [table_df.limit(0)] if keys_df.isEmpty() else []
    for _, min_key, max_key in ranges_df.collect():
        in_range = col(key).between(min_key, max_key)
        range_keys_df = broadcast(keys_df.filter(in_range))
        matched_dfs.append(
            table_df.filter(in_range).join(range_keys_df, key, "left_semi")
        )
    return union_all(map(materialize, matched_dfs))
