"""Operators over daily-grain timelines, where the date range bounds the number of rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnull, last, struct

from lossbook.operators.skew import is_broadcastable, salt_hot_keys
from lossbook.sources.scratch import materialize


def join_as_of_day(
    df: DataFrame, timeline_df: DataFrame, key: str, date_col: str, spread_by: str
) -> DataFrame:
    """As-of join each row to its key's latest ``timeline_df`` entry on or before ``date_col``.

    ``timeline_df`` must have at most one row per key and ``from_day``, both non-null. Its columns
    are null for unmatched rows. The join is implemented as a union and a sorted window. Hot keys
    are salted by their ``spread_by`` id, and their timelines are replicated to each bucket.
    """
    entry = struct(*(name for name in timeline_df.columns if name != key))
    entries_df = timeline_df.select(
        key, col("from_day").alias(date_col), entry.alias("_entry")
    )
    # Hot key detection needs an extra scan, so materialize large inputs to avoid recomputing them.
    df = df if is_broadcastable(df) else materialize(df)
    salted_df, entries_df, partition_cols = salt_hot_keys(
        df, entries_df, [key], spread_by
    )
    is_left_row = isnull("_entry")
    entries_first_window = Window.partitionBy(partition_cols).orderBy(
        date_col, is_left_row
    )
    running_window = entries_first_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        salted_df.unionByName(entries_df, allowMissingColumns=True)
        .withColumn("_latest", last("_entry", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )


def merge_periods(
    periods_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap_days: int,
    totals: Sequence[Column],
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``gap_days`` apart.

    ``totals`` are the aggregate expressions to compute for each merged period.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.withColumn(
            "_after_gap", datediff(start_col, max_previous_end) > gap_days
        )
        .withColumn("_period", count_if("_after_gap").over(window))
        .groupBy(key, "_period")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *totals)
        .drop("_period")
    )
