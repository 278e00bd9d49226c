"""Skew-aware, order-dependent calculations over each key's rows.

Regular keys use a plain window. The rows of hot keys are range-partitioned by sort order into
evenly sized *slices*. Each slice is processed independently, and only a few rows from each are
combined per key to propagate results across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from lossbook.operators.dedup import last_per_key
from lossbook.operators.skew import apply_skew_aware
from lossbook.sources.scratch import materialize


def drop_consecutive_duplicates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Keep the first row of each run of equal ``tracked`` values, using null-safe equality.

    If a key's rows tie on ``order_by``, only the last by ``tie_break`` is considered. The added
    ``next_run`` struct holds the ``order_by`` and ``tracked`` columns of the row that starts the
    key's next run, and is null for the last run.
    """
    tracked_values = struct(*tracked)
    run_start = struct(*order_by, *tracked)

    def find_run_starts(deduped_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return (
            deduped_df.withColumn(
                "_repeat", tracked_values.eqNullSafe(lag(tracked_values).over(window))
            )
            .filter("NOT _repeat")
            .select(*deduped_df.columns, lead(run_start).over(window).alias("next_run"))
        )

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return find_run_starts(
            last_per_key(regular_df, [key, *order_by], tie_break), key
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        sliced_df = _range_partition(
            last_per_key(hot_df, [key, *order_by], tie_break), key, order_by
        )
        row_number = F.row_number().over(
            Window.partitionBy(key, "_slice").orderBy(*order_by)
        )
        # A slice's first row may continue the previous run, making its second row the next start,
        # and its last row has no successor yet. Only these rows are compared across slices.
        is_boundary = (col("_position") <= 2) | isnull("next_run")
        boundary_window = Window.partitionBy(key, "_interior").orderBy(*order_by)
        return (
            find_run_starts(sliced_df, key, "_slice")
            .withColumn("_position", row_number)
            .withColumn("_interior", when(~is_boundary, col("_slice")))
            .withColumn(
                "_repeat",
                tracked_values.eqNullSafe(lag(tracked_values).over(boundary_window)),
            )
            .filter("NOT (_position = 1 AND _repeat)")
            .withColumn(
                "next_run", coalesce("next_run", lead(run_start).over(boundary_window))
            )
            .select(*hot_df.columns, "next_run")
        )

    return apply_skew_aware(df, key, process_regular_keys, process_hot_keys)


def running_totals(
    df: DataFrame,
    initial_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key cumulative sum for each entry in ``totals``, including the current row.

    ``order_by`` must have no ties. ``initial_df`` has one row for each key to include, with the
    initial value of each total under the same name. Its other columns are added to the key's rows.
    """

    def add_cumulative_sums(
        subset_df: DataFrame, offsets_df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        sums = {
            name: col(name) + F.sum(value).over(window)
            for name, value in totals.items()
        }
        return subset_df.join(offsets_df, list(partition_cols)).withColumns(sums)

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize the slices to keep both reads consistent.
        sliced_df = materialize(_range_partition(hot_df, key, order_by))
        slice_sums = (F.sum(value).alias(f"_{name}") for name, value in totals.items())
        window = Window.partitionBy(key).orderBy("_slice")
        offsets = {
            name: col(name) + F.sum(f"_{name}").over(window) - col(f"_{name}")
            for name in totals
        }
        slice_totals_df = (
            sliced_df.groupBy(key, "_slice").agg(*slice_sums).join(initial_df, key)
        )
        offsets_df = slice_totals_df.withColumns(offsets).select(
            "_slice", *initial_df.columns
        )
        return add_cumulative_sums(sliced_df, offsets_df, key, "_slice").drop("_slice")

    return apply_skew_aware(
        df,
        key,
        lambda regular_df: add_cumulative_sums(regular_df, initial_df, key),
        process_hot_keys,
    )


def _range_partition(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(key, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
