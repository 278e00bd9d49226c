"""Raw data checks for issues silver hides: dirty values, conflicts, orphans, dropped payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from lossbook.feeds import PAYMENTS, Feed, get_arrival_order_columns
from lossbook.functions.dates import utc_month
from lossbook.functions.money import CLAIM_TOTAL_TYPE, PAYMENT_TOTAL_TYPE, total
from lossbook.operators.skew import apply_skew_aware


def profile_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length for each feed column.

    Values are pre-aggregated before the shuffle, so each distinct value is evaluated once.
    """
    strings_df = raw_df.select(*(col(name).cast("string") for name in feed.raw_columns))
    unpivoted_df = strings_df.unpivot([], feed.raw_columns, "column_name", "value")
    # Ensure every column has an output row, even if the feed is empty.
    column_names_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(feed.raw_columns)).alias("column_name")
    )
    value, frequency = col("value"), col("count")
    is_blank = trim(value) == ""
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("null_count"),
            total(when(is_blank, frequency)).alias("blank_count"),
            total(when(~is_blank & (trim(value) != value), frequency)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_conflicts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find keys with a later record that differs from the earliest, the only one silver keeps.

    Rows are aggregated into distinct variants and then into one row per key, which avoids a
    self-join to the earliest record. A column has changed if its value differs between variants.
    """
    order_columns = get_arrival_order_columns(raw_df)
    value_columns = sorted(name for name in feed.raw_columns if name != feed.key)
    changed_columns = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in value_columns
    ]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        deduplicated_df = df.distinct()
        variants_df = deduplicated_df.groupBy(feed.raw_columns).agg(
            count("*").alias("lines"),
            F.min(struct(*order_columns)).alias("first_line"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        return variants_df.groupBy(col(feed.key).alias("record_id")).agg(
            F.sum("lines").alias("deliveries"),
            (F.sum("lines") - min_by("lines", "first_line")).alias(
                "differing_deliveries"
            ),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )

    valid_df = raw_df.filter(feed.has_ids()).select(*feed.raw_columns, *order_columns)
    return apply_skew_aware(
        valid_df, feed.key, aggregate_by_key, aggregate_by_key
    ).filter("differing_deliveries > 0")


def find_missing_parents(
    child_df: DataFrame, amount_column: str, parent_feed: Feed, raw_parent_df: DataFrame
) -> DataFrame:
    """Find foreign keys in silver child rows that have no valid parent row."""
    referenced_keys_df = child_df.groupBy(parent_feed.key).agg(
        count("*").alias("child_count"),
        F.sum(amount_column).cast(CLAIM_TOTAL_TYPE).alias("child_amount"),
    )
    parent_keys_df = raw_parent_df.groupBy(parent_feed.key).agg(
        bool_or(parent_feed.has_ids()).alias("is_kept")
    )
    return (
        referenced_keys_df.join(parent_keys_df, parent_feed.key, "left")
        .filter(~col("is_kept").eqNullSafe(True))
        .select(
            col(parent_feed.key).alias("missing_id"),
            "child_count",
            "child_amount",
            col("is_kept").isNotNull().alias("was_delivered"),
        )
    )


def reconcile_payments(raw_df: DataFrame) -> DataFrame:
    """Split each arrival month's raw payment total into kept, duplicate and missing-key amounts."""
    month = utc_month("arrived_at").alias("arrival_month")
    amount = PAYMENTS.field("amount_clean").cleaned()
    received_df = raw_df.select(
        month, amount.alias("delivered"), PAYMENTS.has_ids().alias("has_key")
    )
    deduplicated_df = PAYMENTS.first_deliveries(raw_df).select(
        month, amount.alias("kept")
    )

    deduplicated_amount = total("kept", PAYMENT_TOTAL_TYPE)
    valid_key_amount = total(when(col("has_key"), col("delivered")), PAYMENT_TOTAL_TYPE)
    missing_key_amount = total(
        when(~col("has_key"), col("delivered")), PAYMENT_TOTAL_TYPE
    )
    return (
        received_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("arrival_month")
        .agg(
            count("delivered").alias("delivered_rows"),
            total("delivered", PAYMENT_TOTAL_TYPE).alias("delivered_amount"),
            count("kept").alias("kept_rows"),
            deduplicated_amount.alias("kept_amount"),
            (valid_key_amount - deduplicated_amount)
            .cast(PAYMENT_TOTAL_TYPE)
            .alias("repeated_amount"),
            missing_key_amount.alias("keyless_amount"),
        )
    )
