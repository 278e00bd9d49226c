"""Silver layer: keep the earliest record per key, parse its values and fill in defaults.

Streaming ``dropDuplicates`` keeps an arbitrary row of a micro-batch and holds every key ever seen
in executor state. This module keeps the earliest row instead and tracks seen keys in a
single-column Parquet table, the key ledger. A key stays there even after its silver row is deleted.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, inline, lit

from lossbook.feeds import CUSTOMERS, FEEDS, Feed
from lossbook.functions.literals import create_literal_df
from lossbook.operators.joins import lookup_join, union_labelled, anti_join
from lossbook.plans.bronze import stream_bronze
from lossbook.quality.rules import raise_on_unreadable, rule_counts
from lossbook.session import run_concurrently
from lossbook.sources.catalog import publish
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

PROCESSED_AT = "ingestion_timestamp"
SILVER_JOB = "silver"

ERASED_CUSTOMERS = Dataset(
    "operations",
    "erased_customers",
    "The ids of the customers who were erased, and how many rows that took.",
    key=("customer_id",),
)
BLOCKED_DELIVERIES = Dataset(
    "operations",
    "blocked_deliveries",
    "How many rows of each erased customer a batch held back.",
)


def silver_dataset(feed: Feed) -> Dataset:
    """Return the dataset for a feed's cleaned rows and their lineage."""
    description = (
        f"Cleaned {feed.name}: the first delivery of each {feed.key}, with defaults."
    )
    return Dataset("silver", f"silver_{feed.name}", description, key=(feed.key,))


def key_ledger_dataset(feed: Feed) -> Dataset:
    """Return the dataset that tracks every key ever loaded into a feed's silver table."""
    description = f"Every {feed.key} that silver has taken."
    return Dataset(
        "operations", f"{feed.name}_keys", description, (feed.key,), (feed.key,)
    )


def cleaning_log_dataset(feed: Feed) -> Dataset:
    """Return the dataset that logs row counts and quality rule results, with one row per batch."""
    description = (
        f"Rows read, dropped and added, and rule results, per batch of {feed.name}."
    )
    return Dataset("operations", f"{feed.name}_cleaning_log", description)


def drop_lineage(silver_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop the lineage columns from silver rows."""
    return silver_df.select(*feed.clean_columns, PROCESSED_AT)


def stream_silver(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's silver table as a stream."""
    return warehouse.table(silver_dataset(feed)).read_stream(files_may_expire=True)


def exclude_erased_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Filter erased customers out of a batch of incoming customer rows."""
    erased_table = warehouse.table(ERASED_CUSTOMERS)
    if not erased_table.version():
        return customers
    erased_ids_df = erased_table.read().select("customer_id")
    return lookup_join(
        customers, erased_ids_df, ["customer_id"], "line_id", "left_anti"
    )


def run_silver(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS, strict: bool = False
) -> None:
    """Clean the bronze rows that are new since the last run."""

    def clean_feed(feed: Feed, run_no: int) -> None:
        clean_stream(warehouse, feed, stream_bronze(warehouse, feed), run_no, strict)

    with warehouse.run(SILVER_JOB) as run_no:
        run_concurrently(
            warehouse.spark, (partial(clean_feed, feed, run_no) for feed in feeds)
        )
    publish(warehouse, map(silver_dataset, feeds))


def clean_stream(
    warehouse: Warehouse,
    feed: Feed,
    raw_stream: DataFrame,
    run_no: int,
    strict: bool = False,
) -> None:
    """Deduplicate and clean a raw stream, appending rows with new keys to the feed's silver table.

    Unparseable values become defaults. If ``strict``, they fail the batch before it is written.
    """

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_keys_df = warehouse.table(key_ledger_dataset(feed)).read_before(batch_id)
        new_rows_df = anti_join(feed.first_deliveries(batch_df), seen_keys_df, feed.key)
        if feed is CUSTOMERS:
            new_rows_df = exclude_erased_customers(warehouse, new_rows_df)
            _log_blocked(warehouse, batch_df, batch_id)
        if strict:
            raise_on_unreadable(feed, new_rows_df)
        cleaned_df = feed.clean(new_rows_df, current_timestamp().alias(PROCESSED_AT))
        sorted_df = cleaned_df.sortWithinPartitions(feed.key)
        appended_df = warehouse.table(silver_dataset(feed)).append(sorted_df, batch_id)
        outputs = {
            key_ledger_dataset(feed): appended_df.select(feed.key),
            cleaning_log_dataset(feed): _compute_batch_metrics(
                feed, batch_df, appended_df
            ).withColumn("run_no", lit(run_no)),
        }
        warehouse.append_together(outputs, batch_id)

    drain_stream(raw_stream, warehouse.checkpoint(silver_dataset(feed)), clean_batch)


def rule_results_by_run(warehouse: Warehouse) -> DataFrame:
    """Return each rule's pass and fail counts for the rows each run added; 0 if it added none."""
    logs = {
        silver_dataset(feed).name: warehouse.read(cleaning_log_dataset(feed))
        for feed in FEEDS
    }
    results_df = union_labelled("dataset", logs).select(
        "dataset", "run_no", inline("rules")
    )
    zero_count_rows = [
        (silver_dataset(feed).name, run_no, rule.name, 0, 0)
        for run_no in range(1, warehouse.finished_runs(SILVER_JOB) + 1)
        for feed in FEEDS
        for rule in feed.rules
    ]
    return (
        results_df.union(
            create_literal_df(
                warehouse.spark, zero_count_rows, results_df.schema.toDDL()
            )
        )
        .groupBy("dataset", "run_no", "rule")
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    )


def _log_blocked(warehouse: Warehouse, customers: DataFrame, batch_id: int) -> None:
    if (erased_table := warehouse.table(ERASED_CUSTOMERS)).version():
        counts_df = customers.groupBy("customer_id").agg(
            count("*").alias("deliveries_blocked")
        )
        blocked_df = lookup_join(
            counts_df, erased_table.read(), ["customer_id"], None, "left_semi"
        )
        warehouse.table(BLOCKED_DELIVERIES).append(blocked_df, batch_id)


def _compute_batch_metrics(
    feed: Feed, raw_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    """Aggregate batch metrics from the data, as observed metrics double-count on stage retries."""
    passes_all_rules = reduce(and_, (rule.passes() for rule in feed.rules))
    input_metrics_df = raw_df.agg(
        count("*").alias("rows_read"), count_if(~feed.has_ids()).alias("rows_keyless")
    )
    output_metrics_df = appended_df.agg(
        count("*").alias("rows_added"),
        count_if(~passes_all_rules).alias("rows_failing"),
        rule_counts(feed).alias("rules"),
    )
    metrics_df = input_metrics_df.unionByName(
        output_metrics_df, allowMissingColumns=True
    )
    duplicate_count = col("rows_read") - col("rows_keyless") - col("rows_added")
    return metrics_df.agg(
        *(F.max(name).alias(name) for name in metrics_df.columns)
    ).withColumns({"rows_repeated": duplicate_count, "logged_at": current_timestamp()})
