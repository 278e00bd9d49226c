"""Maintenance jobs to run between loads: fact repair, silver retention and file layout checks."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from lossbook.feeds import CLAIMS, CUSTOMERS, Feed
from lossbook.functions.money import CLAIM_TOTAL_TYPE
from lossbook.operators.joins import lookup_join, prune_to_keys, union_labelled
from lossbook.plans.silver import silver_dataset
from lossbook.plans.star import (
    FACT_CLAIMS,
    OWNER_ATTRIBUTES,
    enrich_from_silver,
    owner_attributes,
)
from lossbook.sources.catalog import publish
from lossbook.sources.scratch import materialize
from lossbook.sources.table import DELETED
from lossbook.sources.warehouse import Warehouse


def repair_fact(warehouse: Warehouse) -> DataFrame:
    """Re-enrich and upsert fact rows that have a late-arriving policy or customer.

    Returns the repaired rows, with ``was_missing`` indicating which of the two was missing. Only
    incomplete rows are looked up again, and only those with a new match are written. Rows that
    already have a customer ID skip the policy lookup, as the policy may have expired from silver.
    """
    # Both columns are non-null in silver, so a null means the lookup found no match.
    has_policy = isnotnull("customer_id")
    has_customer = isnotnull("risk_category")
    fact_table = warehouse.table(FACT_CLAIMS)
    incomplete_df = materialize(fact_table.read().filter(~has_customer))
    silver_column_mapping = {field.raw: field.name for field in CLAIMS.fields}
    missing_policy_df = incomplete_df.filter(~has_policy).withColumnsRenamed(
        silver_column_mapping
    )
    missing_customer_df = incomplete_df.filter(has_policy).drop(*OWNER_ATTRIBUTES)
    customers = prune_to_keys(
        warehouse.read(silver_dataset(CUSTOMERS)), missing_customer_df, "customer_id"
    )
    repairs_by_cause = {
        "policy": enrich_from_silver(
            warehouse, missing_policy_df.select(CLAIMS.clean_columns)
        ),
        "customer": lookup_join(
            missing_customer_df,
            owner_attributes(customers),
            ["customer_id"],
            "claim_id",
            "inner",
        ),
    }
    repaired_df = materialize(
        union_labelled("was_missing", repairs_by_cause).filter(has_policy)
    )
    fact_table.merge(repaired_df.drop("was_missing"))
    publish(warehouse, [FACT_CLAIMS])
    return repaired_df


def expire_silver(warehouse: Warehouse, feed: Feed, arrived_before: datetime) -> None:
    """Delete a feed's old silver rows. Their keys stay in the key ledger, and gold is unchanged."""
    silver_table = warehouse.table(silver_dataset(feed))
    expired_df = silver_table.read().filter(col("arrived_at") < lit(arrived_before))
    silver_table.merge(expired_df.select(feed.key, lit(True).alias(DELETED)))
    publish(warehouse, [silver_table.dataset])


def fact_layout(stored_fact_df: DataFrame) -> DataFrame:
    """Count the files a filtered read must scan per status and year of a compacted fact table."""
    cluster_columns = list(FACT_CLAIMS.cluster_by)
    file_stats_df = stored_fact_df.groupBy(
        col("_metadata.file_path").alias("file"), *cluster_columns
    ).agg(count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    return (
        file_stats_df.withColumn(
            "is_shared", count("*").over(Window.partitionBy("file")) > 1
        )
        .groupBy(cluster_columns)
        .agg(
            F.sum("claims").alias("total_claims"),
            F.sum("amount").cast(CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
            count("*").alias("file_count"),
            count_if("is_shared").alias("shared_file_count"),
        )
    )
