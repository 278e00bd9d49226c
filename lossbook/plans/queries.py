"""Queries that build each bronze, silver and gold dataset from the archive in ``data_dir``.

Each query writes the tables it needs to a new scratch warehouse and reads the result back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossbook.feeds import CLAIMS, CUSTOMERS, FNOL, PAYMENTS, POLICIES, VEHICLES, Feed
from lossbook.operators.joins import union_labelled
from lossbook.plans import star, views
from lossbook.plans.backfill import backfill_fact, backfill_silver, restore_landing
from lossbook.plans.bronze import bronze_dataset, load_files, align_columns
from lossbook.plans.silver import drop_lineage, silver_dataset
from lossbook.sources.archive import Archive
from lossbook.sources.warehouse import Warehouse


def bronze_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw claim rows, with string columns."""
    return _build_bronze(spark, data_dir, CLAIMS)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer rows, with string columns."""
    return _build_bronze(spark, data_dir, CUSTOMERS)


def bronze_fnol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw first notice of loss (FNOL) rows, with string columns."""
    return _build_bronze(spark, data_dir, FNOL)


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payment rows, with string columns."""
    return _build_bronze(spark, data_dir, PAYMENTS)


def bronze_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw policy rows, with string columns."""
    return _build_bronze(spark, data_dir, POLICIES)


def bronze_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw vehicle rows, with string columns."""
    return _build_bronze(spark, data_dir, VEHICLES)


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per claim, with its amount and date parsed."""
    return _build_silver(spark, data_dir, CLAIMS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per customer, trimmed and with defaults applied."""
    return _build_silver(spark, data_dir, CUSTOMERS)


def silver_fnol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per loss notice, with its day-first timestamp parsed."""
    return _build_silver(spark, data_dir, FNOL)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per payment, with its amount parsed."""
    return _build_silver(spark, data_dir, PAYMENTS)


def silver_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's earliest record with a customer ID, parsing premium and update time."""
    return _build_silver(spark, data_dir, POLICIES)


def silver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record per vehicle, trimmed and with its year parsed."""
    return _build_silver(spark, data_dir, VEHICLES)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, streamed from silver."""
    return _build_dimension(spark, data_dir, CUSTOMERS)


def dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy dimension, streamed from silver."""
    return _build_dimension(spark, data_dir, POLICIES)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension, streamed from silver."""
    return _build_dimension(spark, data_dir, VEHICLES)


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims fact, streamed from silver after all policies and customers are loaded."""
    warehouse = Warehouse.scratch(spark)
    backfill_fact(Archive(spark, data_dir), warehouse)
    return warehouse.read(star.FACT_CLAIMS)


def gold_customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history built from the silver customer stream."""
    warehouse = _build_silver_warehouse(spark, data_dir, CUSTOMERS)
    star.update_customer_history(warehouse)
    return warehouse.read(star.CUSTOMER_HISTORY)


def gold_customer_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with names and cities masked."""
    warehouse = _build_silver_warehouse(spark, data_dir, CUSTOMERS)
    star.update_dimension(warehouse, CUSTOMERS)
    views.MASKED_CUSTOMERS.refresh(warehouse)
    return views.MASKED_CUSTOMERS.present(warehouse)


def gold_base_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of the claims fact table."""
    return _build_fact_view(spark, data_dir, views.FACT_SNAPSHOT)


def kpi_claims_by_status_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, count and mean of claim amounts per claim status."""
    return _build_fact_view(spark, data_dir, views.CLAIMS_BY_STATUS)


def kpi_customers_by_state_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers with claims per state, split by risk category."""
    return _build_fact_view(spark, data_dir, views.CUSTOMERS_BY_STATE)


def kpi_policy_status_summary_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and premium of policies with claims, per policy status."""
    return _build_fact_view(spark, data_dir, views.POLICIES_BY_STATUS)


def kpi_premium_by_risk_category_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premium and count of policies with claims, per owner risk category."""
    return _build_fact_view(spark, data_dir, views.PREMIUM_BY_RISK_CATEGORY)


def high_claim_outliers_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's z-score and outlier category."""
    return _build_fact_view(spark, data_dir, views.FACT_SNAPSHOT, views.CLAIM_OUTLIERS)


def repeat_claims_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one claim."""
    return _build_fact_view(spark, data_dir, views.REPEAT_CLAIMANTS)


def policy_kpi_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of claimed amount to premium for each policy with a claim."""
    return _build_fact_view(
        spark, data_dir, views.FACT_SNAPSHOT, views.POLICY_CLAIM_RATIOS
    )


def settlement_rate_kpi_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and settled claim counts and the settlement rate."""
    return _build_fact_view(spark, data_dir, views.SETTLEMENT_RATE)


def high_risk_customers_kpi_mv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim statistics for each high-risk customer."""
    return _build_fact_view(spark, data_dir, views.HIGH_RISK_CUSTOMERS)


def _build_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, restore_landing(Archive(spark, data_dir), feed), feed)
    columns = [*feed.raw_columns, *feed.extra_columns, "source_file"]
    return align_columns(warehouse.read(bronze_dataset(feed)), columns)


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    backfill_silver(Archive(spark, data_dir), warehouse, feeds)
    return warehouse


def _build_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return drop_lineage(
        _build_silver_warehouse(spark, data_dir, feed).read(silver_dataset(feed)), feed
    )


def _build_dimension(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = _build_silver_warehouse(spark, data_dir, feed)
    star.update_dimension(warehouse, feed)
    return warehouse.read(star.DIMENSIONS[feed])


def _build_fact_view(
    spark: SparkSession, data_dir: str, *view_chain: views.View
) -> DataFrame:
    """Backfill the fact table, refresh the views in order and return the last view's rows."""
    warehouse = Warehouse.scratch(spark)
    backfill_fact(Archive(spark, data_dir), warehouse)
    for view in view_chain:
        view.refresh(warehouse)
    return view_chain[-1].present(warehouse)
