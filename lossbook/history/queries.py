"""Queries that build history tables and reports from the archive in ``data_dir``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.feeds import CLAIMS, CUSTOMERS, POLICIES
from lossbook.functions.dates import utc_date
from lossbook.history import claims, customers, exposure, policies
from lossbook.plans.backfill import replay_bronze
from lossbook.plans.star import build_fact_from_archive
from lossbook.sources.archive import CUTOVER, Archive
from lossbook.sources.warehouse import Warehouse


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer versions built from all deliveries."""
    versions = customers.customer_versions(
        Archive(spark, data_dir).deliveries(CUSTOMERS)
    )
    return Warehouse.scratch(spark).table(customers.CUSTOMER_VERSIONS).replace(versions)


def customer_history_merge(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Merge deliveries before and after ``cutover`` and return the stored customer versions."""
    warehouse = Warehouse.scratch(spark)
    for _ in replay_bronze(Archive(spark, data_dir), warehouse, [CUSTOMERS], cutover):
        customers.update_customer_versions(warehouse)
    return warehouse.read(customers.CUSTOMER_VERSIONS)


def policy_history_merge(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Merge deliveries before and after ``cutover`` and return the stored policy versions."""
    warehouse = Warehouse.scratch(spark)
    for _ in replay_bronze(Archive(spark, data_dir), warehouse, [POLICIES], cutover):
        policies.update_policy_versions(warehouse)
    return warehouse.read(policies.POLICY_VERSIONS)


def claims_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its customer's state and risk category as of the loss date."""
    archive = Archive(spark, data_dir)
    versions = customers.customer_versions(archive.deliveries(CUSTOMERS))
    return customers.join_customer_as_of_loss(
        build_fact_from_archive(archive), versions
    )


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose policy was not active on the loss date."""
    archive = Archive(spark, data_dir)
    versions = policies.policy_versions(archive.deliveries(POLICIES))
    return policies.find_uncovered_claims(archive.silver(CLAIMS), versions)


def risk_category_migration(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return risk category transitions between the start and end of a year."""
    start = datetime(year, 1, 1, tzinfo=UTC)
    end = datetime(year + 1, 1, 1, tzinfo=UTC)
    return customers.compute_risk_migration(
        customer_change_history(spark, data_dir), start, end
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim status transition counts and the days spent in the previous status."""
    return claims.status_transitions(Archive(spark, data_dir).deliveries(CLAIMS))


def claim_settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled claim counts and days to settlement by first report month."""
    return claims.settlement_times(Archive(spark, data_dir).deliveries(CLAIMS))


def open_claims_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end backlog of open claims: count, amount, inflow, outflow and ageing."""
    return claims.open_backlog(Archive(spark, data_dir).deliveries(CLAIMS))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure, earned premium and covered losses by month and risk category."""
    archive = Archive(spark, data_dir)
    end_date = archive.raw(POLICIES).agg(F.max(utc_date("arrived_at"))).scalar()
    versions = policies.policy_versions(archive.deliveries(POLICIES))
    periods = exposure.build_exposure_periods(
        versions, archive.silver(CUSTOMERS), end_date
    )
    return exposure.earned_premium(periods, archive.silver(CLAIMS))
