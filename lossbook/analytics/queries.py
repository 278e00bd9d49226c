"""Batch report queries over the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import portfolio, reserves, signals, sketches, trends
from lossbook.feeds import CLAIMS, CUSTOMERS, FNOL, POLICIES, VEHICLES
from lossbook.plans.star import build_fact_from_archive
from lossbook.sources.archive import Archive
from lossbook.sources.warehouse import Warehouse


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs by month, quarter, year and overall."""
    return trends.headline_figures(build_fact_from_archive(Archive(spark, data_dir)))


def claims_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claim totals by state, with monthly change and a trailing 12-month total."""
    return trends.monthly_trend(build_fact_from_archive(Archive(spark, data_dir)))


def claim_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claims development triangle by loss month and reporting lag in months."""
    return reserves.reporting_triangle(Archive(spark, data_dir).silver(CLAIMS))


def unreported_loss_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unreported losses for each loss month with the chain-ladder method."""
    return reserves.chain_ladder(claim_reporting_triangle(spark, data_dir))


def fnol_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loss notices by day and event type, flagging surges such as storms."""
    return trends.surge_days(Archive(spark, data_dir).silver(FNOL))


def loss_ratio_by_state_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratios for the whole portfolio, including policies without claims."""
    archive = Archive(spark, data_dir)
    return portfolio.loss_ratios(
        _load_customer_totals(archive), archive.silver(CUSTOMERS)
    )


def top_claimants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total claim amount in each state."""
    archive = Archive(spark, data_dir)
    return portfolio.top_claimants(
        _load_customer_totals(archive), archive.silver(CUSTOMERS)
    )


def loss_concentration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the total claim amount across claimant deciles."""
    return portfolio.loss_concentration(_load_customer_totals(Archive(spark, data_dir)))


def customer_summary_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one masked row per customer with policy, premium and claim totals."""
    archive = Archive(spark, data_dir)
    return portfolio.customer_summary(
        _load_customer_totals(archive), archive.silver(CUSTOMERS)
    )


def vehicle_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize insured vehicles by type and brand."""
    return portfolio.fleet_profile(Archive(spark, data_dir).silver(VEHICLES))


def claim_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, return its policy's claim totals over the preceding 30 days."""
    return signals.compute_claim_velocity(Archive(spark, data_dir).silver(CLAIMS))


def double_filed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims that report the same loss under a different claim id."""
    return signals.find_duplicate_claims(Archive(spark, data_dir).silver(CLAIMS))


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that are unusually large for their state and risk category."""
    return signals.peer_outliers(build_fact_from_archive(Archive(spark, data_dir)))


def outliers_iterative_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high outliers by iterative trimming, so extreme claims do not mask smaller outliers."""
    return signals.find_outliers_iteratively(Archive(spark, data_dir).silver(CLAIMS))


def audit_sample_by_band(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible audit sample of claims, stratified by outlier category."""
    return signals.sample_claims_for_audit(
        Archive(spark, data_dir).silver(CLAIMS), seed
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that likely belong to one person, with claim counts per cluster."""
    archive = Archive(spark, data_dir)
    return signals.build_identity_clusters(
        archive.raw(CUSTOMERS), _load_customer_totals(archive)
    )


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of claim amounts by state."""
    return sketches.estimate_amount_quantiles(
        build_fact_from_archive(Archive(spark, data_dir))
    )


def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct claimants from stored monthly sketches."""
    archive = Archive(spark, data_dir)
    monthly_sketches = sketches.build_claimant_sketches(
        archive.silver(CLAIMS), archive.silver(POLICIES)
    )
    stored_sketches = (
        Warehouse.scratch(spark)
        .table(sketches.CLAIMANT_SKETCHES)
        .replace(monthly_sketches)
    )
    return sketches.estimate_distinct_claimants(stored_sketches)


def approx_frequent_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies that account for a large share of all claims, with estimated counts."""
    return sketches.find_frequent_policies(Archive(spark, data_dir).silver(CLAIMS))


def _load_customer_totals(archive: Archive) -> DataFrame:
    return portfolio.owner_totals(archive.silver(CLAIMS), archive.silver(POLICIES))
