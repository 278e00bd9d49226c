"""Queries that train each model and score the archive in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossbook.analytics.queries import customer_summary_masked
from lossbook.feeds import CLAIMS, CUSTOMERS, FNOL, POLICIES
from lossbook.models import anomalies, claims, notice_types, referrals, segments, triage
from lossbook.plans.backfill import replay_bronze, restore_landing
from lossbook.plans.silver import run_silver
from lossbook.plans.star import (
    FACT_FEEDS,
    build_fact_from_archive,
    policies_with_owners,
    update_fact,
)
from lossbook.sources.archive import CUTOVER, Archive
from lossbook.sources.warehouse import Warehouse


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's fraud probability, using audit outcomes as labels."""
    archive = Archive(spark, data_dir)
    fact = build_fact_from_archive(archive, "arrived_at")
    return claims.score_fraud(
        Warehouse.scratch(spark), fact, archive.table("claim_audits")
    )


def claim_settlement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's probability of immediate settlement."""
    fact = build_fact_from_archive(Archive(spark, data_dir))
    return claims.score_settlement(Warehouse.scratch(spark), fact)


def claim_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's typical amount given its policy and customer."""
    fact = build_fact_from_archive(Archive(spark, data_dir))
    return claims.predict_typical_amounts(Warehouse.scratch(spark), fact)


def claim_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected claim count for each policy, to validate pricing."""
    archive = Archive(spark, data_dir)
    policies = policies_with_owners(archive.silver(POLICIES), archive.silver(CUSTOMERS))
    return claims.expected_claim_counts(
        Warehouse.scratch(spark), policies, archive.silver(CLAIMS)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by policy holdings and claim history."""
    summary = customer_summary_masked(spark, data_dir)
    return segments.segmented_customers(Warehouse.scratch(spark), summary)


def fnol_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each notice's loss type from its description."""
    notices = Archive(spark, data_dir).silver(FNOL)
    return notice_types.predicted_types(Warehouse.scratch(spark), notices)


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by a combined anomaly score for amount, timing, policy and customer."""
    fact = build_fact_from_archive(Archive(spark, data_dir), "arrived_at")
    return anomalies.anomaly_scores(Warehouse.scratch(spark), fact)


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Train on the data available as of ``cutover``, then score and refer later claims."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    audits = archive.table("claim_audits")
    for run_no in replay_bronze(archive, warehouse, FACT_FEEDS, cutover):
        run_silver(warehouse, FACT_FEEDS)
        update_fact(warehouse)
        if run_no == 1:
            referrals.train_fraud_model(
                warehouse, audits.filter(col("audit_date") < cutover.date())
            )
    referrals.score_new_claims(warehouse)
    return warehouse.read(referrals.REFERRALS).join(
        claims.derive_fraud_labels(audits), "claim_id", "left"
    )
