"""Queries that run the streaming monitors over the archive in ``data_dir``.

Each one processes the data that arrived before the cutover, stops, resumes from its checkpoint to
process the rest, and returns its output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossbook.feeds import CLAIMS, FNOL, LINEAGE_COLUMNS, POLICIES, Feed
from lossbook.plans.backfill import backfill_silver, replay_bronze
from lossbook.plans.silver import run_silver
from lossbook.sources.archive import CUTOVER, Archive
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import (
    claim_quality,
    current_claims,
    episodes,
    notices,
    policy_match,
    premium_alerts,
)

Monitor = Callable[[Warehouse], None]


def claims_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's current state, upserted from its re-sent versions."""
    warehouse = _run_monitor_on_bronze(
        spark, data_dir, current_claims.update_current_claims, CLAIMS
    )
    return warehouse.read(current_claims.CURRENT_CLAIMS).drop(*LINEAGE_COLUMNS)


def stream_current_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live totals for each status that currently has at least one claim."""
    warehouse = _run_monitor_on_bronze(
        spark, data_dir, current_claims.update_status_totals, CLAIMS
    )
    return warehouse.read(current_claims.STATUS_TOTALS).filter(col("total_claims") > 0)


def stream_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of dropped, duplicate, defaulted and invalid claim rows by arrival date."""
    warehouse = _run_monitor_on_bronze(
        spark, data_dir, claim_quality.update_daily_claim_quality, CLAIMS
    )
    return warehouse.read(claim_quality.DAILY_CLAIM_QUALITY)


def stream_fnol_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss notice counts per event type over 24-hour sliding windows."""
    warehouse = _run_monitor_on_silver(
        spark, data_dir, notices.update_rolling_counts, FNOL
    )
    return warehouse.read(notices.ROLLING_COUNTS)


def stream_fnol_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of on-time and late loss notices, with a three-day grace period."""
    warehouse = _run_monitor_on_silver(
        spark, data_dir, notices.update_daily_close, FNOL
    )
    return warehouse.read(notices.DAILY_CLOSE)


def stream_claim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes that contain at least two claims."""
    warehouse = _run_monitor_on_silver(
        spark, data_dir, episodes.update_episodes, CLAIMS
    )
    return warehouse.read(episodes.EPISODES).filter(col("claim_count") > 1)


def stream_premium_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim at which each policy's running total first exceeded its premium."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_silver(archive, warehouse, [POLICIES])
    for _ in replay_bronze(archive, warehouse, [CLAIMS], CUTOVER):
        run_silver(warehouse, [CLAIMS])
        premium_alerts.update_premium_alerts(warehouse)
    return warehouse.read(premium_alerts.ALERTS)


def stream_claim_policy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's policy match outcome: immediate, within 30 days, or unmatched."""
    warehouse = _run_monitor_on_silver(
        spark, data_dir, policy_match.update_policy_matches, CLAIMS, POLICIES
    )
    return warehouse.read(policy_match.MATCHES).drop("arrived_at")


def _run_monitor_on_bronze(
    spark: SparkSession, data_dir: str, monitor: Monitor, *feeds: Feed
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for _ in replay_bronze(Archive(spark, data_dir), warehouse, feeds, CUTOVER):
        monitor(warehouse)
    return warehouse


def _run_monitor_on_silver(
    spark: SparkSession, data_dir: str, monitor: Monitor, *feeds: Feed
) -> Warehouse:
    def clean_and_monitor(warehouse: Warehouse) -> None:
        run_silver(warehouse, feeds)
        monitor(warehouse)

    return _run_monitor_on_bronze(spark, data_dir, clean_and_monitor, *feeds)
