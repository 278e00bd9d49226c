"""Test that streaming jobs recover correctly from a failure injected after every write."""

import threading
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lossbook.feeds import CLAIMS, CUSTOMERS, LINEAGE_COLUMNS, POLICIES
from lossbook.history import customers, policies
from lossbook.plans import star
from lossbook.plans.bronze import bronze_dataset
from lossbook.plans.silver import run_silver
from lossbook.quality import files
from lossbook.session import run_concurrently
from lossbook.sources.archive import Archive
from lossbook.sources.table import Dataset, Table
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import (
    claim_quality,
    current_claims,
    episodes,
    notices,
    policy_match,
    premium_alerts,
)
from tests.awkward import write_awkward_archive
from tests.support import assert_matches_sql, at

STOP_MESSAGE = "stopped by the test"

# Set to disable failure injection while the test itself writes to bronze.
delivering = threading.Event()


class Job(NamedTuple):
    """A job, its target table, and a filter for the rows covered by its SQL definition."""

    update: Callable[[Warehouse], None]
    dataset: Dataset
    stated: str = "true"


IN_ORDER_JOBS = {
    "stream_quality_by_day": Job(
        claim_quality.update_daily_claim_quality, claim_quality.DAILY_CLAIM_QUALITY
    ),
    "stream_fnol_sliding_counts": Job(
        notices.update_rolling_counts, notices.ROLLING_COUNTS
    ),
    "stream_fnol_daily_close": Job(notices.update_daily_close, notices.DAILY_CLOSE),
    "stream_claim_episodes": Job(
        episodes.update_episodes, episodes.EPISODES, "claim_count > 1"
    ),
    "stream_claim_policy_match": Job(
        policy_match.update_policy_matches, policy_match.MATCHES
    ),
    "gold_customer_history_scd2": Job(
        star.update_customer_history, star.CUSTOMER_HISTORY
    ),
    "dim_policy": Job(
        partial(star.update_dimension, feed=POLICIES), star.DIMENSIONS[POLICIES]
    ),
}
POLICY_DEPENDENT_JOBS = {
    "fact_claims": Job(star.update_fact, star.FACT_CLAIMS),
    "stream_premium_breach_alerts": Job(
        premium_alerts.update_premium_alerts, premium_alerts.ALERTS
    ),
}
ORDER_INDEPENDENT_JOBS = {
    "claims_latest_upsert": Job(
        current_claims.update_current_claims, current_claims.CURRENT_CLAIMS
    ),
    "stream_current_status_totals": Job(
        current_claims.update_status_totals,
        current_claims.STATUS_TOTALS,
        "total_claims > 0",
    ),
    "policy_history_merge": Job(
        policies.update_policy_versions, policies.POLICY_VERSIONS
    ),
    "customer_history_merge": Job(
        customers.update_customer_versions, customers.CUSTOMER_VERSIONS
    ),
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return Archive(
        spark, write_awkward_archive(tmp_path_factory.mktemp("awkward"), seed=2)
    )


@pytest.fixture(autouse=True)
def stop_after_every_write(monkeypatch):
    original_write = Table._write

    def write_then_fail(table, rows, kind, batch):
        previous_version = table.version()
        result = original_write(table, rows, kind, batch)
        if table.version() > previous_version and not delivering.is_set():
            raise RuntimeError(STOP_MESSAGE)
        return result

    monkeypatch.setattr(Table, "_write", write_then_fail)


def append_to_bronze(archive, warehouse, feeds, row_filter, batch):
    delivering.set()
    try:
        dfs_by_dataset = {
            bronze_dataset(feed): archive.raw(feed).filter(row_filter) for feed in feeds
        }
        warehouse.append_together(dfs_by_dataset, batch)
    finally:
        delivering.clear()


def restart_until_done(job):
    for restart_count in range(10):
        try:
            job()
        except StreamingQueryException as error:
            assert STOP_MESSAGE in str(error)
        else:
            assert restart_count > 0
            return
    pytest.fail("The job makes no progress.")


def run_jobs(warehouse: Warehouse, jobs):
    tasks = (
        partial(restart_until_done, partial(job, warehouse))
        for job, _, _ in jobs.values()
    )
    run_concurrently(warehouse.spark, tasks)


def assert_jobs_match_sql(archive, warehouse, jobs):
    for name, (_, dataset, row_filter) in jobs.items():
        actual_df = warehouse.read(dataset).filter(row_filter).drop(*LINEAGE_COLUMNS)
        assert_matches_sql(actual_df, name, archive.folder)


def arrival_period_filters():
    arrived_at = col("arrived_at")
    first_cutoff = lit(at("2024-01-01"))
    second_cutoff = lit(at("2024-07-01"))
    return (
        arrived_at < first_cutoff,
        (arrived_at >= first_cutoff) & (arrived_at < second_cutoff),
        arrived_at >= second_cutoff,
    )


def test_policy_dependent_jobs_recover_with_preloaded_policies(archive, warehouse):
    append_to_bronze(archive, warehouse, [POLICIES, CUSTOMERS], lit(True), batch=0)
    for batch, period_filter in enumerate(arrival_period_filters()):
        append_to_bronze(archive, warehouse, [CLAIMS], period_filter, batch)
        restart_until_done(partial(run_silver, warehouse, star.FACT_FEEDS))
        run_jobs(warehouse, POLICY_DEPENDENT_JOBS)
    assert_jobs_match_sql(archive, warehouse, POLICY_DEPENDENT_JOBS)


def test_jobs_recover_with_out_of_order_and_duplicate_records(archive, warehouse):
    bucket = pmod(F.hash("line_id"), lit(4))
    for batch, buckets in enumerate([(0, 1), (1, 2), (3, 0)]):
        append_to_bronze(
            archive, warehouse, star.FACT_FEEDS, bucket.isin(*buckets), batch
        )
        run_jobs(warehouse, ORDER_INDEPENDENT_JOBS)
    assert_jobs_match_sql(archive, warehouse, ORDER_INDEPENDENT_JOBS)

    undated_df = (
        archive.deliveries(POLICIES)
        .filter("last_updated_clean IS NULL")
        .select("line_id")
    )
    quarantined_df = warehouse.read(policies.UNDATED_CHANGES).select("line_id")
    assert set(quarantined_df.collect()) == set(undated_df.collect()) != set()
