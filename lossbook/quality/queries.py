"""Data quality reports for the archive in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from lossbook.feeds import CLAIMS, CUSTOMERS, FEEDS, PAYMENTS, POLICIES
from lossbook.operators.joins import union_labelled
from lossbook.plans.backfill import replay_bronze, replay_landing, restore_landing
from lossbook.plans.bronze import run_bronze
from lossbook.plans.silver import rule_results_by_run, run_silver, silver_dataset
from lossbook.plans.star import FACT_FEEDS
from lossbook.quality import deliveries, files, rules
from lossbook.sources.archive import CUTOVER, Archive, new_landing_folder
from lossbook.sources.warehouse import Warehouse

# Customer fields are all strings with defaults, so they never fail parsing or violate a rule.
_TYPED_FEEDS = [feed for feed in FEEDS if feed is not CUSTOMERS]


def file_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feeds each landed file is routed to, including files that match no feed."""
    return files.build_routing_report(Archive(spark, data_dir).files())


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines whose field count differs from their header's."""
    warehouse = Warehouse.scratch(spark)
    files.quarantine_malformed_lines(
        warehouse, restore_landing(Archive(spark, data_dir))
    )
    return warehouse.read(files.QUARANTINE)


def feed_schema_evolution(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Load bronze before and after ``cutover``, and report the history of every column."""
    warehouse = Warehouse.scratch(spark)
    landing = new_landing_folder(spark)
    for _ in replay_landing(Archive(spark, data_dir), landing, cutover):
        run_bronze(warehouse, landing)
    histories = {feed.name: files.column_history(warehouse, feed) for feed in FEEDS}
    return union_labelled("feed", histories)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass and fail counts for the fourteen quality rules on the six cleaned feeds."""
    archive = Archive(spark, data_dir)
    counts = {
        silver_dataset(feed)
        .name: archive.silver(feed)
        .agg(rules.rule_counts(feed).alias("rules"))
        for feed in FEEDS
    }
    return union_labelled("dataset", counts).select("dataset", inline("rules"))


def quality_rules_by_run(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Load silver before and after ``cutover``, and return the rule results logged by each run."""
    warehouse = Warehouse.scratch(spark)
    for _ in replay_bronze(Archive(spark, data_dir), warehouse, FEEDS, cutover):
        run_silver(warehouse)
    return rule_results_by_run(warehouse)


def quality_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned rows that violate a rule, with the raw value and source line."""
    archive = Archive(spark, data_dir)
    failures = {
        silver_dataset(feed).name: rules.rule_failures(
            feed, archive.first_deliveries(feed)
        )
        for feed in _TYPED_FEEDS
    }
    table = Warehouse.scratch(spark).table(rules.FAILED_ROWS)
    return table.replace(union_labelled("dataset", failures))


def strict_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed and overflowing values that would fail ``run_silver(strict=True)``."""
    archive = Archive(spark, data_dir)
    errors = {
        feed.raw_table: rules.find_unreadable_values(
            feed, archive.first_deliveries(feed)
        )
        for feed in _TYPED_FEEDS
    }
    return union_labelled("table_name", errors)


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims, policies and customers whose later records differ from the earliest."""
    archive = Archive(spark, data_dir)
    conflicts = {
        feed.raw_table: deliveries.find_conflicts(feed, archive.raw(feed))
        for feed in FACT_FEEDS
    }
    return union_labelled("table_name", conflicts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim-to-policy and policy-to-customer foreign keys with no match in silver."""
    archive = Archive(spark, data_dir)
    missing_parents = {
        "policy": deliveries.find_missing_parents(
            archive.silver(CLAIMS),
            "claim_amount_clean",
            POLICIES,
            archive.raw(POLICIES),
        ),
        "customer": deliveries.find_missing_parents(
            archive.silver(POLICIES),
            "premium_amount_clean",
            CUSTOMERS,
            archive.raw(CUSTOMERS),
        ),
    }
    return union_labelled("missing_kind", missing_parents)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw feed column for nulls, blanks, padding, distinct values and length."""
    archive = Archive(spark, data_dir)
    profiles = {
        feed.raw_table: deliveries.profile_columns(feed, archive.raw(feed))
        for feed in FEEDS
    }
    return union_labelled("table_name", profiles)


def payment_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payments against cleaned payments by arrival month."""
    return deliveries.reconcile_payments(Archive(spark, data_dir).raw(PAYMENTS))
