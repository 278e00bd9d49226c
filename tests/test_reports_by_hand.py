"""Test reserves, quality rules and merged history against hand-calculated synthetic cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from lossbook.analytics.reserves import chain_ladder, reporting_triangle
from lossbook.feeds import CLAIMS
from lossbook.history.queries import customer_history_merge
from lossbook.quality.queries import quality_rules_by_run
from lossbook.sources.archive import Archive
from tests.support import at, make_df, collect_sorted, write_archive


def test_reserves_ignore_initial_load_and_placeholders_and_include_long_tail(spark):
    cells = [
        (date(1900, 1, 1), 1_478, 7),
        (date(2023, 2, 1), 1, 5_000),
        (date(2023, 3, 1), 0, 100),
        (date(2023, 3, 1), 1, 100),
        (date(2023, 3, 1), 14, 20),
        (date(2024, 4, 1), 0, 300),
        (date(2024, 4, 1), 1, 100),
        (date(2024, 5, 1), 0, 1_000),
    ]
    triangle_df = make_df(
        spark, cells, "loss_month date, lag_months int, reported_amount bigint"
    )
    # Development factors: (200 + 400) / (100 + 300) from age 0 to 1, and 220 / 200 from 13 to 14.
    assert dict(
        collect_sorted(chain_ladder(triangle_df), "loss_month", "unreported_amount")
    ) == {
        date(2023, 2, 1): 0,
        date(2023, 3, 1): 0,
        date(2024, 4, 1): pytest.approx(400 * 0.1),
        date(2024, 5, 1): pytest.approx(1_000 * (1.5 * 1.1 - 1)),
    }


def test_reserves_approximate_amounts_reported_after_cutoff(spark, large_archive):
    claims_df = Archive(spark, large_archive).silver(CLAIMS)
    is_reported = col("arrived_at") < lit(at("2024-01-01"))
    triangle_df = reporting_triangle(claims_df.filter(is_reported))
    estimate_df = chain_ladder(triangle_df).agg(F.sum("unreported_amount"))
    late_claims_df = claims_df.filter(~is_reported & (year("claim_date_clean") == 2023))
    observed_df = late_claims_df.agg(F.sum("claim_amount_clean").cast("double"))
    assert estimate_df.first()[0] == pytest.approx(observed_df.first()[0], rel=0.2)


def test_empty_feeds_and_duplicate_only_runs_report_zero_counts_for_all_rules(
    spark, tmp_path
):
    early, late = at("2024-01-01"), at("2024-08-01")
    archive = write_archive(
        tmp_path,
        raw_claims=[
            (1, 5, "-3", "OPEN", None, early, 1),
            (1, 5, "4", "OPEN", None, late, 2),
        ],
        raw_payments=[(1, "9", late, 3)],
    )
    results_df = quality_rules_by_run(spark, archive)
    assert collect_sorted(results_df.groupBy("run_no").count()) == [(1, 14), (2, 14)]
    assert collect_sorted(results_df.filter("passed + failed > 0")) == [
        ("silver_claims", 1, "valid_claim_amount", 0, 1),
        ("silver_claims", 1, "valid_claim_id", 1, 0),
        ("silver_claims", 1, "valid_policy_id", 1, 0),
        ("silver_payments", 2, "valid_amount", 1, 0),
        ("silver_payments", 2, "valid_payment_id", 1, 0),
    ]


def test_incremental_load_closes_current_version_only_on_change(spark, tmp_path):
    first, second, third = map(at, ("2024-01-01", "2024-08-01", "2024-09-01"))
    updates = [
        (1, "Reno", first),
        (2, "Waco", first),
        (1, "Waco", second),
        (2, "Waco ", second),
    ]
    updates.append((1, "Reno", third))
    rows = [
        (key, "Ann", city, "TX", "LOW", arrived_at, n)
        for n, (key, city, arrived_at) in enumerate(updates)
    ]
    history_df = customer_history_merge(
        spark, write_archive(tmp_path, raw_customers=rows)
    )
    assert collect_sorted(
        history_df, "customer_id", "valid_from", "valid_to", "city_clean"
    ) == [
        (1, first, second, "Reno"),
        (1, second, third, "Waco"),
        (1, third, None, "Reno"),
        (2, first, None, "Waco"),
    ]
