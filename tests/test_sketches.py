"""Test that approximate reports match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lossbook.analytics import queries, sketches
from tests.awkward import write_awkward_archive
from tests.support import collect_sorted, sql_rows, write_archive


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def archive(request, medium_archive, tmp_path_factory):
    if request.param == "ordinary":
        return medium_archive
    write = write_awkward_archive if request.param == "awkward" else write_archive
    return write(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def fact(archive):
    return sql_rows("fact_claims", archive)


def test_quantiles(spark, archive, fact):
    amounts = defaultdict(list)
    for claim in sorted(fact, key=lambda claim: claim["claim_amount"]):
        amounts[claim["customer_state"]].append(claim["claim_amount"])
    actual = collect_sorted(queries.approx_claim_amount_quantiles(spark, archive))
    assert len(actual) == 4 * len(amounts)
    for state, percentile, claim_count, amount in actual:
        lower_rank = bisect_left(amounts[state], amount)
        upper_rank = bisect_right(amounts[state], amount)
        assert claim_count == len(amounts[state]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * claim_count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * claim_count - 1


def test_distinct_claimants(spark, archive, fact):
    claimants = defaultdict(list)
    for claim in fact:
        if (claim_date := claim["claim_date"]) and claim["customer_id"] is not None:
            claimants[claim_date.year * 12 + claim_date.month].append(
                claim["customer_id"]
            )
    actual = collect_sorted(queries.approx_distinct_claimants(spark, archive))
    assert len(actual) == len(claimants)
    for month_start, claim_count, monthly_estimate, trailing_year_estimate in actual:
        month = month_start.year * 12 + month_start.month
        trailing_year_claimants = set().union(
            *(claimants.get(month - lag, []) for lag in range(12))
        )
        assert claim_count == len(claimants[month])
        assert monthly_estimate == pytest.approx(
            len(set(claimants[month])), rel=0.05, abs=2
        )
        assert trailing_year_estimate == pytest.approx(
            len(trailing_year_claimants), rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        policy for policy, count in exact_counts.items() if count > 0.002 * total
    } <= {policy for policy, _, _ in actual}
    for policy, estimate, claim_count in actual:
        assert claim_count == total and exact_counts[policy] >= 0.001 * total
        assert abs(estimate - exact_counts[policy]) <= 0.001 * total


def test_frequent_policies(spark, archive, fact):
    actual = collect_sorted(queries.approx_frequent_policies(spark, archive))
    assert_heavy_hitters(actual, Counter(claim["policy_id"] for claim in fact))


@pytest.mark.parametrize("tasks", [8, 300])
def test_frequent_policies_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    policy_expr = "CASE 0 WHEN id % 3 THEN -1 WHEN id % 331 THEN -2 WHEN id % 701 THEN -3 ELSE id END"
    claims_df = spark.range(400_000, numPartitions=tasks).selectExpr(
        f"{policy_expr} AS policy_id"
    )
    exact_counts = Counter(claims_df.toArrow()["policy_id"].to_pylist())
    assert_heavy_hitters(
        collect_sorted(sketches.find_frequent_policies(claims_df)), exact_counts
    )
