"""Tests for numeric edge cases in KPI calculations."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from lossbook.plans import indicators
from tests.support import make_df, collect_sorted


def make_claims_df(spark, amounts):
    rows = [
        (claim_id, 1, 1, Decimal(amount)) for claim_id, amount in enumerate(amounts)
    ]
    schema = (
        "claim_id long, policy_id long, customer_id long, claim_amount decimal(12,2)"
    )
    return make_df(spark, rows, schema)


@pytest.mark.parametrize(
    ("amount", "zeros", "band"),
    [(100, 4, "low"), (100, 5, "medium"), (100, 10, "high"), (-100, 50, "low")],
)
def test_z_score_and_outlier_category_for_single_nonzero_amount(
    spark, amount, zeros, band
):
    scored_df = indicators.claim_outliers(make_claims_df(spark, [amount] + [0] * zeros))
    expected_z_score = zeros / (zeros + 1) ** 0.5 * amount / 100
    assert collect_sorted(scored_df)[0][-2:] == (pytest.approx(expected_z_score), band)


@pytest.mark.parametrize("claims", [1, 49])
def test_equal_amounts_have_null_z_score(spark, claims):
    scored_df = indicators.claim_outliers(make_claims_df(spark, ["0.10"] * claims))
    assert set(collect_sorted(scored_df, "z_score", "outlier_category")) == {
        (None, "low")
    }


@pytest.mark.parametrize(("claims", "rate"), [(32, 3.12), (4000, 0.03), (0, 0.0)])
def test_settlement_rate_with_at_most_one_settled_claim(spark, claims, rate):
    fact_df = spark.range(claims).select(
        when(col("id") == 0, "SETTLED").alias("claim_status")
    )
    expected = {
        "Total Claims": claims,
        "Settled Claims": min(claims, 1),
        "Settlement Rate %": rate,
    }
    assert dict(collect_sorted(indicators.settlement_rate(fact_df))) == expected


def test_mean_is_rounded_to_six_decimal_places_then_to_cents(spark):
    amount = when(col("id") == 0, "100.00").otherwise("0").cast("decimal(12,2)")
    fact_df = spark.range(20_001).withColumns(
        {"claim_status": lit("OPEN"), "claim_amount": amount}
    )
    assert collect_sorted(indicators.claims_by_status(fact_df))[0][-2:] == (
        Decimal("0.005"),
        Decimal("0.01"),
    )
