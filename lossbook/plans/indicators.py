"""The nine KPIs computed from the claims fact table.

They cover only customers and policies that have a claim. Statuses and risk categories are compared
exactly as delivered, without normalization.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_number,
    lit,
    try_divide,
)

from lossbook.feeds import HIGH_RISK, RISK_CATEGORIES, SETTLED
from lossbook.functions.money import exact_mean, loss_ratio
from lossbook.operators.outliers import with_outlier_scores


def claims_by_status(fact_df: DataFrame) -> DataFrame:
    """Return the total amount, claim count and mean amount by claim status."""
    return fact_df.groupBy("claim_status").agg(
        _total_claim_amount(), _row_count("total_claims"), *_claim_means()
    )


def customers_by_state(fact_df: DataFrame) -> DataFrame:
    """Count the customers with claims in each state, in total and by risk category."""
    risk_counts = (
        count_if(col("risk_category") == category).alias(
            f"{category.lower()}_risk_customers"
        )
        for category in RISK_CATEGORIES
    )
    by_state = _deduplicate_and_group(
        fact_df, "customer_id", group="customer_state", measure="risk_category"
    )
    return by_state.agg(count("customer_id").alias("total_customers"), *risk_counts)


def policies_by_status(fact_df: DataFrame) -> DataFrame:
    """Return the count and premiums of policies with claims, by policy status."""
    by_status = _deduplicate_and_group(
        fact_df, "policy_id", group="policy_status", measure="premium_amount"
    )
    return by_status.agg(
        _row_count("total_policies"), _total_premium(), *_premium_means()
    )


def premium_by_risk_category(fact_df: DataFrame) -> DataFrame:
    """Return the premiums and count of policies with claims, by policyholder risk category."""
    by_risk = _deduplicate_and_group(
        fact_df, "policy_id", group="risk_category", measure="premium_amount"
    )
    return by_risk.agg(
        _total_premium(), _row_count("total_policies"), *_premium_means()
    )


def claim_outliers(fact_df: DataFrame) -> DataFrame:
    """Return each claim with its amount's z-score across all claims and its outlier category."""
    claims_df = fact_df.select("claim_id", "policy_id", "claim_amount", "customer_id")
    return with_outlier_scores(claims_df, "claim_amount")


def repeat_claimants(fact_df: DataFrame) -> DataFrame:
    """Return customers with multiple claims. Claims on unknown policies group under a null id."""
    return (
        fact_df.groupBy("customer_id")
        .agg(_row_count("claim_count"))
        .filter("claim_count > 1")
    )


def policy_claim_ratios(fact_df: DataFrame) -> DataFrame:
    """Return each policy's loss ratio: its total claim amount relative to its premium."""
    policies_df = fact_df.groupBy("policy_id").agg(
        _total_claim_amount(), _non_null_value("premium_amount")
    )
    ratio = loss_ratio(col("total_claim_amount"), col("premium_amount"))
    return policies_df.withColumn("policy_claim_ratio", ratio)


def settlement_rate(fact_df: DataFrame) -> DataFrame:
    """Return total claims, settled claims and percentage settled as ``metric``/``value`` rows."""
    claim_count = count("*")
    settled_count = count_if(col("claim_status") == SETTLED)
    settled_pct = coalesce(try_divide(settled_count, claim_count) * 100, lit(0.0))
    metrics = {
        "Total Claims": claim_count,
        "Settled Claims": settled_count,
        # Unlike `F.round`, this rounds the double's exact binary value, with ties to even.
        "Settlement Rate %": format_number(settled_pct, 2),
    }
    metrics_df = fact_df.agg(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "metric", "value")


def high_risk_customers(fact_df: DataFrame) -> DataFrame:
    """Return the claim count, total amount and mean amount for each high-risk customer."""
    customer_cols = ["customer_id", "customer_name", "customer_state", "risk_category"]
    by_customer = fact_df.filter(col("risk_category") == HIGH_RISK).groupBy(
        customer_cols
    )
    return by_customer.agg(
        _row_count("total_claims"), _total_claim_amount(), *_claim_means()
    )


def _deduplicate_and_group(
    fact_df: DataFrame, key: str, group: str, measure: str
) -> GroupedData:
    """Deduplicate the fact table to one row per policy or customer, then group by ``group``."""
    return (
        fact_df.groupBy(key)
        .agg(_non_null_value(group), _non_null_value(measure))
        .groupBy(group)
    )


def _non_null_value(attribute: str) -> Column:
    """Use ``max`` to skip the nulls on claims loaded before their policy or customer arrived."""
    return F.max(attribute).alias(attribute)


def _row_count(name: str) -> Column:
    return count("*").alias(name)


def _total_claim_amount() -> Column:
    return F.sum("claim_amount").alias("total_claim_amount")


def _total_premium() -> Column:
    return F.sum("premium_amount").alias("total_premium")


def _claim_means() -> list[Column]:
    return _exact_and_rounded(
        exact_mean("claim_amount", precision=16), "avg_claim_amount"
    )


def _premium_means() -> list[Column]:
    return _exact_and_rounded(exact_mean("premium_amount", precision=14), "avg_premium")


def _exact_and_rounded(mean: Column, name: str) -> list[Column]:
    return [mean.alias(name), F.round(mean, 2).alias(f"{name}_rounded")]
