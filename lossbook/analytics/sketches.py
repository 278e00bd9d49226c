"""Approximate aggregates from fixed-size sketches, built map-side and merged by reducers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from lossbook.operators.joins import lookup_join
from lossbook.sources.table import Dataset

CLAIMANT_SKETCHES = Dataset(
    "analytics",
    "monthly_claimant_sketches",
    "Per month of loss, the number of claims and a HyperLogLog sketch of who made them.",
    key=("month_start",),
)

# The quantile rank error is at most 1/10,000 of a group's row count.
_QUANTILE_ACCURACY = 10_000
# 2**15 registers give a standard error of about 0.6%.
_SKETCH_PRECISION = 15
# Tracking this many policies limits each count's error to 0.03% of all claims.
_TRACKED_POLICIES = 10_000
_MIN_FREQUENT_SHARE = 0.0015
# Partial sketches are first merged into this many groups, so no task has to merge them all.
_MERGE_GROUPS = 256


def estimate_amount_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate claim amount percentiles by state. Each is an amount observed in that state."""
    fractions = [percentile / 100 for percentile in percentiles]
    state_quantiles = fact.groupBy("customer_state").agg(
        count("*").alias("total_claims"),
        percentile_approx("claim_amount", fractions, _QUANTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "amounts")
    return state_quantiles.select(
        "*", explode(percentile_map).alias("percentile", "claim_amount")
    ).select("customer_state", "percentile", "total_claims", "claim_amount")


def build_claimant_sketches(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Build ``CLAIMANT_SKETCHES`` rows from silver claims with a date and a matching policy."""
    policyholders = policies.select("policy_id", "customer_id")
    return (
        lookup_join(
            claims, policyholders, ["policy_id"], spread_by="claim_id", how="inner"
        )
        .groupBy(trunc("claim_date_clean", "month").alias("month_start"))
        .agg(
            count("*").alias("total_claims"),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
        .dropna(subset="month_start")
    )


def estimate_distinct_claimants(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct claimants using only the sketches."""
    is_current_month = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month_start", "age").alias("month_start"))
        .agg(
            F.max(when(is_current_month, col("total_claims"))).alias("total_claims"),
            F.max(when(is_current_month, hll_sketch_estimate("sketch"))).alias(
                "claimants"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("claimants_12m"),
        )
        .dropna(subset="total_claims")
    )


def find_frequent_policies(claims: DataFrame) -> DataFrame:
    """Find policies with roughly 0.15% or more of all claims: all above 0.2%, none below 0.1%."""
    sketch = expr(f"approx_top_k_accumulate(policy_id, {_TRACKED_POLICIES})")
    # At most 1,000 policies can each account for 0.1% of claims.
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_POLICIES}), 1000)"
    )
    return (
        claims.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("claims"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("claims").alias("total_claims"))
        .select(inline("top").alias("policy_id", "estimated_claims"), "total_claims")
        .filter(col("estimated_claims") >= col("total_claims") * _MIN_FREQUENT_SHARE)
    )
