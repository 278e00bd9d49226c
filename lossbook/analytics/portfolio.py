"""Portfolio reports on premiums, losses and insured vehicles.

Claims are pre-aggregated by policy before any join, so that a large fleet policy's claims are never
shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lossbook.feeds import SETTLED, is_plausible_year
from lossbook.functions.money import (
    CLAIM_TOTAL_TYPE,
    PREMIUM_TOTAL_TYPE,
    loss_ratio,
    safe_ratio,
    total,
)
from lossbook.operators.ranking import with_rank
from lossbook.plans.privacy import masked_customers
from lossbook.sources.scratch import materialize


def owner_totals(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate policy, premium and claim totals for each customer id in the silver policies."""
    claims_by_policy = claims.groupBy("policy_id").agg(
        count("*").alias("claims"),
        count_if(col("claim_status") == SETTLED).alias("settled"),
        F.sum("claim_amount_clean").alias("claimed"),
        F.max("claim_date_clean").alias("last_claim_date"),
    )
    return (
        policies.join(claims_by_policy, "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_policies"),
            count("claims").alias("policies_with_claims"),
            total("premium_amount_clean", PREMIUM_TOTAL_TYPE).alias("total_premium"),
            total("claims").alias("total_claims"),
            total("settled").alias("settled_claims"),
            total("claimed", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
            F.max("last_claim_date").alias("last_claim_date"),
        )
    )


def customer_summary(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each silver customer with their ``owner_totals`` and a name masked for sharing."""
    total_columns = [
        "total_policies",
        "total_premium",
        "total_claims",
        "settled_claims",
        "total_claim_amount",
    ]
    masked = masked_customers(customers).select(
        "customer_id", "customer_name", "state", "risk_category"
    )
    return masked.join(customer_totals, "customer_id", "left").select(
        *masked.columns,
        *(zeroifnull(name).alias(name) for name in total_columns),
        "last_claim_date"
    )


def loss_ratios(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute loss ratios by customer state and risk category, with subtotals and a grand total."""
    segments = customers.select(
        "customer_id", col("state_clean").alias("customer_state"), "risk_category"
    )
    agg_exprs = [
        total("total_policies").alias("total_policies"),
        total("policies_with_claims").alias("policies_with_claims"),
        total("total_premium", PREMIUM_TOTAL_TYPE).alias("total_premium"),
        total("total_claims").alias("total_claims"),
        total("total_claim_amount", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
    ]
    group_level = lit(["state_risk", "state", "risk", "all"])[grouping_id()]
    segment_totals = (
        customer_totals.join(segments, "customer_id", "left")
        .cube("customer_state", "risk_category")
        .agg(group_level.alias("group_level"), *agg_exprs)
        .withColumn(
            "loss_ratio", loss_ratio(col("total_claim_amount"), col("total_premium"))
        )
    )
    return segment_totals.select(
        "group_level", *segment_totals.drop("group_level").columns
    )


def top_claimants(
    customer_totals: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top known customers by claim amount, with their share of its total.

    Spark limits each state to ``top_n`` rows in every map task, so a large state is never
    sorted in a single partition.
    """
    states = customers.select("customer_id", col("state_clean").alias("customer_state"))
    claimants = materialize(
        _select_claimants(customer_totals).join(states, "customer_id")
    )
    state_totals = claimants.groupBy("customer_state").agg(
        F.sum("total_claim_amount").alias("state_amount")
    )
    rank_window = Window.partitionBy("customer_state").orderBy(
        *_claim_amount_desc_order()
    )
    return (
        claimants.withColumn("state_rank", row_number().over(rank_window))
        .filter(col("state_rank") <= top_n)
        .join(state_totals, "customer_state")
        .select(
            "customer_state",
            "state_rank",
            "customer_id",
            "total_claims",
            "total_claim_amount",
            safe_ratio(col("total_claim_amount"), col("state_amount")).alias(
                "state_share"
            ),
        )
    )


def loss_concentration(customer_totals: DataFrame) -> DataFrame:
    """Aggregate claims by claimant decile, with the highest claim amounts in the first decile."""
    ranked, claimant_count = with_rank(
        _select_claimants(customer_totals), _claim_amount_desc_order()
    )
    decile = (
        call_function("div", (col("rank") - 1) * 10, lit(max(claimant_count, 1))) + 1
    )
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("customers"),
        total("total_claims").alias("total_claims"),
        total("total_claim_amount", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
        F.min("total_claim_amount").alias("min_customer_amount"),
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    running_total = F.sum("total_claim_amount").over(Window.orderBy("decile"))
    grand_total = F.sum("total_claim_amount").over(Window.partitionBy())
    return deciles.withColumn(
        "cumulative_share", safe_ratio(running_total, grand_total)
    )


def fleet_profile(vehicles: DataFrame) -> DataFrame:
    """Summarize counts, models and model years of the cleaned vehicles by type and brand."""
    valid_year = when(is_plausible_year(col("year_clean")), col("year_clean"))
    model_stats = vehicles.groupBy("vehicle_type", "brand_clean", "model_clean").agg(
        count("*").alias("count"),
        count(valid_year).alias("dated"),
        F.sum(valid_year).alias("year_sum"),
        F.min(valid_year).alias("oldest"),
        F.max(valid_year).alias("newest"),
    )
    return model_stats.groupBy("vehicle_type", "brand_clean").agg(
        F.sum("count").alias("vehicles"),
        count("*").alias("models"),
        min_by("model_clean", struct(-col("count"), "model_clean")).alias("top_model"),
        (F.sum("count") - F.sum("dated")).alias("invalid_years"),
        F.min("oldest").alias("oldest_year"),
        F.max("newest").alias("newest_year"),
        try_divide(F.sum("year_sum"), F.sum("dated")).alias("avg_year"),
    )


def _select_claimants(customer_totals: DataFrame) -> DataFrame:
    claimants = customer_totals.filter(col("total_claims") > 0)
    return claimants.select("customer_id", "total_claims", "total_claim_amount")


def _claim_amount_desc_order() -> list[Column]:
    return [desc("total_claim_amount"), asc("customer_id")]
