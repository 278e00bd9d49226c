"""Policy exposure and daily pro rata earned premium, compared with losses in the same periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trim,
    trunc,
    upper,
    zeroifnull,
)

from lossbook.feeds import ACTIVE
from lossbook.functions.dates import ceil_to_utc_date, month_index
from lossbook.functions.money import (
    CLAIM_TOTAL_TYPE,
    GRAND_TOTAL_TYPE,
    safe_ratio,
    total,
)
from lossbook.operators.joins import lookup_join
from lossbook.operators.timelines import join_as_of_day
from lossbook.sources.scratch import materialize

DAYS_PER_YEAR = 365


def build_exposure_periods(
    versions: DataFrame, customers: DataFrame, end_date: Column
) -> DataFrame:
    """Return inclusive ``from_day`` to ``to_day`` ranges of days that start with a policy active.

    Each period has the version's annual premium and the customer's risk category, null if unknown.
    """
    to_day = least(date_sub(ceil_to_utc_date("valid_to"), 1), end_date)
    periods = (
        versions.filter(upper(trim("status")) == ACTIVE)
        .withColumns({"from_day": ceil_to_utc_date("valid_from"), "to_day": to_day})
        .filter("from_day <= to_day")
        .select(
            "policy_id", "customer_id", "from_day", "to_day", "premium_amount_clean"
        )
    )
    risk_categories = customers.select("customer_id", "risk_category")
    return lookup_join(
        materialize(periods), risk_categories, ["customer_id"], "policy_id"
    ).drop("customer_id")


def earned_premium(periods: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate policies, exposure, earned premium and covered claims by month and risk category.

    Periods are split by month and claims are matched with an as-of join, avoiding a row per day.
    """
    periods = materialize(periods)
    month_offsets = sequence(lit(0), month_index("to_day") - month_index("from_day"))
    month = col("earning_month")
    exposure_days = (
        datediff(least("to_day", last_day(month)), greatest("from_day", month)) + 1
    )
    exposure = (
        periods.withColumn("step", explode(month_offsets))
        .withColumn("earning_month", add_months(trunc("from_day", "month"), "step"))
        .groupBy(month, "risk_category")
        .agg(
            count_distinct("policy_id").alias("policies"),
            F.sum(exposure_days).alias("policy_days"),
            F.sum(exposure_days * col("premium_amount_clean")).alias("premium_days"),
        )
    )
    losses = claims.select(
        "claim_id", "policy_id", "claim_date_clean", "claim_amount_clean"
    )
    covered_losses = (
        join_as_of_day(
            losses.dropna(),
            periods,
            "policy_id",
            "claim_date_clean",
            spread_by="claim_id",
        )
        .filter("claim_date_clean <= to_day")
        .groupBy(
            trunc("claim_date_clean", "month").alias("earning_month"), "risk_category"
        )
        .agg(count("*").alias("claims"), F.sum("claim_amount_clean").alias("amount"))
    )
    earned_amount = (total("premium_days", GRAND_TOTAL_TYPE) / DAYS_PER_YEAR).cast(
        CLAIM_TOTAL_TYPE
    )
    return (
        exposure.unionByName(covered_losses, allowMissingColumns=True)
        .groupBy(month, "risk_category")
        .agg(
            total("policies").alias("policies"),
            total("policy_days").alias("policy_days"),
            earned_amount.alias("earned_premium"),
            total("claims").alias("total_claims"),
            total("amount", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
            zeroifnull(
                safe_ratio(total("amount", CLAIM_TOTAL_TYPE), earned_amount)
            ).alias("loss_ratio"),
        )
    )
