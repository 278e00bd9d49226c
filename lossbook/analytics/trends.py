"""Claim and loss notice trends. Windows run over daily or monthly aggregates, never raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    trunc,
    unix_date,
    when,
)

from lossbook.feeds import HIGH_RISK, SETTLED
from lossbook.functions.dates import month_index, utc_date
from lossbook.functions.money import CLAIM_TOTAL_TYPE, safe_ratio

SURGE_BASELINE_DAYS = 28
SURGE_FACTOR = 3
SURGE_MIN_NOTICES = 5


def headline_figures(fact: DataFrame) -> DataFrame:
    """Compute claim count, average amount, settlement rate and high-risk customer count.

    Results are rolled up by month, quarter, year and overall.
    """
    period_columns = ["claim_year", "claim_quarter", "claim_month"]
    high_risk_customer = when(col("risk_category") == HIGH_RISK, col("customer_id"))
    # Pre-aggregate so the rollup does not expand every claim into four rows.
    partial_totals = fact.groupBy(
        *period_columns, high_risk_customer.alias("high_risk_customer")
    ).agg(
        count("*").alias("claims"),
        F.sum("claim_amount").alias("amount"),
        count_if(col("claim_status") == SETTLED).alias("settled"),
    )
    period_level = lit(["month", "quarter", "year", "all"])[bit_count(grouping_id())]
    claim_count = F.sum("claims")
    avg_amount = F.sum("amount").cast(CLAIM_TOTAL_TYPE) / claim_count
    settled_pct = F.sum("settled").cast("decimal(19,0)") * 100 / claim_count
    metrics = partial_totals.rollup(*period_columns).agg(
        period_level.alias("period_level"),
        claim_count.alias("total_claims"),
        avg_amount.cast("decimal(16,6)").alias("avg_claim_amount"),
        settled_pct.cast("decimal(5,2)").alias("settlement_rate_pct"),
        count_distinct("high_risk_customer").alias("high_risk_customers"),
    )
    return metrics.select("period_level", *metrics.drop("period_level").columns)


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly claim totals by state, with monthly change and a trailing 12-month total."""
    monthly_totals = (
        fact.groupBy(
            "customer_state", trunc("claim_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("total_claims"),
            F.sum("claim_amount").alias("total_claim_amount"),
        )
        .dropna(subset="month_start")
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        month_index("month_start")
    )
    amount = col("total_claim_amount")
    previous_amount = coalesce(
        F.max(amount).over(state_window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly_totals.withColumns(
        {
            "previous_month_amount": previous_amount,
            "change_pct": safe_ratio((amount - previous_amount) * 100, previous_amount),
            "trailing_12m_amount": F.sum(amount).over(
                state_window.rangeBetween(-11, 0)
            ),
        }
    )


def surge_days(notices: DataFrame) -> DataFrame:
    """Count silver loss notices by event type and day, flagging surges over a rolling baseline."""
    daily_counts = (
        notices.groupBy("event_type", utc_date("event_time_clean").alias("event_date"))
        .agg(count("*").alias("notices"))
        .dropna(subset="event_date")
    )
    baseline_window = (
        Window.partitionBy("event_type")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-SURGE_BASELINE_DAYS, -1)
    )
    notice_count = col("notices")
    prior_count = coalesce(F.sum(notice_count).over(baseline_window), lit(0))
    exceeds_threshold = notice_count * SURGE_BASELINE_DAYS > prior_count * SURGE_FACTOR
    return daily_counts.withColumns(
        {
            "prior_28d_notices": prior_count,
            "surge_factor": safe_ratio(notice_count * SURGE_BASELINE_DAYS, prior_count),
            "is_surge": (notice_count >= SURGE_MIN_NOTICES) & exceeds_threshold,
        }
    )
