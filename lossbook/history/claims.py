"""Claim lifecycle metrics derived from status changes across deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from lossbook.feeds import SETTLED, get_arrival_order_columns
from lossbook.functions.dates import utc_date, utc_days_between, utc_month
from lossbook.functions.money import CLAIM_TOTAL_TYPE, total
from lossbook.operators.sequences import drop_consecutive_duplicates
from lossbook.sources.scratch import materialize

OPEN_STATUSES = ("OPEN", "IN_REVIEW")
BACKLOG_AGES = (30, 90, 365)


def status_transitions(deliveries: DataFrame) -> DataFrame:
    """Count claim status transitions and summarise the days spent in the previous status.

    Statuses are compared ignoring case and surrounding spaces.
    """
    order_columns = get_arrival_order_columns(deliveries)
    statuses = deliveries.select(
        "claim_id", upper(trim("claim_status")).alias("status"), *order_columns
    )
    status_runs = drop_consecutive_duplicates(
        statuses, "claim_id", order_columns, tracked=["status"], tie_break=["status"]
    )
    days_in_status = utc_days_between("arrived_at", "next_run.arrived_at")
    return (
        status_runs.filter(col("next_run").isNotNull())
        .groupBy(
            col("status").alias("from_status"),
            col("next_run.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("claim_id").alias("claims"),
            avg(days_in_status).alias("avg_days"),
            F.max(days_in_status).alias("max_days"),
        )
    )


def settlement_times(deliveries: DataFrame) -> DataFrame:
    """Count claims settled on arrival or later by first report month, with delay percentiles.

    The percentiles are exact and cover claims settled later. They come from a histogram of days to
    settlement, whose size per month is bounded by the date range.
    """
    arrival_order = struct(*get_arrival_order_columns(deliveries))
    claims = deliveries.groupBy("claim_id").agg(
        F.min(arrival_order).alias("reported"),
        F.min(when(col("claim_status") == SETTLED, arrival_order)).alias("settled"),
    )
    settled_on_arrival = col("settled") == col("reported")
    days_to_settle = utc_days_between("reported.arrived_at", "settled.arrived_at")
    histogram = claims.groupBy(
        utc_month("reported.arrived_at").alias("report_month"),
        settled_on_arrival.alias("at_once"),
        when(~settled_on_arrival, days_to_settle).alias("days"),
    ).count()

    month_window = Window.partitionBy("report_month")
    settled_later = when(col("days").isNotNull(), col("count"))

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("days")))

    return (
        histogram.withColumns(
            {
                "so_far": F.sum(settled_later).over(month_window.orderBy("days")),
                "all": F.sum(settled_later).over(month_window),
            }
        )
        .groupBy("report_month")
        .agg(
            total("count").alias("total_claims"),
            total(when(col("at_once"), col("count"))).alias("settled_on_arrival"),
            total(settled_later).alias("settled_later"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def open_backlog(deliveries: DataFrame) -> DataFrame:
    """Summarise the claims whose latest status is open at each month end, with counts by age.

    Each claim is first reduced to its latest state per month, which limits it to one row a month.
    Claims with the same dates are then pre-aggregated before the missing months are filled in.
    """
    is_open = upper(trim("claim_status")).isin(*OPEN_STATUSES)
    state = struct(
        *get_arrival_order_columns(deliveries),
        is_open.alias("is_open"),
        "claim_amount_clean",
    )
    claim_window = Window.partitionBy("claim_id").orderBy("since")
    status_periods = materialize(
        deliveries.groupBy("claim_id", utc_month("arrived_at").alias("since"))
        .agg(
            F.max(state).alias("state"),
            F.min(utc_date("arrived_at")).alias("first_day"),
        )
        .select(
            "since",
            add_months(lead("since").over(claim_window), -1).alias("until"),
            F.min("first_day").over(claim_window).alias("reported_on"),
            lag("state.is_open", 1, False).over(claim_window).alias("was_open"),
            "state",
        )
        .groupBy("since", "until", "reported_on", "was_open", "state.is_open")
        .agg(
            count("*").alias("claims"),
            F.sum("state.claim_amount_clean").alias("amount"),
        )
    )
    # Extend each claim's final period to the last month, even if closed, so no month is missing.
    end_month = coalesce("until", status_periods.agg(F.max("since")).scalar())
    month_offsets = sequence(lit(0), months_between("until", "since").cast("int"))
    is_open, is_transition = col("is_open"), (col("step") == 0) & expr(
        "is_open != was_open"
    )

    def count_claims(condition: Column) -> Column:
        return total(when(condition, col("claims")))

    age_days = datediff("month_end", "reported_on")
    return (
        status_periods.withColumn("until", end_month)
        .withColumn("step", explode(month_offsets))
        .withColumn("month_end", last_day(add_months("since", "step")))
        .groupBy("month_end")
        .agg(
            count_claims(is_open).alias("open_claims"),
            total(when(is_open, col("amount")), CLAIM_TOTAL_TYPE).alias("open_amount"),
            count_claims(is_transition & is_open).alias("entered"),
            count_claims(is_transition & ~is_open).alias("exited"),
            *(
                count_claims(is_open & (age_days > days)).alias(f"over_{days}_days")
                for days in BACKLOG_AGES
            ),
        )
    )
