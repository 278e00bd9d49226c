"""Incurred but not reported (IBNR) losses, estimated from historical loss development."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from lossbook.functions.dates import month_index, utc_date
from lossbook.functions.money import GRAND_TOTAL_TYPE, safe_ratio, total
from lossbook.sources.scratch import materialize


def reporting_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate silver claims by loss month and reporting lag in months, with cumulative totals."""
    loss_date = col("claim_date_clean")
    report_date = utc_date("arrived_at")
    cells = (
        claims.filter(loss_date <= report_date)
        .groupBy(
            trunc(loss_date, "month").alias("loss_month"),
            (month_index(report_date) - month_index(loss_date)).alias("lag_months"),
        )
        .agg(
            F.count("*").alias("reported_claims"),
            F.sum("claim_amount_clean").alias("reported_amount"),
        )
    )
    cumulative_window = Window.partitionBy("loss_month").orderBy("lag_months")
    return cells.withColumns(
        {
            "cumulative_claims": F.sum("reported_claims").over(cumulative_window),
            "cumulative_amount": F.sum("reported_amount").over(cumulative_window),
        }
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Estimate the unreported amount for each loss month, as of the triangle's last month.

    Each month is projected with the volume-weighted age-to-age factors of older months, up to the
    highest observed age. Factors use only months observed from their start, because earlier losses
    arrived in the initial load regardless of when they were reported. Earlier months still get an
    estimate, back to the nearest month with no losses; dates before that gap, such as 1900, are
    placeholders.
    """
    cells = materialize(triangle).withColumn("month", month_index("loss_month"))
    month = col("month")
    lag = col("lag_months")
    amount = col("reported_amount")
    # Safe to collect: the number of distinct months is bounded by the date range.
    loss_months, first_load_month, as_of_month = cells.agg(
        collect_set(month),
        zeroifnull(F.min(month + lag)),
        zeroifnull(F.max(month + lag)),
    ).first()
    start_month = next(
        start for start in count(first_load_month, -1) if start - 1 not in loss_months
    )
    cells_with_age = cells.filter(month >= start_month).withColumn(
        "age_months", as_of_month - month
    )

    step = col("step")
    age_to_age_factors = (
        cells_with_age.filter(month >= first_load_month)
        .withColumn("step", explode(sequence(lag, "age_months")))
        .groupBy("step")
        .agg(safe_ratio(F.sum(amount), F.sum(when(lag < step, amount))).alias("growth"))
        .dropna()
        .agg(sort_array(collect_list(struct("step", "growth"))))
    )
    remaining_steps = F.filter("steps", lambda x: x["step"] > col("age_months"))
    development_factor = aggregate(
        remaining_steps, lit(1.0), lambda acc, x: acc * x["growth"]
    )
    return (
        cells_with_age.groupBy("loss_month", "age_months")
        .agg(total(amount, GRAND_TOTAL_TYPE).alias("reported_amount"))
        .withColumn("steps", age_to_age_factors.scalar())
        .withColumn("development_factor", development_factor)
        .withColumn("unreported_amount", amount * (col("development_factor") - 1))
        .drop("steps")
    )
