"""Claim and policy features for the models, defined as expressions over fact table columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    least,
    lit,
    log,
    trim,
    trunc,
    upper,
    weekday,
    when,
)

from lossbook.functions.dates import utc_date
from lossbook.models.regression import Predictors

# Lower premiums are placeholders, and higher ones reflect a fleet's size, not a vehicle's risk.
_VALID_PREMIUM_RANGE = (10, 100_000)


def coverage_predictors() -> Predictors:
    """Return predictors for the policy's premium and status and the owner's risk category."""
    premium = col("premium_amount")
    return Predictors(
        numbers={
            "log_premium": when(premium.between(*_VALID_PREMIUM_RANGE), log(premium))
        },
        categories={
            "is_fleet": premium > _VALID_PREMIUM_RANGE[1],
            "policy_status": normalize_category("policy_status"),
            "risk_category": normalize_category("risk_category"),
        },
    )


def region_predictors() -> Predictors:
    """Return a predictor for the policy owner's state of residence."""
    return Predictors({}, {"state": col("customer_state")})


def weekend_predictors() -> Predictors:
    """Return a predictor for whether the loss occurred on a Saturday or Sunday."""
    return Predictors({}, {"is_weekend": weekday("claim_date") >= 5})


def amount_predictors() -> Predictors:
    """Return the log claim amount and a flag for round amounts, which suggest an estimate."""
    return Predictors(
        {"log_amount": log("claim_amount")}, {"is_even_amount": is_round_amount()}
    )


def reporting_predictors() -> Predictors:
    """Return predictors for the reporting delay in months (capped at 3) and initial claim status."""
    months = floor(least(reporting_delay(), lit(90)) / 30)
    months_late = when(reporting_delay() >= 0, months)
    return Predictors(
        {},
        {
            "months_late": months_late,
            "claim_status": normalize_category("claim_status"),
        },
    )


def policy_age_predictors() -> Predictors:
    """Return a predictor for the quarter the policy was written, which determines its exposure."""
    return Predictors(
        {}, {"written_in": trunc(utc_date("last_updated_clean"), "quarter")}
    )


def normalize_category(col_name: str) -> Column:
    """Trim and uppercase a categorical column, since sources vary in case and padding."""
    return upper(trim(col_name))


def has_valid_premium() -> Column:
    """Check that the premium is high enough not to be a default or placeholder value."""
    return col("premium_amount") >= _VALID_PREMIUM_RANGE[0]


def is_round_amount() -> Column:
    """Check whether the claim amount is a positive multiple of 100, which is rare for invoices."""
    amount = col("claim_amount")
    return (amount > 0) & (F.round(amount, -2) == amount)


def reporting_delay() -> Column:
    """Return the number of days from the loss date to the claim's ``arrived_at``."""
    return datediff(utc_date("arrived_at"), "claim_date")
