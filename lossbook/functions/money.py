"""Exact decimal arithmetic on monetary amounts. Decimal casts round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

CLAIM_TOTAL_TYPE = "decimal(22,2)"
PREMIUM_TOTAL_TYPE = "decimal(20,2)"
PAYMENT_TOTAL_TYPE = "decimal(20,2)"
GRAND_TOTAL_TYPE = "decimal(32,2)"


def total(values: Column | str, data_type: str = "bigint") -> Column:
    """Return the aggregate sum as ``data_type``, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0)).cast(data_type)


def exact_mean(amounts: Column | str, precision: int = 16) -> Column:
    """Return the aggregate mean at scale 6. Spark's ``avg`` uses doubles for narrow decimals."""
    return try_divide(F.sum(amounts), count(amounts)).cast(f"decimal({precision},6)")


def loss_ratio(claim_amount: Column, premium: Column) -> Column:
    """Divide claim amount by premium to four decimal places; 0 unless the premium is positive."""
    return when(premium > 0, claim_amount / premium).otherwise(0).cast("decimal(27,4)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double if ``denominator`` is positive, else null."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
