"""UTC date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    month,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def ceil_to_utc_date(timestamp: Column | str) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return date_add(utc_date(timestamp_micros(unix_micros(timestamp) - 1)), 1)


def utc_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``."""
    return datediff(utc_date(end), utc_date(start))


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add ``hours`` of elapsed time to a timestamp, regardless of daylight saving changes."""
    return timestamp_micros(
        unix_micros(timestamp) + hours * SECONDS_PER_HOUR * 1_000_000
    )


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing month differences and ranges."""
    return year(date) * 12 + month(date)
