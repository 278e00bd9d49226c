"""Parsers that convert raw strings to typed values and return null for invalid input.

Spark's casts accept more than the feeds' formats (a bare time, a seven-digit year, non-ASCII
digits), so each parser validates the format before casting. None depends on ANSI mode or on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_replace,
    try_to_timestamp,
    when,
)

from lossbook.functions.dates import utc_midnight

INTEGER_PATTERN = r"[+-]?\d++"
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
DECIMAL_PATTERN = rf"{PLAIN_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_FULL_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_PARTIAL_DATE_PATTERN = r"\d{4}(?:-\d\d?){0,2}"
_MINUTE_TIMESTAMP_PATTERN = rf"{_FULL_DATE_PATTERN}[ T]\d\d?:\d\d?"
_SECONDS_PATTERN = r":\d\d?(?:\.\d++)?"

# Event time format in first notice of loss (FNOL) records.
DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regex, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def parse_money(text: Column, precision: int) -> Column:
    """Parse a decimal to cents, rounding half away from zero. Return null on overflow."""
    decimal_type = f"decimal({precision},2)"
    # Spark's decimal cast would expand an exponent such as 1e-999999999 digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 0.001, lit("0")).when(
        magnitude < 10.0**precision, text
    )
    return (
        when(matches_pattern(text, PLAIN_DECIMAL_PATTERN), text)
        .when(matches_pattern(text, DECIMAL_PATTERN), scientific)
        .try_cast(decimal_type)
    )


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer."""
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date. Month and day default to 1, and a trailing time is ignored."""
    pattern = rf"{_FULL_DATE_PATTERN}(?s:[ T].*+)?|{_PARTIAL_DATE_PATTERN}"
    return when(matches_pattern(text, pattern), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a year-month-day timestamp. The time defaults to midnight and the offset to UTC."""
    utc_text = concat(btrim(text, lit(" \t\n\v\f\r")), lit("Z"))
    # Spark only parses an offset after seconds, so add seconds to minute-precision times.
    normalized = (
        when(
            matches_pattern(text, _MINUTE_TIMESTAMP_PATTERN + _SECONDS_PATTERN),
            utc_text,
        )
        .when(
            matches_pattern(
                text, _MINUTE_TIMESTAMP_PATTERN + _SECONDS_PATTERN + UTC_OFFSET_PATTERN
            ),
            text,
        )
        .when(
            matches_pattern(text, _MINUTE_TIMESTAMP_PATTERN),
            _with_zero_seconds(utc_text),
        )
        .when(
            matches_pattern(text, _MINUTE_TIMESTAMP_PATTERN + UTC_OFFSET_PATTERN),
            _with_zero_seconds(text),
        )
    )
    midnight = when(
        matches_pattern(text, _PARTIAL_DATE_PATTERN),
        utc_midnight(text.try_cast("date")),
    )
    return coalesce(normalized.try_cast("timestamp"), midnight)


def parse_day_first_time(text: Column) -> Column:
    """Parse a UTC timestamp that exactly matches ``DAY_FIRST_FORMAT``."""
    utc_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit(DAY_FIRST_FORMAT + "X")
    )
    return when(text.rlike(r"\A\d\d-\d\d-\d{4} \d\d:\d\d\z"), utc_timestamp)


def _with_zero_seconds(text: Column) -> Column:
    return regexp_replace(text, _MINUTE_TIMESTAMP_PATTERN, "$0:00")
