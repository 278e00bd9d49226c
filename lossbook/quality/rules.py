"""Evaluation of the feeds' data quality rules and detection of unparseable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from lossbook.feeds import Feed, ParsedField, get_arrival_order_columns
from lossbook.sources.table import Dataset

FAILED_ROWS = Dataset(
    "quality",
    "failed_rows",
    "Silver rows that break a rule, with the raw value that caused it.",
)

_PROBLEMS_TYPE = "array<struct<column_name:string,raw_value:string,problem:string>>"


class UnreadableValueError(ValueError):
    """Raised in strict mode for a value that lenient cleaning would replace with a default."""


def rule_counts(feed: Feed) -> Column:
    """Build an aggregate for cleaned rows: an array of ``(rule, passed, failed)`` structs."""
    count_structs = (
        struct(
            lit(rule.name).alias("rule"),
            count_if(rule.passes()).alias("passed"),
            count_if(~rule.passes()).alias("failed"),
        )
        for rule in feed.rules
    )
    return array(*count_structs)


def rule_failures(feed: Feed, deduplicated_df: DataFrame) -> DataFrame:
    """Clean deduplicated raw rows and return one row per rule violation, with the raw value."""
    raw_struct = struct(*(field.raw for field in feed.fields)).alias("raw")
    failure_structs = (
        when(
            ~rule.passes(),
            struct(
                lit(rule.name).alias("rule"),
                col("raw")[feed.field(rule.column).raw].alias("raw_value"),
            ),
        )
        for rule in feed.value_rules
    )
    record_id = col(feed.key).alias("record_id")
    lineage_columns = reversed(get_arrival_order_columns(deduplicated_df))
    results_df = feed.clean(deduplicated_df, raw_struct).select(
        record_id, inline(array(*failure_structs)), *lineage_columns
    )
    return results_df.filter(col("rule").isNotNull())


def find_unreadable_values(feed: Feed, deduplicated_df: DataFrame) -> DataFrame:
    """Return one row per malformed or overflowing value in the deduplicated raw rows."""
    error_structs = (
        struct(lit(field.raw), col(field.raw).alias("text"), field.problem())
        for field in feed.fields
        if isinstance(field, ParsedField)
    )
    return deduplicated_df.select(
        col(feed.key).alias("record_id"),
        inline(array(*error_structs).cast(_PROBLEMS_TYPE)),
    ).filter(col("problem").isNotNull())


def raise_on_unreadable(feed: Feed, deduplicated_df: DataFrame) -> None:
    """Raise ``UnreadableValueError`` if any deduplicated raw row has an unparseable value."""
    if first_error := find_unreadable_values(feed, deduplicated_df).first():
        raise UnreadableValueError(
            f"{feed.name}: {first_error.column_name} {first_error.raw_value!r} of {feed.key} "
            f"{first_error.record_id} cannot be read ({first_error.problem})."
        )
