"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    sequence,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    If referenced directly in an array function's lambda, it would be evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def window_starts(items: Column, length: Column | int, step: int = 1) -> Column:
    """Return the 1-based start positions of full windows of ``length`` items, ``step`` apart."""
    last_start = size(items) - length + 1
    starts = sequence(lit(1), last_start, lit(step))
    return when(last_start >= 1, starts).otherwise(array().cast("array<int>"))


def shingles(words: Column, length: Column | int) -> Column:
    """Return all ``length``-word shingles as strings, in order.

    Bind ``words`` with ``let`` first.
    """
    return transform(
        window_starts(words, length),
        lambda start: concat_ws(" ", F.slice(words, start, length)),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as columns, replacing columns with the same names."""
    tmp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(tmp_col, struct_col)
    names = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns({name: col(tmp_col)[name] for name in names}).drop(
        tmp_col
    )
