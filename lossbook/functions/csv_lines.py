"""Column expressions for parsing CSV lines with an unknown number of fields.

``from_csv`` needs a fixed schema and pads or truncates each line to fit. Headers vary between
files and field counts must be validated, so lines are split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Within double quotes, a backslash escapes a quote. Possessive quantifiers keep match time linear.
_QUOTED_TEXT = r'(?:[^"\\]++|\\"?+)*+'
_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only ASCII whitespace."""
    return btrim(line, lit(" \t\v\f\r")) == ""


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving whitespace and empty fields."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    unescaped = replace(unquoted, lit(r"\""), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
