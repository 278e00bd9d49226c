"""SCD Type 2 history: one row for each interval in which a record's values were unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lossbook.operators.sequences import drop_consecutive_duplicates


@dataclass(frozen=True)
class Versioning:
    """SCD Type 2 spec: changes are grouped by ``key`` and ordered by the ``sequence`` timestamp."""

    key: str
    sequence: str
    tracked: tuple[str, ...]

    def relevant(self, changes_df: DataFrame, tie_break: Sequence[str]) -> DataFrame:
        """Select the columns of ``changes_df`` needed to build versions."""
        return changes_df.select(
            *dict.fromkeys([self.key, self.sequence, *self.tracked, *tie_break])
        )

    def versions(self, changes_df: DataFrame, tie_break: Sequence[str]) -> DataFrame:
        """Build versions from change records, each valid from its change until the next.

        If a key has several changes with the same timestamp, the last by ``tie_break`` is used. A
        change that modifies no tracked column does not create a version.
        """
        changes_df = self.relevant(changes_df, tie_break)
        return drop_consecutive_duplicates(
            changes_df, self.key, [self.sequence], self.tracked, tie_break
        ).select(
            self.key,
            *self.tracked,
            col(self.sequence).alias("valid_from"),
            col("next_run")[self.sequence].alias("valid_to"),
            col("next_run").isNull().alias("is_current"),
        )


def is_valid_at(timestamp: Column) -> Column:
    """Return whether ``timestamp`` is in the half-open interval ``[valid_from, valid_to)``."""
    return (col("valid_from") <= timestamp) & (
        col("is_current") | (col("valid_to") > timestamp)
    )
