"""SCD Type 2 policy history by source update time, and detection of claims without coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trim,
    upper,
    when,
)

from lossbook.feeds import ACTIVE, POLICIES, get_arrival_order_columns
from lossbook.functions.dates import utc_date, utc_midnight
from lossbook.operators.timelines import join_as_of_day
from lossbook.operators.versions import Versioning
from lossbook.plans.bronze import stream_bronze
from lossbook.session import run_concurrently
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream, compute_scd2_changes

POLICY_VERSIONS = Dataset(
    "history",
    "policy_versions",
    "Every owner, premium and status that a policy has had, by the source's update time.",
    key=("policy_id", "valid_from"),
)
UNDATED_CHANGES = Dataset(
    "history",
    "undated_policy_changes",
    "Raw policy rows without a readable update time.",
)
_MIN_DATE_SENTINEL = "-0001-01-01"
_CHANGE_LOG = Dataset(
    "operations",
    "policy_changes",
    "The changes behind policy_versions.",
    cluster_by=("policy_id", "last_updated_clean"),
)
_VERSIONING = Versioning(
    "policy_id", "last_updated_clean", ("customer_id", "premium_amount_clean", "status")
)


def policy_versions(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from cleaned rows, using the last arrival on update time ties."""
    dated_df = deliveries.dropna(subset=_VERSIONING.sequence)
    return _VERSIONING.versions(dated_df, get_arrival_order_columns(dated_df))


def update_policy_versions(warehouse: Warehouse) -> None:
    """Merge new bronze policies into ``POLICY_VERSIONS`` and quarantine undated rows.

    Late-arriving changes are ordered by update time, and split or close existing versions.
    """
    change_log = warehouse.table(_CHANGE_LOG)
    history = warehouse.table(POLICY_VERSIONS)
    has_update_time = POLICIES.field(_VERSIONING.sequence).cleaned().isNotNull()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_dated() -> None:
            changes = POLICIES.clean(batch_df.filter(has_update_time))
            history.merge(
                compute_scd2_changes(
                    changes, batch_id, _VERSIONING, change_log, history
                ),
                batch_id,
            )

        def quarantine_undated() -> None:
            warehouse.table(UNDATED_CHANGES).append(
                batch_df.filter(~has_update_time), batch_id
            )

        run_concurrently(warehouse.spark, [merge_dated, quarantine_undated])

    raw_stream = stream_bronze(warehouse, POLICIES).filter(POLICIES.has_ids())
    drain_stream(raw_stream, warehouse.checkpoint(POLICY_VERSIONS), merge_batch)


def find_uncovered_claims(claims: DataFrame, versions: DataFrame) -> DataFrame:
    """Return dated silver claims whose policy has history but was never active on the loss date.

    The status and its start time are as of the end of that day, and null before the first version.
    """
    losses = claims.select(
        "claim_id",
        "policy_id",
        col("claim_date_clean").alias("claim_date"),
        col("claim_amount_clean").alias("claim_amount"),
    )
    changed_on_loss_date = col("from_day") == col("claim_date")
    is_covered = when(changed_on_loss_date, col("active_during")).otherwise(
        col("active_after")
    )
    return (
        join_as_of_day(
            losses,
            _build_daily_coverage(versions),
            "policy_id",
            "claim_date",
            spread_by="claim_id",
        )
        .filter(~is_covered)
        .select(*losses.columns, "status_at_loss", "status_since")
    )


def _build_daily_coverage(versions: DataFrame) -> DataFrame:
    """Build one row per policy and change date, plus a sentinel row before each policy's first."""
    is_active = upper(trim("status")) == ACTIVE
    daily_changes = versions.groupBy(
        "policy_id", utc_date("valid_from").alias("from_day")
    ).agg(
        max_by("status", "valid_from").alias("status_at_loss"),
        F.max("valid_from").alias("status_since"),
        max_by(is_active, "valid_from").alias("active_after"),
        bool_or(is_active).alias("became_active"),
        F.min("valid_from").alias("first_change"),
    )
    was_active = lag("active_after").over(
        Window.partitionBy("policy_id").orderBy("from_day")
    )
    active_at_day_start = col("was_active") & (
        col("first_change") > utc_midnight("from_day")
    )
    change_entry = struct(
        "from_day",
        "status_at_loss",
        "status_since",
        (col("became_active") | active_at_day_start.eqNullSafe(True)).alias(
            "active_during"
        ),
        "active_after",
    )
    sentinel_entry = struct(
        lit(_MIN_DATE_SENTINEL).cast("date").alias("from_day"),
        lit(None).alias("status_at_loss"),
        lit(None).alias("status_since"),
        lit(False).alias("active_during"),
        lit(False).alias("active_after"),
    )
    entries = when(isnull("was_active"), array(sentinel_entry, change_entry)).otherwise(
        array(change_entry)
    )
    return daily_changes.withColumn("was_active", was_active).select(
        "policy_id", inline(entries)
    )
