"""First notice of loss (FNOL) counts by event time.

Notices can arrive months late and must still be counted, so there is no watermark. State is one
row per window or day, so its size is bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window

from lossbook.feeds import FNOL
from lossbook.functions.dates import utc_date, utc_days_between
from lossbook.plans.silver import stream_silver
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import accumulate_totals, drain_stream

GRACE_DAYS = 3

ROLLING_COUNTS = Dataset(
    "monitors",
    "rolling_notice_counts",
    "Loss notices per kind of loss in 24-hour windows that start every six hours.",
    key=("window_start", "event_type"),
)
DAILY_CLOSE = Dataset(
    "monitors",
    "daily_notice_close",
    "Loss notices per day of loss that came before and after the day was closed.",
    key=("event_date",),
)
LATE_NOTICES = Dataset(
    "monitors", "late_notices", "Notices that came after their day was closed."
)


def update_rolling_counts(warehouse: Warehouse) -> None:
    """Upsert counts for the sliding windows that contain new silver notices."""
    counts = (
        stream_silver(warehouse, FNOL)
        .groupBy(window("event_time_clean", "24 hours", "6 hours"), "event_type")
        .agg(count("*").alias("notices"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "event_type",
            "notices",
        )
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the batch is computed, so materialize it even on a replay.
        warehouse.table(ROLLING_COUNTS).merge(materialize(updates), batch_id)

    drain_stream(
        counts, warehouse.checkpoint(ROLLING_COUNTS), upsert_batch, output_mode="update"
    )


def update_daily_close(warehouse: Warehouse) -> None:
    """Add new silver notices to ``DAILY_CLOSE``, and append the late ones to ``LATE_NOTICES``.

    Lateness is based on a notice's event time and arrival time rather than a watermark, so it does
    not depend on when or in which batch the notice is processed.
    """
    is_late = col("delay_days") > GRACE_DAYS

    def process_batch(notices: DataFrame, batch_id: int) -> None:
        warehouse.table(LATE_NOTICES).append(notices.filter(is_late), batch_id)
        counts = notices.select(
            "event_date",
            (~is_late).cast("bigint").alias("on_time_notices"),
            is_late.cast("bigint").alias("late_notices"),
            when(is_late, col("delay_days")).alias("max_delay_days"),
        )
        accumulate_totals(
            warehouse.table(DAILY_CLOSE),
            counts,
            batch_id,
            F.sum("on_time_notices").alias("on_time_notices"),
            F.sum("late_notices").alias("late_notices"),
            F.max("max_delay_days").alias("max_delay_days"),
        )

    notices = (
        stream_silver(warehouse, FNOL)
        .filter(col("event_time_clean").isNotNull())
        .select(
            "event_id",
            "event_type",
            "event_time_clean",
            "arrived_at",
            utc_date("event_time_clean").alias("event_date"),
            utc_days_between("event_time_clean", "arrived_at").alias("delay_days"),
        )
    )
    drain_stream(notices, warehouse.checkpoint(DAILY_CLOSE), process_batch)
