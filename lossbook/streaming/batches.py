"""Helpers for running a stream to completion and applying micro-batches to stored tables.

Spark replays a batch if a job stops before committing it to the checkpoint. To stay idempotent,
handlers read state with ``Table.read_before(batch_id)`` and pass the batch ID to every write.
"""

import json
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, timestamp_seconds, unix_seconds, xxhash64

from lossbook.feeds import get_arrival_order_columns
from lossbook.functions.dates import SECONDS_PER_HOUR
from lossbook.operators.joins import semi_join_filter
from lossbook.operators.skew import input_bytes
from lossbook.operators.versions import Versioning
from lossbook.sources import filesystem
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Table, compute_changes

# Session config key for the row count above which a backlog is split into several batches.
BATCH_ROWS = "spark.lossbook.batchRows"
_DEFAULT_BATCH_ROWS = "1000000000"
_BATCHES_PER_TRIGGER = 1_000_000


def drain_stream(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process all new data in ``stream`` with ``handler(df, batch_id)``, blocking until done.

    Batch IDs increase monotonically. If no batch has been committed yet, ``handler`` receives an
    empty batch with ID 0, so that its tables exist for downstream jobs.

    A large backlog is split by arrival time into batches, each of which is kept if a later one
    fails. Spark's own trigger limits split by file, which would deliver a key's rows out of order.
    """
    spark = stream.sparkSession

    def process_trigger(df: DataFrame, trigger_id: int) -> None:
        first_batch_id = (trigger_id + 1) * _BATCHES_PER_TRIGGER
        progress_dir = f"{checkpoint}/periods/{trigger_id}"
        if not (boundaries := _get_batch_boundaries(df, f"{progress_dir}/cuts.json")):
            handler(df, first_batch_id)
            return
        for batch_id, (start, end) in enumerate(pairwise(boundaries), first_batch_id):
            if not filesystem.glob_exists(spark, f"{progress_dir}/{batch_id}"):
                start, end = (
                    timestamp_seconds(lit(seconds)) for seconds in (start, end)
                )
                handler(
                    df.filter((df.arrived_at >= start) & (df.arrived_at < end)),
                    batch_id,
                )
                filesystem.write_text(spark, f"{progress_dir}/{batch_id}", "")

    query = (
        stream.writeStream.foreachBatch(process_trigger)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if not filesystem.glob_exists(spark, f"{checkpoint}/commits/[0-9]*"):
        handler(spark.createDataFrame([], stream.schema).limit(0), 0)


def _get_batch_boundaries(df: DataFrame, path: str) -> list[int]:
    """Return a backlog's batch boundaries in epoch seconds, or ``[]`` if no split is needed.

    Boundaries are aligned to the hour and persisted to ``path`` so that a restart reuses them.
    """
    spark = df.sparkSession
    if filesystem.glob_exists(spark, path):
        return json.loads(filesystem.read_text(spark, path))
    max_rows = int(spark.conf.get(BATCH_ROWS, _DEFAULT_BATCH_ROWS))
    # A stored row takes more than a byte, so typical batches can skip the row count.
    if "arrived_at" not in df.columns or input_bytes(df) <= max_rows:
        return []
    hour = floor(unix_seconds("arrived_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    hourly_counts = sorted(df.groupBy(hour).count().collect())
    boundaries, batch_rows = [], max_rows
    for start, count in hourly_counts:
        if batch_rows + count > max_rows:
            boundaries.append(start)
            batch_rows = 0
        batch_rows += count
    if len(boundaries) < 2:
        return []
    boundaries.append(hourly_counts[-1][0] + SECONDS_PER_HOUR)
    filesystem.write_text(spark, path, json.dumps(boundaries))
    return boundaries


def accumulate_totals(
    table: Table, df: DataFrame, batch_id: int, *agg_exprs: Column
) -> None:
    """Update a summary table by applying ``agg_exprs`` to its existing rows plus ``df``."""
    existing = table.read_before(batch_id)
    combined = df if existing is None else df.union(existing.select(df.columns))
    table.replace(combined.groupBy(*table.dataset.key).agg(*agg_exprs), batch_id)


def compute_scd2_changes(
    changes: DataFrame,
    batch_id: int,
    versioning: Versioning,
    change_log: Table,
    history: Table,
) -> DataFrame:
    """Return the rows to merge into an SCD type 2 ``history``, allowing out-of-order changes.

    All changes are appended to ``change_log``, including unchanged re-sends, because a late change
    can turn one into a version. Versions for the keys in this batch are rebuilt from the log, and
    only those that were opened, closed, split or deleted are returned.
    """
    key = versioning.key
    tie_break = get_arrival_order_columns(changes)
    appended = change_log.append(versioning.relevant(changes, tie_break), batch_id)
    existing = history.read_before(
        batch_id, semi_join_filter(appended, key, spread_by="valid_from")
    )
    if existing is None:
        return versioning.versions(appended, tie_break)
    key_filter = semi_join_filter(appended, key, "_place")

    def filter_to_batch_keys(log_df: DataFrame) -> DataFrame:
        # Duplicate rows match in every column, so only their position in the log works as a salt.
        salt = xxhash64("_metadata.file_name", "_metadata.row_index")
        return key_filter(log_df.withColumn("_place", salt)).drop("_place")

    all_changes = change_log.read_before(batch_id, filter_to_batch_keys).unionByName(
        appended
    )
    rebuilt = versioning.versions(materialize(all_changes), tie_break)
    return compute_changes(rebuilt, existing, history.dataset.key)
