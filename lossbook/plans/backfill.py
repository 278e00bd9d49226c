"""Backfill an empty warehouse from the delivery archive, in full or one period at a time."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql.functions import array_contains, col

from lossbook.feeds import Feed
from lossbook.plans.bronze import bronze_dataset
from lossbook.plans.silver import SILVER_JOB, clean_stream
from lossbook.plans.star import FACT_FEEDS, update_fact
from lossbook.session import run_concurrently
from lossbook.sources.archive import (
    Archive,
    new_landing_folder,
    cutover_filters,
    restore_files,
)
from lossbook.sources.landing import LandingFolder, matching_feed_names
from lossbook.sources.warehouse import Warehouse


def restore_landing(archive: Archive, feed: Feed | None = None) -> LandingFolder:
    """Restore all archived files, or only those matching ``feed``, to a new landing folder."""
    landing = new_landing_folder(archive.spark)
    files_df = archive.files()
    if feed:
        files_df = files_df.filter(
            array_contains(matching_feed_names(col("file_path")), feed.name)
        )
    restore_files(files_df, landing)
    return landing


def replay_landing(
    archive: Archive, landing: LandingFolder, cutover: datetime
) -> Iterator[int]:
    """Restore the files from before ``cutover``, then the rest, yielding batch numbers 1 and 2."""
    files_df = archive.files()
    for batch_no, period_filter in enumerate(cutover_filters(cutover), start=1):
        restore_files(files_df.filter(period_filter), landing)
        yield batch_no


def replay_bronze(
    archive: Archive, warehouse: Warehouse, feeds: Sequence[Feed], cutover: datetime
) -> Iterator[int]:
    """Append rows before ``cutover`` to bronze, then the rest, yielding batch numbers 1 and 2."""
    for batch_no, period_filter in enumerate(cutover_filters(cutover), start=1):
        outputs = {
            bronze_dataset(feed): archive.raw(feed).filter(period_filter)
            for feed in feeds
        }
        warehouse.append_together(outputs, batch=batch_no)
        yield batch_no


def backfill_silver(
    archive: Archive, warehouse: Warehouse, feeds: Sequence[Feed]
) -> None:
    """Stream the feeds' archived rows directly into silver."""

    def clean_feed(feed: Feed, run_no: int) -> None:
        clean_stream(warehouse, feed, archive.stream(feed), run_no)

    with warehouse.run(SILVER_JOB) as run_no:
        run_concurrently(
            warehouse.spark, (partial(clean_feed, feed, run_no) for feed in feeds)
        )


def backfill_fact(archive: Archive, warehouse: Warehouse) -> None:
    """Stream the archived claims, policies and customers through silver into the fact table."""
    backfill_silver(archive, warehouse, FACT_FEEDS)
    update_fact(warehouse)
