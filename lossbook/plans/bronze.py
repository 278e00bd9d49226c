"""Bronze layer: ingest every source line exactly once, as text, with additive schema evolution."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from lossbook.feeds import FEEDS, Feed, get_arrival_order_columns
from lossbook.operators.joins import lookup_join
from lossbook.session import run_concurrently
from lossbook.sources.catalog import publish
from lossbook.sources.landing import LandingFolder
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream


def bronze_dataset(feed: Feed) -> Dataset:
    """Return the dataset for a feed's raw rows, which are added and withdrawn as whole files."""
    description = f"Lines of the {feed.name} files as delivered, repeats and keyless ones included."
    return Dataset("bronze", f"bronze_{feed.name}", description, key=("source_file",))


def header_log_dataset(feed: Feed) -> Dataset:
    """Return the dataset that logs the headers of a feed's files."""
    description = (
        f"The header, landing time and arrival time of each loaded {feed.name} file."
    )
    return Dataset("operations", f"{feed.name}_headers", description)


def withdrawn_files_dataset(feed: Feed) -> Dataset:
    """Return the dataset that lists the files withdrawn from a feed."""
    description = f"The files that were withdrawn from {feed.name}."
    return Dataset("operations", f"{feed.name}_withdrawn_files", description)


def run_bronze(
    warehouse: Warehouse, landing: LandingFolder, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Load the files that have landed since the last run."""
    run_concurrently(
        warehouse.spark,
        (partial(load_files, warehouse, landing, feed) for feed in feeds),
    )
    publish(warehouse, map(bronze_dataset, feeds))


def load_files(warehouse: Warehouse, landing: LandingFolder, feed: Feed) -> None:
    """Append a feed's new files to its bronze table, adding any new header columns to the schema.

    A late file's timestamp can precede those of files loaded by an earlier run, which silver has
    already treated as first deliveries. Its arrival time is set to just after theirs, so that
    incremental loads and full rebuilds from bronze agree. ``backdated_files`` lists these cases.
    """
    header_log = warehouse.table(header_log_dataset(feed))

    def get_min_arrival_time(run_no: int) -> Column | None:
        if run_no == 1:
            return None
        previous_runs_df = header_log.read().filter(col("run_no") < run_no)
        latest_micros = previous_runs_df.agg(F.max(unix_micros("arrived_at"))).first()[
            0
        ]
        return (
            None if latest_micros is None else timestamp_micros(lit(latest_micros + 1))
        )

    def load_batch(run_no: int, batch_df: DataFrame, batch_id: int) -> None:
        with landing.open_batch(batch_df, get_min_arrival_time(run_no)) as files:
            headers_df = files.headers().withColumn("run_no", lit(run_no))
            outputs = {
                bronze_dataset(feed): files.records(),
                header_log_dataset(feed): headers_df,
            }
            warehouse.append_together(outputs, batch_id)

    lines_df = landing.stream_lines(warehouse.spark, [feed])
    with warehouse.run(bronze_dataset(feed).name) as run_no:
        drain_stream(
            lines_df,
            warehouse.checkpoint(bronze_dataset(feed)),
            partial(load_batch, run_no),
        )


def backdated_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the files whose original ``landed_at`` precedes their adjusted ``arrived_at``."""
    return (
        warehouse.read(header_log_dataset(feed))
        .filter("landed_at < arrived_at")
        .drop("header")
    )


def read_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's bronze table, selecting the columns needed for cleaning."""
    return _select_cleaning_columns(warehouse.read(bronze_dataset(feed)), feed)


def stream_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the rows of ``read_bronze`` as a stream, excluding withdrawn files."""
    stream_df = _select_cleaning_columns(
        warehouse.table(bronze_dataset(feed)).read_stream(), feed
    )
    if (withdrawn_table := warehouse.table(withdrawn_files_dataset(feed))).version():
        return lookup_join(
            stream_df, withdrawn_table.read(), ["source_file"], None, "left_anti"
        )
    return stream_df


def _select_cleaning_columns(df: DataFrame, feed: Feed) -> DataFrame:
    return align_columns(df, [*feed.raw_columns, *get_arrival_order_columns(df)])


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given bronze columns, filling any that are not yet in the schema with nulls."""
    missing_cols = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*columns)
