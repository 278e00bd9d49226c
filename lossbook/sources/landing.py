"""Landing folder ingestion for CSV files that are routed by file name and have varying headers.

Spark's CSV source maps fields by position, so it misreads files with a different column order,
and it provides no line numbers. Files are therefore streamed as text, which Spark splits into
blocks, so a single large file is still read in parallel. The first scan finds each file's header
and each block's first line number; the second maps the fields of every line by column name.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile
from operator import or_
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from lossbook.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from lossbook.functions.csv_lines import is_blank, split_fields
from lossbook.operators.skew import input_bytes
from lossbook.session import limit_listing_tasks
from lossbook.sources import filesystem

EXTENSION = ".csv"
ARRIVAL_LOG_SCHEMA = "file_path string, arrived_at timestamp, landed_path string"

_BYTES_PER_TASK = 64 * 2**20
_SUMMARIZED_FILES_PER_TASK = 2_500
# Row limit for broadcasting a batch's block metadata, equivalent to about 100 TB of input.
_MAX_BROADCAST_BLOCKS = 1_000_000
# More distinct column names than this in one batch indicate files without a header.
_MAX_HEADER_COLUMNS = 2_000


class LandingError(RuntimeError):
    """Raised when files in the landing folder cannot be loaded as is."""


@dataclass(frozen=True)
class LandingFolder:
    """The folder where source systems deliver files, which must be complete when they appear.

    A file's arrival time is its modification time. Copied or restored files lose that timestamp,
    so an ``arrival_log`` can override it: a Parquet table with ``landed_path`` (relative to the
    folder), the original ``file_path`` and ``arrived_at``.

    Spark ignores files and folders whose names start with ``_`` or ``.``. If any such file matches
    a feed, the load fails and reports it, unless ``skip_hidden`` is set.
    """

    path: str
    arrival_log: str | None = None
    files_per_batch: int = 10_000
    skip_hidden: bool = False

    def stream_lines(
        self, spark: SparkSession, feeds: Iterable[Feed] | None
    ) -> DataFrame:
        """Stream lines from files matching any of ``feeds``, or from all files if ``None``."""
        limit_listing_tasks(spark)
        file_glob = "*"
        if feeds is not None:
            patterns = ",".join(
                pattern for feed in feeds for pattern in feed.file_patterns
            )
            file_glob = f"*{{{patterns}}}*{EXTENSION}"
            if not self.skip_hidden and (
                hidden_files := self._hidden_files(spark, file_glob)
            ):
                raise LandingError(
                    f"Rename these files, which Spark cannot see: {hidden_files[:20]}"
                )
        lines_df = spark.readStream.options(
            pathGlobFilter=file_glob,
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        ).text(self.path, lineSep="\n")
        text = col("value")
        ends_in_cr = col("value").endswith("\r")
        return lines_df.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_size").alias("size_bytes"),
            when(ends_in_cr, left(text, length(text) - 1))
            .otherwise(text)
            .alias("line"),
            ends_in_cr.alias("ends_in_cr"),
        )

    @contextmanager
    def open_batch(
        self, lines_df: DataFrame, min_arrived_at: Column | None = None
    ) -> Iterator["CsvBatch"]:
        """Read one micro-batch of ``stream_lines`` as CSV files.

        Arrival times earlier than ``min_arrived_at`` are clamped to it.
        """
        # A micro-batch has fixed partitioning, so these IDs are stable across scans.
        lines_df = _pack_partitions(
            lines_df.withColumn("row_id", monotonically_increasing_id())
        )
        # One small row per block of at most `files_per_batch` files, so a few partitions suffice.
        num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_cores, math.ceil(self.files_per_batch / _SUMMARIZED_FILES_PER_TASK)
        )
        summaries_df = _summarize_blocks(lines_df, num_partitions).persist()
        arrived_at = (
            col("landed_at")
            if min_arrived_at is None
            else greatest("landed_at", min_arrived_at)
        )
        blocks_df = (
            self._with_origin(summaries_df)
            .withColumn("arrived_at", arrived_at)
            .persist()
        )
        try:
            yield CsvBatch(lines_df, blocks_df)
        finally:
            blocks_df.unpersist()
            summaries_df.unpersist()

    def _with_origin(self, blocks_df: DataFrame) -> DataFrame:
        spark = blocks_df.sparkSession
        root = unquote(
            urlparse(filesystem.qualified_uri(spark, self.path)).path
        ).rstrip("/")
        encoded_path = regexp_replace("uri", r"\A[^/]*(//[^/]*)?", "")
        absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        blocks_df = blocks_df.withColumn(
            "landed_path", substr(absolute_path, lit(len(root) + 2))
        )
        source_file = col("landed_path")
        landed_at = col("modified_at")
        if self.arrival_log:
            # Both broadcasts hold one row per file in the batch and avoid shuffling the log.
            paths_df = broadcast(blocks_df.filter("is_first").select("landed_path"))
            log_df = spark.read.schema(ARRIVAL_LOG_SCHEMA).parquet(self.arrival_log)
            arrivals_df = broadcast(log_df.join(paths_df, "landed_path", "left_semi"))
            blocks_df = blocks_df.join(arrivals_df, "landed_path", "left")
            source_file = coalesce("file_path", source_file)
            landed_at = coalesce("arrived_at", landed_at)
        return blocks_df.withColumns(
            {"source_file": source_file, "landed_at": landed_at}
        ).drop("landed_path", "file_path", "modified_at")

    def _hidden_files(self, spark: SparkSession, file_glob: str) -> list[str]:
        """List files matching ``file_glob`` that are hidden or inside a hidden folder."""

        def iter_depth_globs(root: str) -> Iterator[str]:
            patterns = (root + "/*" * depth for depth in count())
            return takewhile(
                lambda pattern: filesystem.glob_exists(spark, f"{pattern}/*"), patterns
            )

        hidden_files = set()
        for folder_glob in iter_depth_globs(self.path):
            hidden_files.update(
                filesystem.glob(spark, f"{folder_glob}/[_.]{file_glob}")
            )
            for hidden_folder_glob in iter_depth_globs(f"{folder_glob}/[_.]*"):
                hidden_files.update(
                    filesystem.glob(spark, f"{hidden_folder_glob}/{file_glob}")
                )
        return sorted(hidden_files)


class CsvBatch:
    """The CSV files of one micro-batch. ``header_names`` lists their distinct column names."""

    def __init__(self, lines_df: DataFrame, blocks_df: DataFrame):
        names_df = blocks_df.select(
            posexplode_outer("header").alias("position", "name")
        )
        names_df = names_df.groupBy("name").agg(
            F.min("position").alias("position"), F.count("*")
        )
        name_stats = names_df.head(_MAX_HEADER_COLUMNS + 1)
        if len(name_stats) > _MAX_HEADER_COLUMNS:
            raise LandingError(
                f"Over {_MAX_HEADER_COLUMNS} column names; do files lack a header?"
            )
        sorted_names = sorted(
            (position, name) for name, position, _ in name_stats if name is not None
        )
        self.header_names = [name for _, name in sorted_names]
        self._lines, self._blocks = lines_df, blocks_df
        # Every block is counted at least once, so this upper bound usually avoids an exact count.
        max_blocks = sum(occurrences for _, _, occurrences in name_stats)
        self._is_small = (
            max_blocks <= _MAX_BROADCAST_BLOCKS
            or blocks_df.count() <= _MAX_BROADCAST_BLOCKS
        )

    def headers(self) -> DataFrame:
        """Return the name, timestamps and ``header`` array of each file that has a header."""
        first_blocks_df = self._blocks.filter(
            col("is_first") & col("header").isNotNull()
        )
        return first_blocks_df.select(
            "source_file", "landed_at", "arrived_at", "header"
        )

    def numbered_lines(self, **file_columns: Column) -> DataFrame:
        """Return all lines with a ``line_id`` (1-based per file) and an ``is_data`` flag."""
        blocks_df = self._blocks.withColumns(file_columns)
        is_data = (col("line_id") > col("header_line")) & ~is_blank(col("line"))
        return (
            self._lines.join(
                broadcast(blocks_df) if self._is_small else blocks_df, ["uri", "block"]
            )
            .withColumn("line_id", col("row_id") + col("shift"))
            .withColumn("is_data", is_data)
        )

    def data_lines(self, **file_columns: Column) -> DataFrame:
        """Return each non-blank ``line`` after the header, with its lineage and parsed ``fields``.

        ``file_columns`` are additional columns, computed once per file from its ``header``.
        """
        lines_df = self.numbered_lines(**file_columns).filter("is_data")
        return lines_df.select(
            *LINEAGE_COLUMNS,
            *file_columns,
            "line",
            split_fields(lines_df.line).alias("fields"),
        )

    def records(self) -> DataFrame:
        """Return a string column per header name plus lineage. Empty or missing fields are null."""
        positions = (array_position("header", name) - 1 for name in self.header_names)
        lines_df = self.data_lines(positions=array(*positions).cast("array<int>"))
        fields = {
            stored_column_name(name): get("fields", col("positions")[index])
            for index, name in enumerate(self.header_names)
        }
        value_columns = (
            nullif(field, lit("")).alias(name) for name, field in fields.items()
        )
        return lines_df.select(*value_columns, *LINEAGE_COLUMNS)


def stored_column_name(header_name: str) -> str:
    """Return the sanitized column name for a header name.

    Spark column names are case-insensitive and treat dots specially, so anything but a plain
    lowercase name gets a hash suffix to avoid collisions with other headers and lineage columns.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9_]*", header_name)
        and header_name not in LINEAGE_COLUMNS
    ):
        return header_name
    sanitized_name = (
        re.sub(r"[^a-z0-9]+", "_", header_name.lower()).strip("_") or "column"
    )
    return f"{sanitized_name}_{hashlib.sha256(header_name.encode()).hexdigest()[:8]}"


def matching_feed_names(file_path: Column) -> Column:
    """Return the names of the feeds that match a file, using the same rule as ``stream_lines``."""
    file_name = substring_index(file_path, "/", -1)
    feed_matches = (
        when(
            file_name.endswith(EXTENSION)
            & reduce(or_, map(file_name.contains, feed.file_patterns)),
            feed.name,
        )
        for feed in FEEDS
    )
    return array_compact(array(*feed_matches))


def _pack_partitions(lines_df: DataFrame) -> DataFrame:
    """Coalesce by input size so that many small inputs do not produce many small Parquet files."""
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return lines_df.coalesce(
        min(max(num_cores, input_bytes(lines_df) // _BYTES_PER_TASK), 2**31 - 1)
    )


def _find_leading_lines(lines_df: DataFrame) -> DataFrame:
    """Return each block's first blank and first non-blank line per Arrow batch.

    The ``lines`` column holds each group's line count. To aggregate a string per group, Spark
    would sort all lines in a task, whereas this holds only one batch in memory.
    """
    group_keys = ["uri", "block", "is_filled"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            indexed = table.append_column("at", pa.array(np.arange(table.num_rows)))
            grouped = indexed.group_by(group_keys, use_threads=False)
            group_stats = grouped.aggregate([("at", "min"), ("at", "count")])
            first_rows = table.take(group_stats["at_min"]).append_column(
                "lines", group_stats["at_count"]
            )
            yield from first_rows.to_batches()

    flagged_df = lines_df.withColumn("is_filled", ~is_blank(col("line")))
    flagged_df = flagged_df.select(*group_keys, "modified_at", "row_id", "line")
    return flagged_df.mapInArrow(
        aggregate_batches, flagged_df.schema.toNullable().add("lines", "long")
    )


def _summarize_blocks(lines_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return each block's file header and the offset (``shift``) from row IDs to line numbers."""
    # Coalescing after the windows would give each task a sort buffer for every shuffle partition.
    leading_lines_df = _find_leading_lines(lines_df).repartition(num_partitions, "uri")
    non_blank_row_id = when(col("is_filled"), col("row_id"))
    blocks_df = leading_lines_df.groupBy("uri", "block", "modified_at").agg(
        F.sum("lines").alias("lines"),
        F.min("row_id").alias("first_row"),
        F.min(non_blank_row_id).alias("first_filled_row"),
        min_by("line", non_blank_row_id).alias("first_filled_line"),
    )
    file_window = Window.partitionBy("uri")
    lines_before = F.sum("lines").over(file_window.orderBy("block")) - col("lines")
    header_line = col("first_filled_row") + col("shift")
    return blocks_df.withColumns(
        {"is_first": lines_before == 0, "shift": lines_before + 1 - col("first_row")}
    ).select(
        "uri",
        "block",
        "modified_at",
        "is_first",
        "shift",
        F.min(header_line).over(file_window).alias("header_line"),
        split_fields(min_by("first_filled_line", header_line).over(file_window)).alias(
            "header"
        ),
    )
