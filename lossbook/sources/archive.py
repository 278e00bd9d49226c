"""The delivery archive: a folder of Parquet tables containing all received data.

``raw_<feed>`` holds a feed's raw records, ``landing_files`` whole files that are not yet loaded,
``claim_audits`` fraud audit results, ``group_members`` reader group memberships and
``erasure_requests`` the customers who requested data erasure.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lossbook.feeds import Feed
from lossbook.sources import filesystem
from lossbook.sources.landing import ARRIVAL_LOG_SCHEMA, LandingFolder
from lossbook.sources.scratch import new_scratch_folder

# When source systems began adding columns. Backfills load earlier and later data in separate runs.
CUTOVER = datetime(2024, 7, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Archive:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a Parquet file or folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an archived table. Columns declared as timestamps in ``schema`` are read as UTC."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def raw(self, feed: Feed) -> DataFrame:
        """Read all raw records of a feed."""
        return self.table(feed.raw_table, _raw_schema(feed))

    def files(self) -> DataFrame:
        """Read the archived landing files that are not yet loaded."""
        return self.table(
            "landing_files", "file_path string, arrived_at timestamp, content string"
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read the raw records of a feed as a stream."""
        reader = self.spark.readStream.schema(_raw_schema(feed)).option(
            "maxFileAge", "36500d"
        )
        # The file source rejects a path to a single file but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{feed.raw_table}.parquet}}")

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return all cleaned records with non-null IDs, including redeliveries."""
        return feed.clean(self.raw(feed))

    def first_deliveries(self, feed: Feed) -> DataFrame:
        """Return the first raw record per key, which is the one retained in silver."""
        return feed.first_deliveries(self.raw(feed))

    def silver(self, feed: Feed) -> DataFrame:
        """Return the cleaned first record per key, matching the fully loaded silver table."""
        return feed.clean(self.first_deliveries(feed))


def cutover_filters(cutover: datetime) -> tuple[Column, Column]:
    """Return predicates for rows that arrived before ``cutover`` and at or after it."""
    is_before_cutover = col("arrived_at") < lit(cutover)
    return is_before_cutover, ~is_before_cutover


def new_landing_folder(spark: SparkSession) -> LandingFolder:
    """Create an empty landing folder in shared scratch storage for restoring archived files."""
    root = new_scratch_folder(spark, "landing")
    filesystem.write_text(spark, f"{root}/files/_RESTORED", "")
    return LandingFolder(f"{root}/files", arrival_log=f"{root}/arrivals")


def restore_files(files_df: DataFrame, landing: LandingFolder) -> None:
    """Restore ``landing_files`` rows as files on the executors and append to the arrival log.

    Characters that would hide a file from Spark or allow path traversal are percent-encoded;
    the arrival log keeps the original path. A retried task rewrites the same files.
    """
    target_uri = re.sub(
        r"\As3a:", "s3:", filesystem.qualified_uri(files_df.sparkSession, landing.path)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            landed_paths = [
                re.sub(
                    r"[%:\0]|(?<![^/])[_./]|/\Z",
                    lambda match: f"%{ord(match[0]):02X}",
                    path,
                )
                for path in batch["file_path"].to_pylist()
            ]
            for path, content in zip(landed_paths, batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as output:
                    output.write(content.as_buffer())
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                fs.move(temp_path, f"{root}/{path}")
            yield batch.drop_columns("content").append_column(
                "landed_path", pa.array(landed_paths, pa.string())
            )

    archived_df = files_df.select("file_path", "arrived_at", "content")
    arrivals_df = archived_df.mapInArrow(write_files, ARRIVAL_LOG_SCHEMA)
    arrivals_df.write.mode("append").parquet(landing.arrival_log)


def _raw_schema(feed: Feed) -> str:
    columns = [
        f"{name} {'bigint' if name in feed.ids else 'string'}"
        for name in feed.raw_columns
    ]
    return ", ".join([*columns, "arrived_at timestamp", "line_id bigint"])
