"""Data quality checks on landed files: routing, malformed lines and schema evolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from lossbook.feeds import FEEDS, Feed
from lossbook.plans.bronze import bronze_dataset, header_log_dataset
from lossbook.sources.landing import (
    EXTENSION,
    LandingFolder,
    matching_feed_names,
    stored_column_name,
)
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

QUARANTINE = Dataset(
    "quality",
    "malformed_lines",
    "CSV lines with more or fewer fields than their file's header.",
)


def build_routing_report(files_df: DataFrame) -> DataFrame:
    """Return one row per archived file and matching feed, or one with the reason none matches."""
    path = col("file_path")
    outcome = (
        when(col("feed").isNotNull(), "routed")
        .when(path.endswith(EXTENSION), "no_match")
        .otherwise("not_csv")
    )
    return (
        files_df.select(
            path, octet_length("content").cast("bigint").alias("size_bytes")
        )
        .withColumn("feed", explode_outer(matching_feed_names(path)))
        .select(path, "feed", outcome.alias("outcome"), "size_bytes")
        .fillna({"feed": "none"})
    )


def quarantine_malformed_lines(warehouse: Warehouse, landing: LandingFolder) -> None:
    """Copy the malformed lines of new files to ``QUARANTINE`` so they can be corrected upstream.

    Bronze still loads these lines, filling missing fields with null and dropping extra fields.
    """

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        with landing.open_batch(batch_df) as file_batch:
            field_counts_df = file_batch.data_lines(
                expected_fields=size("header")
            ).select(
                col("source_file").alias("file_path"),
                col("line_id").alias("line_no"),
                "expected_fields",
                size("fields").alias("found_fields"),
                "line",
            )
            malformed_df = field_counts_df.filter(
                col("found_fields") != col("expected_fields")
            )
            warehouse.table(QUARANTINE).append(malformed_df, batch_id)

    lines_stream = landing.stream_lines(warehouse.spark, FEEDS)
    drain_stream(lines_stream, warehouse.checkpoint(QUARANTINE), quarantine_batch)


def column_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Report when each header column first appeared and its non-null and null counts in bronze."""
    headers_df = warehouse.read(header_log_dataset(feed)).select(
        "arrived_at", explode(array_distinct("header")).alias("column_name")
    )
    # Safe to collect: there is only one row per bronze column.
    column_names = [
        row.column_name for row in headers_df.select("column_name").distinct().collect()
    ]
    count_structs = (
        struct(lit(name), count(column), count_if(isnull(column)))
        for name, column in zip(column_names, map(stored_column_name, column_names))
    )
    counts_type = (
        "array<struct<column_name:string,filled_rows:bigint,null_rows:bigint>>"
    )
    completeness_df = (
        warehouse.read(bronze_dataset(feed))
        .agg(array(*count_structs).cast(counts_type).alias("counts"))
        .select(inline("counts"))
    )
    first_arrived_at = col("first_arrived_at")
    # An unpartitioned window is safe here: its input has only one row per column.
    feed_start = F.min(first_arrived_at).over(Window.partitionBy())
    return (
        headers_df.groupBy("column_name")
        .agg(
            count("*").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .withColumn("is_added", first_arrived_at > feed_start)
        .join(completeness_df, "column_name")
    )
