"""Tests for per-task memory usage when cleaning bronze rows, using synthetic payments."""

from pyspark.sql.functions import col, lit, timestamp_seconds

from lossbook.feeds import PAYMENTS
from lossbook.plans.bronze import bronze_dataset
from lossbook.plans.silver import cleaning_log_dataset, run_silver, silver_dataset
from lossbook.sources.warehouse import Warehouse
from tests.costs import peak_task_memory, recorded_stages
from tests.support import collect_sorted, settings


def test_cleaning_memory_is_bounded_when_bronze_is_written_by_one_task(spark):
    num_rows, num_payments = 2_000_000, 10

    def measure_peak_memory(num_partitions):
        warehouse = Warehouse.scratch(spark)
        bronze_df = spark.range(0, num_rows, 1, num_partitions).select(
            (col("id") % num_payments).cast("string").alias("payment_id"),
            lit("5").alias("amount"),
            lit("payments.csv").alias("source_file"),
            timestamp_seconds(lit(0)).alias("arrived_at"),
            col("id").alias("line_id"),
        )
        warehouse.table(bronze_dataset(PAYMENTS)).append(bronze_df)
        with recorded_stages(spark) as stages:
            run_silver(warehouse, [PAYMENTS])
        silver_rows = collect_sorted(
            warehouse.read(silver_dataset(PAYMENTS)), "line_id"
        )
        assert silver_rows == [(line_id,) for line_id in range(num_payments)]
        assert collect_sorted(
            warehouse.read(cleaning_log_dataset(PAYMENTS)), "rows_read"
        ) == [(num_rows,)]
        return peak_task_memory(spark, stages)

    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        assert measure_peak_memory(1) < 2 * measure_peak_memory(8)
