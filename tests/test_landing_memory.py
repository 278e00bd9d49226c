"""Tests for per-task memory usage during file ingestion, using synthetic payments."""

from lossbook.feeds import PAYMENTS
from lossbook.plans.bronze import bronze_dataset, load_files
from lossbook.sources.landing import LandingFolder
from lossbook.sources.warehouse import Warehouse
from tests.costs import recorded_stages
from tests.support import write_landing_files, collect_sorted, settings


def test_task_memory_does_not_scale_with_file_count(spark, tmp_path):
    def measure_peak_memory(num_files):
        warehouse = Warehouse.scratch(spark)
        landing = LandingFolder(f"{tmp_path}/{num_files}")
        write_landing_files(
            landing,
            {f"payments_{n}.csv": f"payment_id\n{n}\n" for n in range(num_files)},
        )
        with recorded_stages(spark) as stages:
            load_files(warehouse, landing, PAYMENTS)
        assert warehouse.read(bronze_dataset(PAYMENTS)).count() == num_files
        return max(
            stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        assert measure_peak_memory(60) < 2 * measure_peak_memory(1)


def test_task_memory_does_not_scale_with_file_size(spark, tmp_path):
    def measure_peak_memory(num_lines):
        warehouse = Warehouse.scratch(spark)
        landing = LandingFolder(f"{tmp_path}/{num_lines}")
        write_landing_files(
            landing, {"payments.csv": "payment_id\n" + "1\n" * num_lines}
        )
        with recorded_stages(spark) as stages:
            load_files(warehouse, landing, PAYMENTS)
        assert warehouse.read(bronze_dataset(PAYMENTS)).count() == num_lines
        return max(
            stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
        )

    assert measure_peak_memory(1_000_000) < 2 * measure_peak_memory(1)


def test_headers_and_line_numbers_do_not_depend_on_arrow_batch_size(
    warehouse, tmp_path
):
    landing = LandingFolder(f"{tmp_path}/landing")
    leading_blank_counts = range(10)
    content = "amount,payment_id\n5,1\n\n6,2\n \n\n\n7,3"
    write_landing_files(
        landing,
        {f"payments_{n}.csv": " \n" * n + content for n in leading_blank_counts},
    )
    with settings(warehouse.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        load_files(warehouse, landing, PAYMENTS)
    bronze_df = warehouse.read(bronze_dataset(PAYMENTS))
    assert collect_sorted(bronze_df, "source_file", "line_id", "payment_id") == [
        (f"payments_{n}.csv", n + line_number, payment_id)
        for n in leading_blank_counts
        for line_number, payment_id in [(2, "1"), (4, "2"), (8, "3")]
    ]
