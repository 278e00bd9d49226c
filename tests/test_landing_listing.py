"""Tests for listing landing files with Spark's default session config, using synthetic payments."""

from lossbook.feeds import PAYMENTS
from lossbook.plans.bronze import bronze_dataset, load_files
from lossbook.sources.landing import LandingFolder
from lossbook.sources.warehouse import Warehouse
from tests.costs import recorded_stages
from tests.support import write_landing_files


def test_load_avoids_one_task_per_file_in_external_session(spark, tmp_path):
    warehouse = Warehouse.scratch(spark.newSession())
    landing = LandingFolder(str(tmp_path))
    num_files = 10 * max(spark.sparkContext.defaultParallelism, 8)
    write_landing_files(
        landing, {f"payments_{n}.csv": f"payment_id\n{n}\n" for n in range(num_files)}
    )
    with recorded_stages(spark) as stages:
        load_files(warehouse, landing, PAYMENTS)
    assert warehouse.read(bronze_dataset(PAYMENTS)).count() == num_files
    assert max(stage.numTasks() for stage in stages) < num_files / 2
