"""Test file-level rewrites of clustered tables and the size of stored files."""

import pytest
from pyspark.sql import functions as F

from lossbook.operators.skew import input_bytes
from lossbook.plans.erasure import _delete_customer_rows
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from tests.costs import recorded_stages
from tests.support import CLUSTER_LIKE_SETTINGS, collect_sorted, settings

ROW_COUNT = 20_000
PEOPLE = Dataset("gold", "people", "People by id.", ("customer_id",), ("customer_id",))


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_erasure_preserves_clustering_and_shuffles_only_without_broadcast(
    spark, warehouse, monkeypatch, may_broadcast
):
    monkeypatch.setattr("lossbook.sources.table._LEAST_KEPT_FILE_BYTES", 1)
    with settings(spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": 40}):
        warehouse.table(PEOPLE).append(spark.range(ROW_COUNT).toDF("customer_id"))
    ids_df = materialize(spark.range(0, ROW_COUNT, 10).toDF("customer_id"))
    with settings(
        spark, {} if may_broadcast else CLUSTER_LIKE_SETTINGS
    ), recorded_stages(spark) as stages:
        _delete_customer_rows(warehouse, PEOPLE, ids_df)
    assert any(stage.shuffleWriteRecords() for stage in stages) != may_broadcast

    remaining_df = warehouse.read(PEOPLE)
    assert collect_sorted(remaining_df) == [
        (customer_id,) for customer_id in range(ROW_COUNT) if customer_id % 10
    ]
    bounds = F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    file_ranges = collect_sorted(
        remaining_df.groupBy("_metadata.file_name").agg(*bounds), "first", "last"
    )
    assert len(file_ranges) > 1
    assert all(
        previous[1] < current[0]
        for previous, current in zip(file_ranges, file_ranges[1:])
    )


def test_sorted_ids_compress_to_under_one_byte_per_row(spark, warehouse):
    stored_df = warehouse.table(PEOPLE).append(
        spark.range(ROW_COUNT).toDF("customer_id")
    )
    assert input_bytes(stored_df) < ROW_COUNT
