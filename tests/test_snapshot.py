"""Test the snapshot of an already clustered fact table, using synthetic claims."""

from pyspark.sql.functions import col, lit

from lossbook.plans.star import FACT_CLAIMS
from lossbook.plans.views import FACT_SNAPSHOT
from tests.costs import recorded_stages
from tests.support import CLUSTER_LIKE_SETTINGS, collect_sorted, settings


def test_snapshot_is_clustered_without_shuffle_and_reflects_merges(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("lossbook.sources.table._LEAST_KEPT_FILE_BYTES", 1)
    fact_table = warehouse.table(FACT_CLAIMS)
    claims_df = spark.range(6_000).selectExpr(
        "id AS claim_id",
        "concat('S', id % 3) AS claim_status",
        "2023 + id % 2 AS claim_year",
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": 40}):
        fact_table.append(claims_df, twice=col("claim_id") * 2)
    with recorded_stages(spark) as stages:
        FACT_SNAPSHOT.refresh(warehouse)
    assert not any(stage.shuffleWriteRecords() for stage in stages)
    snapshot_df = warehouse.read(FACT_SNAPSHOT)
    assert collect_sorted(snapshot_df) == collect_sorted(
        claims_df.selectExpr("*", "claim_id * 2")
    )
    file_statuses_df = snapshot_df.select(
        "_metadata.file_name", "claim_status"
    ).distinct()
    assert (
        file_statuses_df.groupBy("file_name").count().filter("count > 1").count() <= 2
    )

    fact_table.merge(
        fact_table.read().filter("claim_id = 1").withColumn("claim_status", lit("S9"))
    )
    FACT_SNAPSHOT.refresh(warehouse)
    assert collect_sorted(warehouse.read(FACT_SNAPSHOT)) == collect_sorted(
        fact_table.read()
    )
