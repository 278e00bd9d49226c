"""Test the physical plans and partition distributions that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from lossbook.analytics import queries as analytics
from lossbook.feeds import CLAIMS, POLICIES
from lossbook.history import queries as history
from lossbook.history.policies import POLICY_VERSIONS, update_policy_versions
from lossbook.operators.joins import (
    semi_join_filter,
    lookup_join,
    prune_to_keys,
    anti_join,
)
from lossbook.operators.skew import apply_skew_aware, salt_hot_keys
from lossbook.plans.bronze import bronze_dataset
from lossbook.plans.silver import run_silver
from lossbook.plans.star import build_fact_from_archive
from lossbook.sources.archive import Archive
from lossbook.sources.scratch import materialize, new_scratch_folder
from lossbook.sources.warehouse import Warehouse
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    get_physical_plan,
    collect_sorted,
    settings,
)

ROW_COUNT = 120_000
TINY_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": 1}
COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}


@pytest.fixture
def cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_reduces_skew_and_matches_plain_join(cluster, how):
    skewed_df = make_skewed_df(cluster)
    lookup_df = cluster.range(0, ROW_COUNT, 2).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < max_partition_fraction(skewed_df.join(lookup_df, "key", how))
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_handling_applies_only_to_hot_keys(cluster):
    def make_tagged_count(strategy):
        return lambda df: df.groupBy("key").agg(
            F.count("*"), lit(strategy).alias("way")
        )

    counts_df = apply_skew_aware(
        make_skewed_df(cluster),
        "key",
        make_tagged_count("whole"),
        make_tagged_count("in parts"),
    )
    assert collect_sorted(counts_df.filter("way = 'in parts'").drop("way")) == [
        (0, ROW_COUNT / 3),
        (None, ROW_COUNT / 3),
    ]
    assert counts_df.count() == 2 + ROW_COUNT / 3


def test_lookup_join_matches_hot_keys_across_int_and_bigint(cluster):
    lookup_df = cluster.range(2).selectExpr("CAST(id AS INT) AS key")
    assert (
        lookup_join(make_skewed_df(cluster), lookup_df, ["key"], "id", "inner").count()
        == ROW_COUNT / 3 + 1
    )


def test_joins_prune_large_table_to_batch_keys(spark, monkeypatch):
    monkeypatch.setattr("lossbook.operators.joins._KEY_RANGE_BYTES", 8_000)
    stored_df = materialize(spark.range(ROW_COUNT))
    batch_df = materialize(spark.range(ROW_COUNT - 5_000, ROW_COUNT + 2))
    with settings(spark, TINY_BROADCAST_SETTINGS):
        assert prune_to_keys(stored_df, batch_df, "id").count() == 5_000
        assert prune_to_keys(stored_df, batch_df.filter("id < 0"), "id").isEmpty()
        assert collect_sorted(anti_join(batch_df, stored_df, "id")) == [
            (ROW_COUNT,),
            (ROW_COUNT + 1,),
        ]
        assert (
            collect_sorted(stored_df.transform(semi_join_filter(batch_df, "id")))
            == collect_sorted(batch_df)[:-2]
        )


def shuffle_rows_by_stage(spark):
    """Return the shuffle write record count of each finished stage in the session, by stage ID."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    any_status = gateway.jvm.java.util.ArrayList()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stage_list = context.statusStore().stageList(
        any_status, False, False, no_quantiles, any_status
    )
    stages = map(stage_list.apply, range(stage_list.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


def test_batch_shuffle_size_does_not_scale_with_state_size(spark):
    def ingest_policies(warehouse, ids_df, day):
        policies_df = ids_df.selectExpr(
            "id AS policy_id",
            "id AS customer_id",
            f"'{day[-1]}00' AS premium_amount",
            "'ACTIVE' AS status",
            f"'{day}' AS last_updated",
            f"TIMESTAMP '{day}' AS arrived_at",
            "id AS line_id",
        )
        warehouse.table(bronze_dataset(POLICIES)).append(policies_df)
        run_silver(warehouse, [POLICIES])
        update_policy_versions(warehouse)

    def measure_shuffle_rows(state_size):
        warehouse = Warehouse.scratch(spark)
        ingest_policies(warehouse, spark.range(state_size), "2024-01-01")
        last_stage = max(shuffle_rows_by_stage(spark))
        ingest_policies(warehouse, spark.range(-100, 200, 1, 1), "2024-01-02")
        shuffle_rows = sum(
            count
            for stage, count in shuffle_rows_by_stage(spark).items()
            if stage > last_stage
        )
        assert warehouse.read(POLICY_VERSIONS).count() == state_size + 300
        return shuffle_rows

    with settings(spark, TINY_BROADCAST_SETTINGS):
        small_state_shuffle = measure_shuffle_rows(20_000)
        large_state_shuffle = measure_shuffle_rows(400_000)
    assert 300 < large_state_shuffle < min(1.2 * small_state_shuffle, 20_000)


def test_salting_covers_over_a_thousand_hot_keys(cluster):
    df = cluster.range(1_200 * 8_000).selectExpr("id", "id % 1200 AS key")
    with settings(
        cluster, {"spark.sql.shuffle.partitions": 1_500, **COALESCE_SETTINGS}
    ):
        _, salted_lookup_df, _ = salt_hot_keys(
            df, cluster.range(1_200).toDF("key"), ["key"], "id"
        )
    assert salted_lookup_df.filter("_salt = 1").count() == 1_200


def test_deduplication_prunes_scan_and_reduces_rows_before_shuffle(
    spark, small_archive
):
    plan = get_physical_plan(
        Archive(spark, small_archive).silver(CLAIMS).select("policy_id")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "PushedFilters: [IsNotNull(claim_id), IsNotNull(policy_id)]" in plan
    assert "claim_amount" not in plan


def test_lookups_are_broadcast_only_within_the_threshold(spark, small_archive):
    archive = Archive(spark, small_archive)
    assert "SortMergeJoin" not in get_physical_plan(build_fact_from_archive(archive))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert "Broadcast" not in get_physical_plan(build_fact_from_archive(archive))


@pytest.mark.parametrize(
    "query",
    [
        analytics.claim_velocity,
        analytics.customer_summary_masked,
        analytics.dashboard_headline,
        analytics.double_filed_claims,
        analytics.peer_group_outliers,
        analytics.top_claimants_by_state,
        history.claim_status_transitions,
        history.claims_customer_as_of,
        history.claims_outside_cover,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    cluster, small_archive, query
):
    plan = get_physical_plan(query(cluster, small_archive))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = new_scratch_folder(spark, "rows")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir)
