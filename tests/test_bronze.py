"""Tests for bronze ingestion of CSV files from landing folders on disk."""

import os
import re
from datetime import date
from pathlib import Path

import pytest
from lossbook.feeds import PAYMENTS
from lossbook.plans.bronze import (
    backdated_files,
    bronze_dataset,
    load_files,
    stream_bronze,
)
from lossbook.plans.silver import clean_stream, run_silver, silver_dataset
from lossbook.sources.archive import Archive, new_landing_folder, restore_files
from lossbook.sources.landing import LandingError, LandingFolder
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    at,
    write_landing_files,
    collect_sorted,
    settings,
    write_archive,
)

BRONZE = bronze_dataset(PAYMENTS)


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(str(tmp_path / "landing 1+é"))


def test_files_are_routed_by_name_and_ingested_once(warehouse, landing):
    matching_files = ["a b/claims_payments.csv", "paymnts.csv"]
    ignored_files = ["Payments.csv", "payments.txt", "payments/export.csv"]
    write_landing_files(
        landing, dict.fromkeys(matching_files + ignored_files, "payment_id\n1\n")
    )
    for _ in range(2):
        load_files(warehouse, landing, PAYMENTS)
    assert collect_sorted(warehouse.read(BRONZE), "source_file") == [
        (name,) for name in matching_files
    ]


def test_schema_evolution_allows_reordered_dropped_and_added_columns(
    warehouse, landing
):
    write_landing_files(landing, {"payments_1.csv": "payment_id,amount\n1,10\n"})
    load_files(warehouse, landing, PAYMENTS)
    Path(landing.path, "payments_1.csv").unlink()
    write_landing_files(landing, {"payments_2.csv": "paid_at,payment_id\r\na\rb,2\r\n"})
    os.utime(Path(landing.path, "payments_2.csv"), (0, at("2001-01-01").timestamp()))
    load_files(warehouse, landing, PAYMENTS)
    bronze_df = warehouse.read(BRONZE)
    expected = [("1", "10", None), ("2", None, "a\rb")]
    assert collect_sorted(bronze_df, "payment_id", "amount", "paid_at") == expected
    backdated_df = backdated_files(warehouse, PAYMENTS)
    assert collect_sorted(backdated_df, "source_file", "landed_at") == [
        ("payments_2.csv", at("2001-01-01"))
    ]


def test_incremental_load_of_backdated_file_matches_full_rebuild(
    spark, warehouse, landing
):
    files = ("payments_b.csv", 10, "2024-05-05"), ("payments_a.csv", 99, "2024-01-01")
    for name, amount, modified_date in files:
        write_landing_files(landing, {name: f"payment_id,amount\n1,{amount}\n"})
        os.utime(Path(landing.path, name), (0, at(modified_date).timestamp()))
        load_files(warehouse, landing, PAYMENTS)
        run_silver(warehouse, [PAYMENTS])
    rebuilt_warehouse = Warehouse.scratch(spark)
    clean_stream(
        rebuilt_warehouse, PAYMENTS, stream_bronze(warehouse, PAYMENTS), run_no=1
    )
    for target in (warehouse, rebuilt_warehouse):
        silver_rows = collect_sorted(
            target.read(silver_dataset(PAYMENTS)), "amount_clean", "arrived_at"
        )
        assert silver_rows == [(10, at("2024-05-05"))]


@pytest.mark.parametrize(
    "name", ["_payments.csv", "a/.payments.csv", "a/_inbox/b/payments.csv"]
)
def test_hidden_file_fails_load_with_path_in_error(warehouse, landing, name):
    write_landing_files(
        landing,
        dict.fromkeys([name, "payments.csv", "_tmp/other.csv"], "payment_id\n1\n"),
    )
    with pytest.raises(LandingError, match=re.escape(name)):
        load_files(warehouse, landing, PAYMENTS)
    load_files(warehouse, LandingFolder(landing.path, skip_hidden=True), PAYMENTS)
    assert collect_sorted(warehouse.read(BRONZE), "source_file") == [("payments.csv",)]


def test_lines_are_not_shuffled_and_arrival_log_is_read_in_parallel(spark, tmp_path):
    files = [
        (f"payments_{n}.csv", at("2024-01-01"), "payment_id\n1\n") for n in range(5)
    ]
    landing, plans = new_landing_folder(spark), []
    restore_files(
        Archive(spark, write_archive(tmp_path, landing_files=files)).files(), landing
    )

    def capture_batch_plan(lines_df, batch):
        with landing.open_batch(lines_df) as file_batch:
            plans.append(
                file_batch.records()._jdf.queryExecution().executedPlan().toString()
            )

    def get_operators_to_root(source):
        lines = plans[0].splitlines()
        depth, operators = len(plans[0]), []
        for line in reversed(
            lines[
                : next(n for n, plan_line in enumerate(lines) if source in plan_line)
                + 1
            ]
        ):
            if (
                match := re.search(r"(?:\*\S+ )?(\w+)", line)
            ) and match.start() < depth:
                depth = match.start()
                operators = [*operators, match[1]]
        return operators

    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        drain_stream(
            landing.stream_lines(spark, [PAYMENTS]),
            str(tmp_path / "progress"),
            capture_batch_plan,
        )
    assert "BroadcastHashJoin" in get_operators_to_root("ExistingRDD")
    assert not {"Exchange", "BroadcastExchange"} & set(
        get_operators_to_root("ExistingRDD")
    )
    assert not {"Exchange", "Coalesce"} & set(get_operators_to_root("FileScan parquet"))


def test_large_file_is_split_across_tasks_with_exact_line_numbers(
    spark, warehouse, landing
):
    leading_blank_lines = 3_000
    line_numbers = [
        n for n in range(leading_blank_lines + 2, leading_blank_lines + 2_000) if n % 7
    ]
    lines = {leading_blank_lines + 1: "amount,payment_id"} | {
        n: f'"1,5",{n}' for n in line_numbers
    }
    write_landing_files(
        landing,
        {"payments.csv": "\r\n".join(lines.get(n + 1, "") for n in range(max(lines)))},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_500}):
        load_files(warehouse, landing, PAYMENTS)
    bronze_df = warehouse.read(BRONZE)
    assert collect_sorted(bronze_df, "line_id", "payment_id", "amount") == [
        (n, str(n), "1,5") for n in line_numbers
    ]
    assert len(bronze_df.inputFiles()) > 5


def test_arrival_order_does_not_depend_on_batching(warehouse, landing):
    write_landing_files(
        landing,
        {f"payments_{n}.csv": f"payment_id,amount\n1,{n}\n1,0\n" for n in (3, 1, 2)},
    )
    for path in Path(landing.path).iterdir():
        os.utime(path, (0, at("2024-01-01").timestamp()))
    load_files(warehouse, LandingFolder(landing.path, files_per_batch=1), PAYMENTS)
    run_silver(warehouse, [PAYMENTS])
    assert warehouse.table(BRONZE).version() == 3
    assert collect_sorted(warehouse.read(silver_dataset(PAYMENTS)), "amount_clean") == [
        (1,)
    ]


def test_restore_files_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    contents = {
        "a b/c.csv": "é\r\n",
        "../../out.csv": "x",
        "/top.csv": "",
        "x.csv.gz": "plain",
    }
    files = [(path, at("2024-01-01"), text) for path, text in contents.items()]
    landing = new_landing_folder(spark)
    archive = Archive(spark, write_archive(tmp_path, landing_files=files))
    restore_files(archive.table("landing_files"), landing)
    restored_df = spark.read.format("binaryFile").load(
        landing.path, recursiveFileLookup=True
    )
    assert collect_sorted(restored_df, "content") == sorted(
        (text.encode(),) for text in contents.values() if text
    )
    assert collect_sorted(
        spark.read.parquet(landing.arrival_log), "file_path"
    ) == sorted(zip(contents))
