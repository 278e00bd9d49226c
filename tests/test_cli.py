"""Tests for maintenance and query commands. ``test_layers`` covers ``run``, ``monitor`` and ``publish``."""

from pathlib import Path

import pytest

from lossbook.cli import main
from lossbook.feeds import PAYMENTS
from lossbook.plans.backfill import backfill_silver
from lossbook.plans.silver import silver_dataset
from lossbook.sources.archive import Archive
from lossbook.sources.landing import LandingFolder
from tests.support import at, write_landing_files, collect_sorted, write_archive


@pytest.fixture
def archive(spark, tmp_path):
    payments = [(1, "10", at("2023-12-31 23:59"), 1), (2, "20", at("2024-01-01"), 2)]
    return Archive(spark, write_archive(tmp_path / "archive", raw_payments=payments))


def test_compaction_removes_expired_rows_from_current_files(archive, warehouse, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out.splitlines()

    backfill_silver(archive, warehouse, [PAYMENTS])
    run_cli("expire", "payments", "2024-01-01")
    assert run_cli("superseded") == []
    run_cli("compact", "silver_payments")
    assert [Path(folder).is_dir() for folder in run_cli("superseded")] == [True, True]
    assert collect_sorted(warehouse.read(silver_dataset(PAYMENTS)), "payment_id") == [
        (2,)
    ]
    assert f"silver/silver_payments: {silver_dataset(PAYMENTS).description}" in run_cli(
        "tables"
    )
    with pytest.raises(SystemExit, match="no table fact_claims"):
        run_cli("show", "fact_claims")


def test_file_validation_results_can_be_exported(spark, warehouse, tmp_path):
    landing = LandingFolder(str(tmp_path / "landing"))
    output_dir = str(tmp_path / "output")
    write_landing_files(landing, {"payments.csv": "payment_id,amount\n\n1,12,50\n"})
    main(["check-files", "--landing", landing.path, "--warehouse", warehouse.root])
    main(
        [
            "show",
            "malformed_lines",
            "--warehouse",
            warehouse.root,
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        ("payments.csv", 3, 2, 3, "1,12,50")
    ]


def test_query_reads_archive_tables_stored_as_parquet_directories(
    spark, archive, tmp_path
):
    archive_dir = str(tmp_path / "folders")
    output_dir = str(tmp_path / "output")
    archive.raw(PAYMENTS).repartition(2).write.parquet(
        f"{archive_dir}/raw_payments.parquet"
    )
    main(["query", "silver_payments", "--archive", archive_dir, "--output", output_dir])
    assert collect_sorted(
        spark.read.parquet(output_dir), "payment_id", "amount_clean"
    ) == [(1, 10), (2, 20)]
