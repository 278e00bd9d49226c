"""Failure recovery tests for backlog processing, erasure and rollback, using synthetic data."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from lossbook.feeds import CLAIMS, LINEAGE_COLUMNS
from lossbook.plans.backfill import backfill_silver
from lossbook.plans.silver import cleaning_log_dataset, silver_dataset
from lossbook.sources.archive import Archive
from lossbook.sources.table import Table
from lossbook.streaming.batches import BATCH_ROWS
from tests.support import assert_matches_sql, collect_sorted, settings

FAULTY_FILES = {
    "a_claims.csv": "claim_id,policy_id\nCL2,PO6\nCL9,PO1\n",
    "a_customers.csv": "customer_id,name\nCU1,Wrong\n",
    "a_policies.csv": "policy_id,customer_id\nPO9,CU2\n",
}


@contextmanager
def stopped_after(table_name, writes=1):
    """Inject a failure after the given number of writes to a table and expect the job to raise it."""
    original_write, written_tables = Table._write, []

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        written_tables.append(table.dataset.name)
        if (
            table.dataset.name == table_name
            and written_tables.count(table_name) == writes
        ):
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


def test_batched_backfill_matches_sql_after_resuming_from_failure(
    spark, warehouse, small_archive
):
    archive = Archive(spark, small_archive)
    with settings(spark, {BATCH_ROWS: 800}), stopped_after("silver_claims", writes=2):
        backfill_silver(archive, warehouse, [CLAIMS])
    backfill_silver(archive, warehouse, [CLAIMS])
    silver_df = warehouse.read(silver_dataset(CLAIMS)).drop(*LINEAGE_COLUMNS)
    assert_matches_sql(silver_df, "silver_claims", small_archive)
    batch_sizes = [
        size
        for (size,) in collect_sorted(
            warehouse.read(cleaning_log_dataset(CLAIMS)), "rows_read"
        )
    ]
    assert (
        len(batch_sizes) > 3
        and max(batch_sizes) <= 800
        and sum(batch_sizes) == archive.raw(CLAIMS).count()
    )
