"""Tests for table storage: retries, failures, merges and streaming reads."""

import shutil
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from lossbook.sources.catalog import publish
from lossbook.sources.table import DELETED, Dataset, compute_changes
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream
from tests.support import make_df, collect_sorted

THINGS = Dataset("silver", "things", "Things by id.", key=("id",))
STREAM_SINK = Dataset("gold", "copied_things", "What a stream of things gave.")


@pytest.fixture
def table(warehouse):
    return warehouse.table(THINGS)


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, rows, "id int, value string")


def collect_streamed_rows(warehouse):
    stream = warehouse.table(THINGS).read_stream()
    drain_stream(
        stream, warehouse.checkpoint(STREAM_SINK), warehouse.table(STREAM_SINK).append
    )
    return collect_sorted(warehouse.read(STREAM_SINK))


def test_append_is_idempotent_on_batch_replay(table, things):
    table.append(things((1, "a")), batch=1)
    table.append(things((2, "b")), batch=2)
    assert collect_sorted(table.append(things((2, "computed again")), batch=2)) == [
        (2, "b")
    ]
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted(table.read_before(2)) == [(1, "a")]
    assert table.read_before(1) is None


def test_append_rejects_stale_batch_id_after_checkpoint_loss(table, things):
    table.append(things((1, "a")), batch=5)
    with pytest.raises(RuntimeError, match="ahead of"):
        table.append(things((2, "b")), batch=1)


def test_append_evolves_schema_with_new_columns(table, things):
    table.append(things((1, "a")))
    table.append(things((2, "b")).withColumnRenamed("value", "note"))
    assert collect_sorted(table.read()) == [(1, "a", None), (2, None, "b")]


def test_failed_replace_preserves_existing_rows(spark, table, things):
    table.replace(things((1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).withColumn("value", raise_error("lost").cast("string"))
        )
    assert collect_sorted(table.read()) == [(1, "old")]
    table.replace(things((1, "new")))
    assert collect_sorted(table.read()) == [(1, "new")]


def test_merge_inserts_updates_and_deletes_rows(table, things):
    table.merge(things((1, "a"), (2, "b"), (3, None)))
    table.merge(things((2, "changed"), (4, "d")))
    expected_df = things((2, None), (3, None), (5, "e"))
    changes_df = compute_changes(expected_df, table.read(), THINGS.key)
    assert collect_sorted(changes_df, "id", DELETED) == [
        (1, True),
        (2, False),
        (4, True),
        (5, False),
    ]
    table.merge(changes_df)
    assert collect_sorted(table.read()) == collect_sorted(expected_df)


def test_deleted_key_can_be_reinserted_and_updated(table, things):
    table.append(things((1, "a"), (2, "b")))
    table.merge(things((1, None), (2, None)).withColumn(DELETED, lit(True)))
    table.append(things((1, "again"), (2, "again")))
    table.merge(things((2, "changed")))
    assert collect_sorted(table.read()) == [(1, "again"), (2, "changed")]


def test_merges_are_auto_compacted_and_remain_replayable(table, things, monkeypatch):
    monkeypatch.setattr("lossbook.sources.table._MOST_PENDING_MERGES", 2)
    for batch_id in (1, 2, 3, 3):
        table.merge(things((0, f"v{batch_id}"), (batch_id, "x")), batch_id)
    assert table.pending_merges() == 0
    assert collect_sorted(table.read_before(3)) == [(0, "v2"), (1, "x"), (2, "x")]
    assert collect_sorted(table.read()) == [(0, "v3"), (1, "x"), (2, "x"), (3, "x")]


def test_superseded_folders_can_be_expired(table, things):
    table.append(things((1, "a")))
    table.merge(things((1, "b")))
    assert table.superseded_folders() == []
    table.compact()
    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(Path(table.path, folder))
    assert collect_sorted(table.read()) == [(1, "b")]


def test_stream_reads_appends_and_ignores_updates_deletes_and_compaction(
    warehouse, table, things
):
    table.append(things((1, "a"), (2, "b")))
    assert collect_streamed_rows(warehouse) == [(1, "a"), (2, "b")]
    table.merge(things((1, "changed"), (2, None)).withColumn(DELETED, col("id") == 2))
    table.compact()
    table.append(things((3, "c")))
    assert collect_streamed_rows(warehouse) == [(1, "a"), (2, "b"), (3, "c")]
    assert collect_sorted(table.read()) == [(1, "changed"), (3, "c")]


def test_stream_rejects_partially_committed_batch(warehouse, table, things):
    table.append(things((1, "a")), batch=1)
    table.append(things((2, "b")), batch=2)
    Path(table.path, table.current_folders()[-1], "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="Finish loading"):
        table.read_stream()
    table.append(things((2, "b")), batch=2)
    assert collect_streamed_rows(warehouse) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("files_may_expire", [False, True])
def test_stream_fails_on_missing_file_unless_expiry_is_allowed(
    warehouse, table, things, files_may_expire
):
    table.append(things((1, "a")))

    def delete_source_files_and_write_batch(batch_df, batch_id):
        for file in Path(table.path).glob("*/*.parquet"):
            file.unlink()
        warehouse.table(STREAM_SINK).append(batch_df, batch_id)

    stream = table.read_stream(files_may_expire=files_may_expire)
    with (
        nullcontext()
        if files_may_expire
        else pytest.raises(PySparkException, match="NOT_EXIST")
    ):
        drain_stream(
            stream,
            warehouse.checkpoint(STREAM_SINK),
            delete_source_files_and_write_batch,
        )


def test_published_table_reflects_merges_on_composite_key(spark, tmp_path, things):
    warehouse = Warehouse(spark, str(tmp_path / "it's"), "merged")
    table = warehouse.table(
        Dataset("silver", "pairs", "Bo's pairs.", key=("id", "value"))
    )
    table.merge(things((1, "a"), (1, "b"), (2, "a")))
    for deleted_value in ("a", "c"):
        table.merge(
            things((1, "a"), (3, "c")).withColumn(
                DELETED, col("value") == deleted_value
            )
        )
        (table_name,) = publish(warehouse)
        assert collect_sorted(spark.table(table_name)) == collect_sorted(table.read())
    assert spark.catalog.getTable(table_name).description == "Bo's pairs."
    assert len(spark.catalog.listTables("merged_files")) == 1


def test_purge_only_deletes_data_written_by_same_instance(
    spark, warehouse, table, things
):
    table.replace(things((1, "from an earlier job")))
    new_warehouse = Warehouse(spark, warehouse.root)
    for value in ("superseded", "current"):
        new_warehouse.table(THINGS).replace(things((1, value)))
    (retained_path,) = new_warehouse.purge(THINGS)
    assert collect_sorted(spark.read.parquet(retained_path)) == [
        (1, "from an earlier job")
    ]
    assert len(list(Path(table.path).iterdir())) == 2
    assert collect_sorted(table.read()) == [(1, "current")]


def test_warehouse_discovers_tables_and_metadata(warehouse, table, things):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(things())
    assert {name: tbl.dataset for name, tbl in warehouse.tables().items()} == {
        "things": THINGS
    }
