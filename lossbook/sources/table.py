"""Parquet sinks that are safe to retry.

Parquet has no ``MERGE``, ``foreachBatch`` may replay a batch, and overwriting a folder loses data
if the job fails midway. Every write therefore goes to a new versioned subfolder of its table,

    <table>/<version>-<append|merge|replace>-<batch>-<attempt>/

and is committed once Spark writes the ``_SUCCESS`` marker. Files are never modified or deleted.
A table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index, zeroifnull
from pyspark.sql.types import StructType

from lossbook.operators.dedup import last_per_key
from lossbook.operators.skew import input_bytes
from lossbook.session import build_task_per_file_session
from lossbook.sources import filesystem

APPEND = "append"
MERGE = "merge"
REPLACE = "replace"
DELETED, VERSION = "_deleted", "_version"

KeyFilter = Callable[[DataFrame], DataFrame]

_MOST_PENDING_MERGES = 20
# Below this average file size, compacting the files is worth a shuffle.
_LEAST_KEPT_FILE_BYTES = 2**18
# Cleaning sorts all the rows that a task scans. Spark assigns files to tasks by compressed size
# and cannot split a row group, so a large write needs more files to spread its rows across tasks.
_BRONZE_ROWS_PER_FILE = 250_000
# Parquet v2 delta-encodes sorted IDs in almost no space. Join planning would then underestimate
# key tables from their size on disk, so only gold uses it.
_PARQUET_OPTIONS = {
    "bronze": {"compression": "zstd", "maxRecordsPerFile": _BRONZE_ROWS_PER_FILE},
    "silver": {"compression": "zstd"},
    "gold": {"compression": "zstd", "parquet.writer.version": "v2"},
}
_DEFINITION_FILE = "_definition.json"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FOLDER_NAME = re.compile(r"(\d+)-(append|merge|replace)-(?:batch(\d+)|manual)-\w+")


@dataclass(frozen=True)
class Dataset:
    """A table definition: its layer, name, description, key and clustering columns."""

    layer: str
    name: str
    description: str
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class _Write:
    folder: str
    version: int
    kind: str
    batch: int | None


class Table:
    """A versioned Parquet table that stores one dataset under ``path``.

    Writes with a streaming ``batch`` ID are skipped if that batch is already committed. Each write
    returns a scan of the written rows, so downstream steps do not recompute them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: Dataset,
        written_folders: set[str],
    ):
        self.spark = spark
        self.path = path
        self.dataset = dataset
        self._written = written_folders

    def append(
        self, rows: DataFrame, batch: int | None = None, **derived_columns: Column
    ) -> DataFrame:
        """Append rows with new keys. New columns extend the schema and are null in older rows.

        ``derived_columns`` are computed after clustering, so they are not shuffled.
        """
        rows = self._clustered(rows) if self.dataset.cluster_by else rows
        return self._write(
            rows.withColumns(derived_columns) if derived_columns else rows,
            APPEND,
            batch,
        )

    def merge(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert rows by key. A row with ``DELETED`` set to true deletes its key instead."""
        if DELETED not in rows.columns:
            if not self.version():
                return self.replace(rows, batch)
            rows = rows.withColumn(DELETED, lit(False))
        merged_df = self._write(self._clustered(rows), MERGE, batch)
        if self.pending_merges() >= _MOST_PENDING_MERGES:
            self.compact()
        return merged_df

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``. Readers see the old data until the write commits."""
        return self._write(self._clustered(rows), REPLACE, batch)

    def replace_from(
        self, source: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``transform`` applied to ``source``, which may be this table.

        ``transform`` must not shuffle rows or modify their clustering columns. If the source files
        already have this table's clustering, each file is rewritten individually.
        """
        rows = source.read()
        cluster_columns = self.dataset.cluster_by
        if (
            not cluster_columns
            or source.dataset.cluster_by[: len(cluster_columns)] != cluster_columns
            or source.pending_merges()
            or input_bytes(rows) < _LEAST_KEPT_FILE_BYTES * len(rows.inputFiles())
        ):
            return self.replace(transform(rows))
        per_file_df = Table(
            build_task_per_file_session(self.spark), source.path, source.dataset, set()
        ).read()
        return self._write(
            self._clustered(transform(per_file_df), in_ranges=True), REPLACE, None
        )

    def compact(self) -> None:
        """Rewrite all batches and merges into a single, globally clustered set of files."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._content(self._existing_writes())

    def read_before(
        self, batch: int, key_filter: KeyFilter | None = None
    ) -> DataFrame | None:
        """Read the snapshot before ``batch``, even on replay; ``None`` if the table did not exist.

        ``key_filter`` selects rows by key. It is applied to the file scans before merges are
        resolved, so only the selected rows are shuffled.
        """
        writes = self._writes()
        committed_batches = [write.batch for write in writes]
        if batch in committed_batches:
            writes = writes[: committed_batches.index(batch)]
        return self._content(writes, key_filter) if writes else None

    def read_appended(self, after_version: int) -> DataFrame:
        """Read the rows appended after table version ``after_version``."""
        writes = self._existing_writes()
        new_appends = [
            write
            for write in writes
            if write.kind == APPEND and write.version > after_version
        ]
        return self._scan(new_appends, self._schema(writes[-1]))

    def read_stream(
        self, after_version: int = 0, files_may_expire: bool = False
    ) -> DataFrame:
        """Read appended rows as a stream, ignoring updates and deletes.

        A file deleted before it is read causes an error, unless ``files_may_expire`` is set.
        """
        writes = self._existing_writes()
        rows = (
            self.spark.readStream.schema(self._schema(writes[-1]))
            .options(ignoreMissingFiles=files_may_expire, maxFileAge="36500d")
            .parquet(f"{self.path}/*-{APPEND}-*")
        )
        if after_version:
            relative_path = substring_index("_metadata.file_path", "/", -2)
            rows = rows.filter(relative_path >= f"{after_version + 1:08d}")
        for uncommitted_write in set(self._find(f"*-{APPEND}-*")) - set(writes):
            if uncommitted_write.version > writes[-1].version:
                raise RuntimeError(
                    f"Finish loading {self.dataset.name} before streaming from it."
                )
            rows = rows.filter(
                ~col("_metadata.file_path").contains(uncommitted_write.folder)
            )
        return rows

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist yet."""
        return max((write.version for write in self._writes()), default=0)

    def pending_merges(self) -> int:
        """Return the number of merges that ``read`` must apply until the next ``compact``."""
        return sum(write.kind == MERGE for write in _since_last_replace(self._writes()))

    def stored_dataset(self) -> Dataset:
        """Return the dataset with the description, key and clustering saved by the latest write."""
        definition = self._definition(self._existing_writes()[-1])
        layout = tuple(definition["key"]), tuple(definition["cluster_by"])
        return Dataset(
            self.dataset.layer, self.dataset.name, definition["description"], *layout
        )

    def current_folders(self) -> list[str]:
        """List the subfolders that make up the current snapshot."""
        return [write.folder for write in _since_last_replace(self._existing_writes())]

    def superseded_folders(self) -> list[str]:
        """List obsolete subfolders, which retention may expire once streams have read them."""
        active_folders = self.current_folders()
        version = self.version()
        candidate_folders = (
            write.folder for write in self._find("*") if write.version <= version
        )
        return [folder for folder in candidate_folders if folder not in active_folders]

    def _write(self, rows: DataFrame, kind: str, batch: int | None) -> DataFrame:
        writes = self._writes()
        if batch is not None:
            last_batch_write = next(
                (write for write in reversed(writes) if write.batch is not None), None
            )
            if last_batch_write and last_batch_write.batch == batch:
                return self._scan([last_batch_write], self._schema(last_batch_write))
            if last_batch_write and last_batch_write.batch > batch:
                raise RuntimeError(
                    f"{self.dataset.name} is ahead of its stream's checkpoint."
                )

        base_schema = (
            self._schema(writes[-1]) if writes and kind != REPLACE else StructType()
        )
        new_fields = [
            field
            for field in rows.schema
            if field.name not in (*base_schema.names, DELETED)
        ]
        schema = StructType(base_schema.fields + new_fields).toNullable()
        definition = {
            "description": self.dataset.description,
            "key": self.dataset.key,
            "cluster_by": self.dataset.cluster_by,
            "schema": schema.jsonValue(),
        }

        version = writes[-1].version + 1 if writes else 1
        batch_label = "manual" if batch is None else f"batch{batch}"
        folder_name = f"{version:08d}-{kind}-{batch_label}-{uuid.uuid4().hex[:12]}"
        output_path = f"{self.path}/{folder_name}"
        # A merge supersedes only older rows, so a key that it deleted can be appended again.
        if kind == MERGE or (
            kind == APPEND and any(write.kind == MERGE for write in writes)
        ):
            rows = rows.withColumn(VERSION, lit(version))
        filesystem.write_text(
            self.spark, f"{output_path}/{_DEFINITION_FILE}", json.dumps(definition)
        )
        self._written.add(output_path)
        writer = rows.write.options(**_PARQUET_OPTIONS.get(self.dataset.layer, {}))
        writer.option(_MARK_SUCCESS, True).mode("append").parquet(output_path)
        return self._scan([_Write(folder_name, version, kind, batch)], schema)

    def _clustered(self, rows: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Range-partition and sort by the clustering columns, then by key to split large groups.

        Without clustering columns, rows are only sorted within partitions, so key range filters
        can skip row groups. The same applies if they are already range-partitioned (``in_ranges``).
        """
        key_columns = (name for name in self.dataset.key if name in rows.columns)
        sort_columns = dict.fromkeys([*self.dataset.cluster_by, *key_columns])
        if self.dataset.cluster_by and not in_ranges:
            rows = rows.repartitionByRange(*sort_columns)
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows

    def _content(
        self, writes: list[_Write], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        key_filter = key_filter or (lambda rows: rows)
        schema = self._schema(writes[-1])
        writes = _since_last_replace(writes)
        base_writes = [write for write in writes if write.kind != MERGE]
        merge_writes = [write for write in writes if write.kind == MERGE]
        if not merge_writes:
            return key_filter(self._scan(base_writes, schema))
        key_columns = list(self.dataset.key)
        merge_schema = (
            StructType(list(schema)).add(DELETED, "boolean").add(VERSION, "integer")
        )
        base_df, changes_df = (
            key_filter(self._scan(group, merge_schema))
            for group in (base_writes, merge_writes)
        )
        latest_df = (
            last_per_key(changes_df, key_columns, [VERSION])
            if len(merge_writes) > 1
            else changes_df
        )
        join_conditions = [
            col(f"old.{name}") == col(f"new.{name}") for name in key_columns
        ]
        join_conditions.append(zeroifnull(f"old.{VERSION}") < col(f"new.{VERSION}"))
        unchanged_df = base_df.alias("old").join(
            changes_df.alias("new"), join_conditions, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.filter(~col(DELETED))).select(
            schema.names
        )

    def _scan(self, writes: list[_Write], schema: StructType) -> DataFrame:
        folders = [f"{self.path}/{write.folder}" for write in writes]
        return self.spark.read.schema(schema).parquet(*folders)

    def _schema(self, write: _Write) -> StructType:
        return StructType.fromJson(self._definition(write)["schema"])

    def _definition(self, write: _Write) -> dict:
        path = f"{self.path}/{write.folder}/{_DEFINITION_FILE}"
        return json.loads(filesystem.read_text(self.spark, path))

    def _existing_writes(self) -> list[_Write]:
        writes = self._writes()
        if not writes:
            raise FileNotFoundError(
                f"{self.dataset.name} has not been built in {self.path}."
            )
        return writes

    def _writes(self) -> list[_Write]:
        return self._find("*/_SUCCESS")

    def _find(self, pattern: str) -> list[_Write]:
        paths = filesystem.glob(self.spark, f"{self.path}/{pattern}")
        folder_names = sorted(
            path.removesuffix("/_SUCCESS").rpartition("/")[2] for path in paths
        )
        return [
            _Write(
                match[0], int(match[1]), match[2], int(match[3]) if match[3] else None
            )
            for match in map(_FOLDER_NAME.fullmatch, folder_names)
            if match
        ]


def compute_changes(
    desired_df: DataFrame, current_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return ``Table.merge`` upserts and deletes that turn ``current_df`` into ``desired_df``."""
    value_struct = struct(
        *(name for name in desired_df.columns if name not in key_columns)
    )
    new_df = desired_df.select(*key_columns, value_struct.alias("new"))
    old_df = current_df.select(*key_columns, value_struct.alias("old"))
    return (
        new_df.join(old_df, list(key_columns), "full")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(*key_columns, "new.*", col("new").isNull().alias(DELETED))
    )


def _since_last_replace(writes: list[_Write]) -> list[_Write]:
    start = max(
        (index for index, write in enumerate(writes) if write.kind == REPLACE),
        default=0,
    )
    return writes[start:]
