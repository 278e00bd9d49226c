"""Warehouse layout: one directory per layer, one subdirectory per dataset, and checkpoints."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossbook.session import run_concurrently
from lossbook.sources import filesystem
from lossbook.sources.scratch import new_scratch_folder
from lossbook.sources.table import Dataset, Table


@dataclass(frozen=True)
class Warehouse:
    """All stored tables and checkpoints under ``root``, which may be any Hadoop URI.

    If ``catalog_prefix`` is set, every load keeps its tables queryable by name in SQL.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_folder(spark, "warehouse"), catalog_prefix)

    def table(self, dataset: Dataset) -> Table:
        """Return the table for ``dataset``, whether or not it exists yet."""
        path = f"{self.root}/{dataset.layer}/{dataset.name}"
        return Table(self.spark, path, dataset, self._written)

    def named(self, name: str) -> Table:
        """Look up an existing table by name."""
        if name not in (tables := self.tables(name)):
            raise FileNotFoundError(f"There is no table {name} in {self.root}.")
        return tables[name]

    def tables(self, pattern: str = "*") -> dict[str, Table]:
        """Return the existing tables whose names match a glob, using their stored definitions."""
        markers = filesystem.glob(self.spark, f"{self.root}/*/{pattern}/*/_SUCCESS")
        locations = sorted({tuple(marker.split("/")[-4:-2]) for marker in markers})
        tables = (
            self.table(Dataset(layer, name, description=""))
            for layer, name in locations
        )
        return {
            table.dataset.name: self.table(table.stored_dataset()) for table in tables
        }

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the current rows of ``dataset``."""
        return self.table(dataset).read()

    def append_together(self, outputs: Mapping[Dataset, DataFrame], batch: int) -> None:
        """Append one batch to several independent tables concurrently."""
        appends = (
            partial(self.table(dataset).append, df, batch)
            for dataset, df in outputs.items()
        )
        run_concurrently(self.spark, appends)

    def checkpoint(self, dataset: Dataset) -> str:
        """Return the checkpoint location of the stream that writes ``dataset``."""
        return f"{self.root}/checkpoints/{dataset.name}"

    @contextmanager
    def run(self, job: str) -> Iterator[int]:
        """Yield the 1-based run number for ``job``. A failed run resumes with the same number."""
        run_number = self.finished_runs(job) + 1
        yield run_number
        filesystem.write_text(self.spark, f"{self.root}/runs/{job}/{run_number}", "")

    def finished_runs(self, job: str) -> int:
        """Return the number of completed runs of ``job``."""
        return len(filesystem.glob(self.spark, f"{self.root}/runs/{job}/[0-9]*"))

    def purge(self, dataset: Dataset) -> list[str]:
        """Delete the superseded folders written by this instance and return the remaining ones.

        Output from earlier jobs is never deleted here; that is left to the storage owner.
        """
        table = self.table(dataset)
        folders = {f"{table.path}/{name}" for name in table.superseded_folders()}
        for folder in folders & self._written:
            filesystem.remove_folder(self.spark, folder)
        return sorted(folders - self._written)
