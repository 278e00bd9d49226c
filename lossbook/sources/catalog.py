"""Register warehouse tables in the Spark catalog for SQL users and dashboards.

Each dataset is exposed as a view, ``<prefix>_<layer>.<name>``, backed by a uniquely named external
table in ``<prefix>_files`` over the files of the latest version. Sessions cache the file listing
of a table they have read but resolve views on every query, so all readers see each new load.
"""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossbook.session import run_concurrently
from lossbook.sources.table import DELETED, VERSION, Dataset, Table
from lossbook.sources.warehouse import Warehouse

_CLUSTERED_BY = "clustered_by"


def sql_name(prefix: str, dataset: Dataset) -> str:
    """Return the qualified name of a dataset's catalog view."""
    return f"{prefix}_{dataset.layer}.{dataset.name}"


def publish(
    warehouse: Warehouse, datasets: Iterable[Dataset] | None = None
) -> list[str]:
    """Create or replace a view over each dataset's current rows and return the view names.

    Without ``datasets``, all stored tables outside the operations layer are registered, as needed
    by a new session with no persistent catalog. Does nothing if there is no catalog prefix.
    """
    spark = warehouse.spark
    prefix = warehouse.catalog_prefix
    if not prefix:
        return []
    if not prefix.isidentifier():
        raise ValueError(f"{prefix!r} cannot be the start of a database name.")
    if datasets is None:
        stored_datasets = (table.dataset for table in warehouse.tables().values())
        datasets = (
            dataset for dataset in stored_datasets if dataset.layer != "operations"
        )
    tables = [warehouse.table(dataset) for dataset in datasets]
    for layer in {"files", *(table.dataset.layer for table in tables)}:
        location = _quote_sql_string(f"{warehouse.root}/catalog/{layer}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer} LOCATION {location}")
    run_concurrently(
        spark, (partial(_register_table, table, prefix) for table in tables)
    )
    return [sql_name(prefix, table.dataset) for table in tables]


def with_catalog_entry(df: DataFrame, table_name: str) -> DataFrame:
    """Add ``table_name``, ``description`` and ``clustered_by`` columns from catalog metadata."""
    entry = df.sparkSession.catalog.getTable(table_name)
    properties = dict(df.sparkSession.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    metadata = {
        "table_name": f"{entry.database}.{entry.name}",
        "description": entry.description,
        "clustered_by": properties.get(_CLUSTERED_BY) or None,
    }
    return df.withColumns(
        {column: lit(value).cast("string") for column, value in metadata.items()}
    )


def _register_table(table: Table, prefix: str) -> None:
    spark, dataset = table.spark, table.dataset
    path = f"{table.path}/{{{','.join(table.current_folders())}}}"
    file_table = f"{prefix}_files.{dataset.name}_at_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    schema = table.read().schema
    query = f"SELECT * FROM {file_table}"
    if table.pending_merges():
        query = _merge_on_read_sql(file_table, ", ".join(dataset.key))
        schema = schema.add(DELETED, "boolean").add(VERSION, "integer")
    existing_tables = _list_file_tables(spark, prefix, dataset)
    if file_table not in existing_tables:
        spark.catalog.createTable(
            file_table, path=path, source="parquet", schema=schema
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(prefix, dataset)} "
        f"COMMENT {_quote_sql_string(dataset.description)} "
        f"TBLPROPERTIES ({_CLUSTERED_BY} = {_quote_sql_string(','.join(dataset.cluster_by))}) AS {query}"
    )
    for stale_table in existing_tables - {file_table}:
        # Dropping a non-external table would delete its files.
        if spark.catalog.getTable(stale_table).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {stale_table}")


def _merge_on_read_sql(file_table: str, key_columns: str) -> str:
    """Build the SQL equivalent of ``Table.read``. Only merged rows have a non-null delete flag."""
    return f"""
        SELECT * EXCEPT ({DELETED}, {VERSION})
        FROM (SELECT * FROM {file_table} WHERE {DELETED} IS NULL) LEFT ANTI JOIN (
            SELECT struct({key_columns}) AS _key, {VERSION} AS _merged_in
            FROM {file_table} WHERE {DELETED} IS NOT NULL
        ) ON _key = struct({key_columns}) AND zeroifnull({VERSION}) < _merged_in
        UNION ALL
        SELECT * EXCEPT ({DELETED}, {VERSION}, _latest) FROM (
            SELECT *, max({VERSION}) OVER (PARTITION BY {key_columns}) AS _latest
            FROM {file_table} WHERE {DELETED} IS NOT NULL
        )
        WHERE {VERSION} = _latest AND NOT {DELETED}"""


def _list_file_tables(spark: SparkSession, prefix: str, dataset: Dataset) -> set[str]:
    rows = spark.sql(
        f"SHOW TABLES IN {prefix}_files LIKE '{dataset.name}_at_*'"
    ).collect()
    return {f"{prefix}_files.{row.tableName}" for row in rows}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
