"""Helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lossbook import sql_definitions
from lossbook.feeds import FEEDS, Feed
from lossbook.functions.literals import create_literal_df
from lossbook.sources.landing import LandingFolder

# Make Spark plan small inputs the same way as large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _raw_schema(feed: Feed) -> pa.Schema:
    columns = {
        name: pa.int64() if name in feed.ids else pa.string()
        for name in feed.raw_columns
    }
    return pa.schema({**columns, "arrived_at": _TIMESTAMP_TYPE, "line_id": pa.int64()})


SCHEMAS = {
    **{feed.raw_table: _raw_schema(feed) for feed in FEEDS},
    "landing_files": pa.schema(
        {
            "file_path": pa.string(),
            "arrived_at": _TIMESTAMP_TYPE,
            "content": pa.string(),
        }
    ),
    "claim_audits": pa.schema(
        {"claim_id": pa.int64(), "audit_date": pa.date32(), "is_fraud": pa.bool_()}
    ),
    "group_members": pa.schema({"user_name": pa.string(), "group_name": pa.string()}),
    "erasure_requests": pa.schema(
        {"customer_id": pa.int64(), "requested_at": _TIMESTAMP_TYPE}
    ),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of archive table ``name``."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_archive(archive_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


def write_landing_files(landing: LandingFolder, files: Mapping[str, str]) -> None:
    """Write ``files``, a mapping of relative path to content, to a landing folder."""
    for name, content in files.items():
        path = Path(landing.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    return create_literal_df(spark, rows, schema).repartition(3)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the archive in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def sql_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition over the archive in ``data_dir`` and return its rows."""
    return run_sql(sql_definitions.build_statement(name), data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches its SQL definition: doubles to nine digits, other types exactly."""
    expected = run_sql(sql_definitions.build_statement(name), data_dir)
    actual = df.toArrow()
    for column in set(actual.column_names) - set(expected.column_names):
        assert column in (
            "ingestion_timestamp",
            "valid_from",
        ), f"{name}: unexpected {column}"
        assert actual[column].null_count == 0
        assert actual[column].equals(actual["ingestion_timestamp"])
    actual_rows = _sorted_rows(actual.select(expected.column_names))
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{name}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{name}: got {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(_TIMESTAMP_TYPE)
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    )
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
