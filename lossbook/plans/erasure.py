"""Erase customers' personal data on request, from silver and downstream tables.

Their claims and policies are retained. Bronze keeps the raw files as delivered, and silver blocks
later records for erased customers. Each erasure rewrites the tables in full, so process requests
in batches.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from lossbook.feeds import CUSTOMERS
from lossbook.functions.money import total
from lossbook.history.customers import (
    CHANGE_LOG,
    CUSTOMER_VERSIONS,
    update_customer_versions,
)
from lossbook.operators.joins import lookup_join, union_all, anti_join
from lossbook.operators.skew import is_broadcastable
from lossbook.plans import star
from lossbook.plans.gold import refresh_views
from lossbook.plans.silver import (
    BLOCKED_DELIVERIES,
    ERASED_CUSTOMERS,
    run_silver,
    silver_dataset,
)
from lossbook.plans.views import FACT_SNAPSHOT, HIGH_RISK_CUSTOMERS, MASKED_CUSTOMERS
from lossbook.session import run_concurrently
from lossbook.sources.catalog import publish
from lossbook.sources.table import Dataset, Table
from lossbook.sources.warehouse import Warehouse

CUSTOMER_TABLES = (
    silver_dataset(CUSTOMERS),
    star.DIMENSIONS[CUSTOMERS],
    star.CUSTOMER_HISTORY,
    CUSTOMER_VERSIONS,
)
_CHANGE_LOGS = (star.CUSTOMER_CHANGES, CHANGE_LOG)
_VIEWS = (FACT_SNAPSHOT, MASKED_CUSTOMERS, HIGH_RISK_CUSTOMERS)


def erase_customers(warehouse: Warehouse, requests_df: DataFrame) -> list[str]:
    """Erase each ``customer_id`` in ``requests_df``. Retry the same call to resume after a failure.

    Returns the superseded folders that still hold erased data because earlier jobs wrote them (see
    ``Warehouse.purge``). The erasure is complete once they are deleted; no stream depends on them.
    """
    spark = warehouse.spark
    _drain_streams(warehouse)
    with warehouse.run("erasure") as erasure_no:
        ids = _record(warehouse, requests_df, erasure_no)
        delete_jobs = [
            partial(_delete_customer_rows, warehouse, dataset, ids)
            for dataset in CUSTOMER_TABLES + _CHANGE_LOGS
        ]
        run_concurrently(spark, [partial(_redact_fact, warehouse, ids), *delete_jobs])
        refresh_views(warehouse, _VIEWS)
        publish(warehouse, [*CUSTOMER_TABLES, star.FACT_CLAIMS, *_VIEWS])
        rewritten_datasets = *CUSTOMER_TABLES, *_CHANGE_LOGS, star.FACT_CLAIMS, *_VIEWS
        return [
            folder
            for dataset in rewritten_datasets
            for folder in warehouse.purge(dataset)
        ]


def erasure_report(warehouse: Warehouse) -> DataFrame:
    """Count the deleted, redacted, blocked and remaining rows of each erased or stored customer."""
    has_name = isnotnull("customer_name")
    fact_count_cols = lit(1).alias("fact_rows"), _int_flag(has_name, "named_fact_rows")
    blocked_table = warehouse.table(BLOCKED_DELIVERIES)
    dfs = [
        warehouse.read(ERASED_CUSTOMERS).withColumn("deliveries_blocked", lit(0)),
        _read_customer_ids(warehouse).withColumn("rows_left", lit(1)),
        warehouse.read(star.FACT_CLAIMS)
        .select("customer_id", *fact_count_cols)
        .dropna(),
        *([blocked_table.read()] if blocked_table.version() else []),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    count_cols = combined_df.drop("customer_id", "erasure_no").columns
    return combined_df.groupBy("customer_id").agg(
        F.max("erasure_no").alias("erased_after_run"),
        *(total(name).alias(name) for name in count_cols)
    )


def _drain_streams(warehouse: Warehouse) -> None:
    """Process each stream's backlog first, because streams do not pick up the rewritten files."""
    run_silver(warehouse, star.FACT_FEEDS)
    stream_jobs = [
        partial(star.update_dimension, warehouse, CUSTOMERS),
        partial(star.update_customer_history, warehouse),
        partial(update_customer_versions, warehouse),
        partial(star.update_fact, warehouse),
    ]
    run_concurrently(warehouse.spark, stream_jobs)


def _record(warehouse: Warehouse, requests_df: DataFrame, erasure_no: int) -> DataFrame:
    """Log the new ids with their affected row counts, and return all erased ids to date."""
    erasure_log = warehouse.table(ERASED_CUSTOMERS)
    fact_df = warehouse.read(star.FACT_CLAIMS)
    requested_ids_df = requests_df.select(
        col("customer_id").cast(fact_df.schema["customer_id"].dataType)
    )
    existing_df = erasure_log.read() if erasure_log.version() else None
    new_ids_df = anti_join(
        requested_ids_df.dropna().distinct(), existing_df, "customer_id"
    )
    has_pii = coalesce(*star.OWNER_ATTRIBUTES).isNotNull()
    flags_df = (
        _read_customer_ids(warehouse)
        .withColumns({"rows_deleted": lit(1), "facts_blanked": lit(0)})
        .union(
            fact_df.select("customer_id", lit(0), _int_flag(has_pii, "facts_blanked"))
        )
    )
    if is_broadcastable(requested_ids_df):
        flags_df = lookup_join(
            flags_df, requested_ids_df.distinct(), ["customer_id"], None, "left_semi"
        )
    sums = (F.sum(name).alias(name) for name in ("rows_deleted", "facts_blanked"))
    counts_df = flags_df.groupBy("customer_id").agg(*sums)
    new_erasures_df = new_ids_df.withColumn("erasure_no", lit(erasure_no))
    erasure_log.append(new_erasures_df.join(counts_df, "customer_id", "left").fillna(0))
    return erasure_log.read().select("customer_id")


def _delete_customer_rows(
    warehouse: Warehouse, dataset: Dataset, ids: DataFrame
) -> None:
    def drop_erased_customers(df: DataFrame) -> DataFrame:
        spread_by = next(
            (name for name in ("line_id", "valid_from") if name in df.columns), None
        )
        return lookup_join(df, ids, ["customer_id"], spread_by, "left_anti")

    _rewrite_table(warehouse.table(dataset), ids, drop_erased_customers)


def _redact_fact(warehouse: Warehouse, ids: DataFrame) -> None:
    def redact(df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(
            df, ids.withColumn("erased", lit(True)), ["customer_id"], "claim_id"
        )
        redacted_cols = {
            name: when(isnull("erased"), col(name)) for name in star.OWNER_ATTRIBUTES
        }
        return flagged_df.withColumns(redacted_cols).select(df.columns)

    _rewrite_table(warehouse.table(star.FACT_CLAIMS), ids, redact)


def _rewrite_table(
    table: Table, ids: DataFrame, erase: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``erase``. A broadcast join preserves the files' key ranges; a shuffle does not."""
    if is_broadcastable(ids):
        table.replace_from(table, erase)
    else:
        table.replace(erase(table.read()))


def _read_customer_ids(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(dataset).select("customer_id") for dataset in CUSTOMER_TABLES
    )


def _int_flag(condition: Column, name: str) -> Column:
    return condition.cast("int").alias(name)
