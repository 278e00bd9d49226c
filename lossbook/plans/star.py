"""Star schema built from silver: three dimensions, the claims fact and the customer history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_part, lit

from lossbook.feeds import (
    CLAIMS,
    CUSTOMERS,
    POLICIES,
    VEHICLES,
    Feed,
    get_arrival_order_columns,
)
from lossbook.operators.joins import lookup_join, prune_to_keys
from lossbook.operators.versions import Versioning
from lossbook.plans.silver import (
    PROCESSED_AT,
    drop_lineage,
    silver_dataset,
    stream_silver,
)
from lossbook.sources.archive import Archive
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream, compute_scd2_changes


def _dimension_dataset(name: str, feed: Feed) -> Dataset:
    description = f"Dimension of {feed.name}, as silver first cleaned them."
    return Dataset("gold", name, description, key=(feed.key,), cluster_by=(feed.key,))


DIMENSIONS = {
    CUSTOMERS: _dimension_dataset("dim_customer", CUSTOMERS),
    POLICIES: _dimension_dataset("dim_policy", POLICIES),
    VEHICLES: _dimension_dataset("dim_vehicle", VEHICLES),
}

FACT_FEEDS = (CLAIMS, POLICIES, CUSTOMERS)
# Fact columns looked up from the customer, and from the policy and customer combined.
OWNER_ATTRIBUTES = ("risk_category", "customer_name", "city", "customer_state")
COVER_ATTRIBUTES = ("premium_amount", "policy_status", *OWNER_ATTRIBUTES)
FACT_CLAIMS = Dataset(
    "gold",
    "fact_claims",
    "One row per claim, with its calendar parts and the policy and customer known on arrival.",
    key=("claim_id",),
    cluster_by=("claim_status", "claim_year"),
)

CUSTOMER_ATTRIBUTES = tuple(field.name for field in CUSTOMERS.fields)
CUSTOMER_HISTORY = Dataset(
    "gold",
    "gold_customer_history_scd2",
    "Versions of each silver customer's name, address and rating, by processing time.",
    key=("customer_id", "valid_from"),
)
CUSTOMER_CHANGES = Dataset(
    "operations",
    "silver_customer_changes",
    "The changes behind gold_customer_history_scd2.",
    key=("customer_id",),
)
_VERSIONING = Versioning("customer_id", PROCESSED_AT, CUSTOMER_ATTRIBUTES)


def owner_attributes(customers: DataFrame) -> DataFrame:
    """Select silver customer attributes, renamed to match the fact schema."""
    return customers.select(
        "customer_id",
        "risk_category",
        col("name_clean").alias("customer_name"),
        col("city_clean").alias("city"),
        col("state_clean").alias("customer_state"),
    )


def policies_with_owners(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Join silver policies to their owners' attributes, using the fact table's column names."""
    renamed_df = policies.select(POLICIES.clean_columns).withColumnsRenamed(
        {"premium_amount_clean": "premium_amount", "status": "policy_status"}
    )
    return lookup_join(
        renamed_df, owner_attributes(customers), ["customer_id"], spread_by="policy_id"
    )


def enrich_claims(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build fact rows from silver claims, passing through any ``extra_columns`` of the claims.

    Attributes of an unmatched policy or customer are null. Customers are joined to policies first,
    so the claims, by far the largest side, are shuffled only once.
    """
    policy_lookup_df = policies_with_owners(policies, customers)
    date_parts = (
        part.alias(name) for name, part in _calendar_columns("claim_date_clean").items()
    )
    return lookup_join(
        claims, policy_lookup_df, ["policy_id"], spread_by="claim_id"
    ).select(
        *CLAIMS.ids,
        "customer_id",
        *(col(field.name).alias(field.raw) for field in CLAIMS.fields),
        *COVER_ATTRIBUTES,
        *date_parts,
        *extra_columns,
    )


def build_fact_from_archive(archive: Archive, *extra_columns: str) -> DataFrame:
    """Build the complete claims fact directly from the archive. See ``enrich_claims``."""
    return enrich_claims(*map(archive.silver, FACT_FEEDS), *extra_columns)


def enrich_from_silver(warehouse: Warehouse, claims: DataFrame) -> DataFrame:
    """Build fact rows from silver claims, using the current silver policies and customers."""
    policies = prune_to_keys(
        warehouse.read(silver_dataset(POLICIES)), claims, "policy_id"
    )
    customers = prune_to_keys(
        warehouse.read(silver_dataset(CUSTOMERS)), policies, "customer_id"
    )
    return enrich_claims(claims, policies, customers)


def with_arrival(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Add ``arrived_at`` to stored fact rows; it is null if the claim has expired from silver."""
    claims = warehouse.read(silver_dataset(CLAIMS)).select("claim_id", "arrived_at")
    return fact_df.join(prune_to_keys(claims, fact_df, "claim_id"), "claim_id", "left")


def update_dimension(warehouse: Warehouse, feed: Feed) -> None:
    """Append a feed's new silver rows to its dimension."""
    dimension = DIMENSIONS[feed]

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(dimension).append(drop_lineage(batch_df, feed), batch_id)

    drain_stream(
        stream_silver(warehouse, feed), warehouse.checkpoint(dimension), append_batch
    )


def update_fact(warehouse: Warehouse) -> None:
    """Enrich each new silver claim once and append it to the fact table."""

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_parts = _calendar_columns("claim_date").items()
        derived_columns = {
            name: part
            for name, part in date_parts
            if name not in FACT_CLAIMS.cluster_by
        }
        # Clustering samples its input first, but this does not rerun the join's shuffles.
        enriched_df = enrich_from_silver(warehouse, batch_df).drop(*derived_columns)
        warehouse.table(FACT_CLAIMS).append(enriched_df, batch_id, **derived_columns)

    claims_stream = stream_silver(warehouse, CLAIMS).select(
        *CLAIMS.clean_columns, "arrived_at"
    )
    drain_stream(claims_stream, warehouse.checkpoint(FACT_CLAIMS), enrich_batch)


def build_initial_versions(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows for silver customers with no previous version."""
    versions_df = _VERSIONING.versions(customers, get_arrival_order_columns(customers))
    return versions_df.withColumn(PROCESSED_AT, col("valid_from"))


def update_customer_history(warehouse: Warehouse) -> None:
    """Merge new silver customers into the SCD Type 2 history.

    Silver keeps only the earliest record per key, so each customer gets one version here. For
    history built from all received records, see ``lossbook.history.customers``.
    """
    change_log = warehouse.table(CUSTOMER_CHANGES)
    history_table = warehouse.table(CUSTOMER_HISTORY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = compute_scd2_changes(
            batch_df, batch_id, _VERSIONING, change_log, history_table
        )
        scd2_columns = (
            name for name in changes_df.columns if name not in CUSTOMERS.clean_columns
        )
        processed_at = col("valid_from").alias(PROCESSED_AT)
        history_table.merge(
            changes_df.select(*CUSTOMERS.clean_columns, processed_at, *scd2_columns),
            batch_id,
        )

    drain_stream(
        stream_silver(warehouse, CUSTOMERS),
        warehouse.checkpoint(CUSTOMER_HISTORY),
        merge_batch,
    )


def _calendar_columns(date_column: str) -> dict[str, Column]:
    parts = "year", "month", "quarter", "dayofweek"
    return {f"claim_{part}": date_part(lit(part), date_column) for part in parts}
