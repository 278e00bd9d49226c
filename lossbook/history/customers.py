"""SCD Type 2 customer history built from all deliveries, and point-in-time queries on it."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lossbook.feeds import CUSTOMERS, get_arrival_order_columns
from lossbook.functions.dates import ceil_to_utc_date, utc_midnight
from lossbook.operators.timelines import join_as_of_day
from lossbook.operators.versions import Versioning, is_valid_at
from lossbook.plans.bronze import stream_bronze
from lossbook.plans.silver import exclude_erased_customers
from lossbook.plans.star import CUSTOMER_ATTRIBUTES
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream, compute_scd2_changes

CUSTOMER_VERSIONS = Dataset(
    "history",
    "customer_versions",
    "Every name, address and rating that a customer has had, by time of delivery.",
    key=("customer_id", "valid_from"),
)
CHANGE_LOG = Dataset(
    "operations",
    "customer_changes",
    "The changes behind customer_versions.",
    cluster_by=("customer_id", "arrived_at"),
)
_VERSIONING = Versioning("customer_id", "arrived_at", CUSTOMER_ATTRIBUTES)


def customer_versions(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from cleaned deliveries, using the last row on arrival time ties."""
    return _VERSIONING.versions(deliveries, get_arrival_order_columns(deliveries))


def update_customer_versions(warehouse: Warehouse) -> None:
    """Merge new bronze customers into ``CUSTOMER_VERSIONS``."""
    change_log = warehouse.table(CHANGE_LOG)
    history = warehouse.table(CUSTOMER_VERSIONS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = exclude_erased_customers(warehouse, batch_df)
        history.merge(
            compute_scd2_changes(
                filtered_df, batch_id, _VERSIONING, change_log, history
            ),
            batch_id,
        )

    deliveries = CUSTOMERS.clean(stream_bronze(warehouse, CUSTOMERS))
    drain_stream(deliveries, warehouse.checkpoint(CUSTOMER_VERSIONS), merge_batch)


def join_customer_as_of_loss(fact_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each claim to its customer's state and risk category at the start of the loss date."""
    # Only versions valid at a UTC midnight can match; at most one starts per customer and day.
    timeline = (
        versions.withColumn("from_day", ceil_to_utc_date("valid_from"))
        .filter(is_valid_at(utc_midnight("from_day")))
        .select(
            "customer_id",
            "from_day",
            col("valid_from").alias("version_from"),
            col("state_clean").alias("state_at_loss"),
            col("risk_category").alias("risk_at_loss"),
        )
    )
    claim_columns = ["claim_id", "customer_id", "claim_date", "claim_amount"]
    claims = fact_df.select(*claim_columns, "risk_category")
    return join_as_of_day(
        claims, timeline, "customer_id", "claim_date", spread_by="claim_id"
    ).select(
        *claim_columns,
        "version_from",
        "state_at_loss",
        "risk_at_loss",
        (col("risk_at_loss") != col("risk_category")).alias("risk_differs"),
    )


def compute_risk_migration(
    versions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count customers by their risk categories at ``start`` and at ``end``.

    Customers with no version at ``start`` have a null ``risk_before``.
    """

    def get_snapshot(as_of: datetime, suffix: str) -> DataFrame:
        return versions.filter(is_valid_at(lit(as_of))).select(
            "customer_id",
            col("risk_category").alias(f"risk_{suffix}"),
            col("state_clean").alias(f"state_{suffix}"),
        )

    state_changed = col("state_before") != col("state_after")
    risk_before_window = Window.partitionBy("risk_before")
    return (
        get_snapshot(end, "after")
        .join(get_snapshot(start, "before"), "customer_id", "left")
        .groupBy("risk_before", "risk_after")
        .agg(
            count("*").alias("customers"), count_if(state_changed).alias("moved_state")
        )
        .withColumn(
            "share", col("customers") / F.sum("customers").over(risk_before_window)
        )
    )
