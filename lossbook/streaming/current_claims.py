"""Each claim's current state, and live totals per status. Silver keeps only the first state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lossbook.feeds import CLAIMS, get_arrival_order_columns
from lossbook.functions.money import CLAIM_TOTAL_TYPE, total
from lossbook.operators.dedup import last_per_key
from lossbook.operators.joins import semi_join_filter, prune_to_keys
from lossbook.plans.bronze import stream_bronze
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import accumulate_totals, drain_stream

CURRENT_CLAIMS = Dataset(
    "monitors",
    "current_claims",
    "Each claim's latest delivery, and how often and when it was delivered.",
    key=("claim_id",),
)
STATUS_TOTALS = Dataset(
    "monitors",
    "current_status_totals",
    "Number and amount of claims by their latest status; 0 for a status that all have left.",
    key=("claim_status",),
)
_CLAIM_LINES = Dataset(
    "operations",
    "claim_lines",
    "Every line that current_claims has counted.",
    cluster_by=("claim_id", "line_id"),
)
_COUNTED_CLAIMS = Dataset(
    "operations",
    "counted_claims",
    "The status and amount with which each claim stands in current_status_totals.",
    key=("claim_id",),
)


def update_current_claims(warehouse: Warehouse) -> None:
    """Upsert new bronze claims into ``CURRENT_CLAIMS``.

    Redelivered lines are deduplicated within and across batches, and a late-arriving older line
    never overwrites a newer one.
    """
    current_table = warehouse.table(CURRENT_CLAIMS)
    lines_table = warehouse.table(_CLAIM_LINES)

    def upsert_batch(raw: DataFrame, batch_id: int) -> None:
        order_cols = get_arrival_order_columns(raw)
        dedup_key = ["claim_id", *order_cols]
        lines, seen_lines = CLAIMS.clean(raw).distinct(), lines_table.read_before(
            batch_id
        )
        if seen_lines is not None:
            lines = lines.join(
                prune_to_keys(seen_lines.select(dedup_key), raw, "claim_id"),
                dedup_key,
                "left_anti",
            )
        lines = lines_table.append(lines, batch_id)

        states = lines.withColumns(
            {
                "deliveries": lit(1),
                "first_arrived_at": col("arrived_at"),
                "last_arrived_at": col("arrived_at"),
            }
        )
        if (
            existing := current_table.read_before(
                batch_id, semi_join_filter(lines, "claim_id")
            )
        ) is not None:
            states = states.unionByName(existing)
        latest = F.max(struct(*order_cols, *CLAIMS.clean_columns[1:]))
        updates = states.groupBy("claim_id").agg(
            *(latest[name].alias(name) for name in lines.columns if name != "claim_id"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        current_table.merge(updates, batch_id)

    drain_stream(
        stream_bronze(warehouse, CLAIMS),
        warehouse.checkpoint(CURRENT_CLAIMS),
        upsert_batch,
    )


def update_status_totals(warehouse: Warehouse) -> None:
    """Update the per-status totals in ``STATUS_TOTALS`` from new bronze claims.

    Each batch retracts its claims' previous values and adds the latest, with no full recompute.
    """
    state_table = warehouse.table(_COUNTED_CLAIMS)

    def to_deltas(claims: DataFrame, sign: int) -> DataFrame:
        return claims.select(
            "claim_status",
            lit(sign).alias("total_claims"),
            (col("claim_amount_clean") * sign).alias("total_claim_amount"),
        )

    def process_batch(raw: DataFrame, batch_id: int) -> None:
        order_cols = get_arrival_order_columns(raw)
        incoming = CLAIMS.clean(raw).select(
            "claim_id", "claim_status", "claim_amount_clean", *order_cols
        )
        existing = state_table.read_before(
            batch_id, semi_join_filter(incoming, "claim_id")
        )
        previous = incoming.limit(0) if existing is None else existing
        latest = state_table.merge(
            last_per_key(incoming.union(previous), ["claim_id"], order_cols), batch_id
        )
        accumulate_totals(
            warehouse.table(STATUS_TOTALS),
            to_deltas(latest, 1).union(to_deltas(previous, -1)),
            batch_id,
            total("total_claims").alias("total_claims"),
            total("total_claim_amount", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
        )

    drain_stream(
        stream_bronze(warehouse, CLAIMS),
        warehouse.checkpoint(STATUS_TOTALS),
        process_batch,
    )
