"""Emit one alert per policy when its cumulative claim amount first exceeds its premium."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from lossbook.feeds import CLAIMS, POLICIES, get_arrival_order_columns
from lossbook.functions.money import CLAIM_TOTAL_TYPE, total
from lossbook.operators.dedup import first_per_key
from lossbook.operators.joins import semi_join_filter, prune_to_keys, anti_join
from lossbook.operators.sequences import running_totals
from lossbook.plans.silver import silver_dataset, stream_silver
from lossbook.session import run_concurrently
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

ALERTS = Dataset(
    "monitors",
    "premium_breach_alerts",
    "The claim at which a policy's running total first exceeded its premium.",
    key=("policy_id",),
)
_RUNNING_TOTALS = Dataset(
    "operations",
    "policy_running_totals",
    "Each policy's claims so far.",
    key=("policy_id",),
)


def update_premium_alerts(warehouse: Warehouse) -> None:
    """Add new silver claims to their policies' running totals, and append any new alerts."""
    alerts_table = warehouse.table(ALERTS)
    totals_table = warehouse.table(_RUNNING_TOTALS)
    agg_exprs = (
        total("claims_so_far").alias("claims_so_far"),
        total("amount_so_far", CLAIM_TOTAL_TYPE).alias("amount_so_far"),
    )

    def process_batch(claims: DataFrame, batch_id: int) -> None:
        deltas = claims.select(
            "policy_id",
            lit(1).alias("claims_so_far"),
            col("claim_amount_clean").alias("amount_so_far"),
        )
        existing = totals_table.read_before(
            batch_id, semi_join_filter(claims, "policy_id")
        )
        prior_totals = deltas.limit(0) if existing is None else existing
        updated_totals = deltas.union(prior_totals).groupBy("policy_id").agg(*agg_exprs)
        policies = prune_to_keys(
            warehouse.read(silver_dataset(POLICIES)), claims, "policy_id"
        )
        unalerted_policies = anti_join(
            policies, alerts_table.read_before(batch_id), "policy_id"
        )
        writes = [
            lambda: alerts_table.append(
                find_first_breaches(claims, unalerted_policies, prior_totals), batch_id
            ),
            lambda: totals_table.merge(updated_totals, batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    claims = stream_silver(warehouse, CLAIMS)
    claims = claims.select(
        "claim_id",
        "policy_id",
        "claim_amount_clean",
        *get_arrival_order_columns(claims)
    )
    drain_stream(claims, warehouse.checkpoint(ALERTS), process_batch)


def find_first_breaches(
    claims: DataFrame, policies: DataFrame, prior_totals: DataFrame
) -> DataFrame:
    """For each policy with a positive premium, return the first claim to push its total above it.

    ``prior_totals`` holds ``claims_so_far`` and ``amount_so_far`` for policies with earlier claims.
    """
    order_cols = get_arrival_order_columns(claims)
    initial_state = (
        policies.filter(col("premium_amount_clean") > 0)
        .join(prior_totals, "policy_id", "left")
        .select(
            "policy_id",
            zeroifnull("claims_so_far").alias("claims_so_far"),
            zeroifnull("amount_so_far").alias("amount_so_far"),
            col("premium_amount_clean").alias("premium_amount"),
        )
    )
    increments = {"claims_so_far": lit(1), "amount_so_far": col("claim_amount_clean")}
    cumulative = running_totals(
        claims, initial_state, "policy_id", order_cols, increments
    )
    breaches = cumulative.filter(col("amount_so_far") > col("premium_amount"))
    return first_per_key(breaches, ["policy_id"], order_cols).select(
        "policy_id",
        "claim_id",
        col("arrived_at").alias("alerted_at"),
        "claims_so_far",
        col("amount_so_far").cast(CLAIM_TOTAL_TYPE),
        "premium_amount",
    )
