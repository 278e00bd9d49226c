"""Match claims to their policies, allowing a policy to arrive up to 30 days late.

A stream-stream join would keep every policy in executor state indefinitely, send all of a fleet
policy's claims to one task, and delay unmatched claims until the watermark passes. Instead, such a
claim is written as ``unmatched`` immediately and buffered in a separate table until its policy
arrives or the wait expires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from lossbook.feeds import CLAIMS, POLICIES
from lossbook.functions.dates import add_hours
from lossbook.operators.joins import semi_join_filter, lookup_join, prune_to_keys
from lossbook.plans.silver import silver_dataset, stream_silver
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

MAX_WAIT_HOURS = 720

MATCHES = Dataset(
    "monitors",
    "claim_policy_matches",
    "Whether each claim found its policy at once, after waiting, or not so far.",
    key=("claim_id",),
)
WAITING_CLAIMS = Dataset(
    "operations", "waiting_claims", "The claims that a policy could still match."
)


def update_policy_matches(warehouse: Warehouse) -> None:
    """Match new silver claims to policies, and retry pending claims whose policy has arrived."""
    matches_table = warehouse.table(MATCHES)
    pending_table = warehouse.table(WAITING_CLAIMS)

    def match_batch(arrivals: DataFrame, batch_id: int) -> None:
        claims = arrivals.filter(col("claim_id").isNotNull())
        new_policies = arrivals.filter(col("claim_id").isNull())
        pending = pending_table.read_before(batch_id)
        pending = claims.limit(0) if pending is None else pending
        retry_claims = pending.transform(
            semi_join_filter(new_policies, "policy_id", "claim_id")
        )
        policies = prune_to_keys(
            warehouse.read(silver_dataset(POLICIES)), arrivals, "policy_id"
        )
        outcomes = matches_table.merge(
            match_outcomes(claims.unionByName(retry_claims), policies), batch_id
        )

        # Policies are processed in arrival order, so a claim expires once one is past its deadline.
        latest_policy_time = new_policies.agg(F.max("arrived_at")).scalar()
        is_expired = add_hours("arrived_at", MAX_WAIT_HOURS) < latest_policy_time
        unmatched = outcomes.filter(col("outcome") == "unmatched").select(
            claims.columns
        )
        still_pending = pending.join(outcomes, "claim_id", "left_anti").unionByName(
            unmatched
        )
        pending_table.replace(
            still_pending.filter(~is_expired.eqNullSafe(True)), batch_id
        )

    claims = stream_silver(warehouse, CLAIMS).select(
        "claim_id", "policy_id", "arrived_at"
    )
    policies = stream_silver(warehouse, POLICIES).select("policy_id", "arrived_at")
    arrivals = claims.unionByName(policies, allowMissingColumns=True)
    drain_stream(arrivals, warehouse.checkpoint(MATCHES), match_batch)


def match_outcomes(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each claim's match outcome, based only on the claim and policy arrival times."""
    policy_lookup = policies.select(
        "policy_id",
        "customer_id",
        "premium_amount_clean",
        col("arrived_at").alias("policy_arrived_at"),
    )
    claim_time = col("arrived_at")
    policy_time = col("policy_arrived_at")
    is_on_time = policy_time <= add_hours(claim_time, MAX_WAIT_HOURS)
    outcome = when(policy_time <= claim_time, "at_once").when(is_on_time, "waited")
    return lookup_join(
        claims, policy_lookup, ["policy_id"], spread_by="claim_id"
    ).select(
        "claim_id",
        "policy_id",
        outcome.otherwise("unmatched").alias("outcome"),
        when(is_on_time, greatest(claim_time, policy_time)).alias("matched_at"),
        when(is_on_time, col("customer_id")).alias("customer_id"),
        when(is_on_time, col("premium_amount_clean")).alias("premium_amount"),
        "arrived_at",
    )
