"""Sessionize each policy's claims into episodes, with at most 30 days between consecutive claims.

Spark's session windows need a watermark, which would drop late claims. The episodes table holds
the state instead, so a late claim can extend an episode or merge two, regardless of their age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lossbook.feeds import CLAIMS
from lossbook.functions.money import CLAIM_TOTAL_TYPE, total
from lossbook.operators.joins import semi_join_filter
from lossbook.operators.timelines import merge_periods
from lossbook.plans.silver import stream_silver
from lossbook.sources.table import Dataset, compute_changes
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

EPISODE_GAP_DAYS = 30

EPISODES = Dataset(
    "monitors",
    "claim_episodes",
    "Each policy's claims grouped into episodes, those of a single claim so far included.",
    key=("policy_id", "episode_start"),
)


def update_episodes(warehouse: Warehouse) -> None:
    """Merge new silver claims into ``EPISODES``, replacing only the episodes that change."""
    episodes_table = warehouse.table(EPISODES)

    def merge_batch(claims: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to limit skew: even a fleet policy contributes at most one row per day.
        daily_totals = claims.groupBy(
            "policy_id", col("claim_date_clean").alias("episode_start")
        ).agg(
            F.max("claim_date_clean").alias("episode_end"),
            count("*").alias("claim_count"),
            F.sum("claim_amount_clean").alias("total_claim_amount"),
        )
        existing = episodes_table.read_before(
            batch_id, semi_join_filter(claims, "policy_id")
        )
        if existing is None:
            episodes_table.merge(_merge_episodes(daily_totals), batch_id)
        else:
            rebuilt = _merge_episodes(daily_totals.unionByName(existing))
            episodes_table.merge(
                compute_changes(rebuilt, existing, EPISODES.key), batch_id
            )

    claims = (
        stream_silver(warehouse, CLAIMS)
        .filter(col("claim_date_clean").isNotNull())
        .select("policy_id", "claim_date_clean", "claim_amount_clean")
    )
    drain_stream(claims, warehouse.checkpoint(EPISODES), merge_batch)


def _merge_episodes(periods: DataFrame) -> DataFrame:
    agg_exprs = [
        total("claim_count").alias("claim_count"),
        total("total_claim_amount", CLAIM_TOTAL_TYPE).alias("total_claim_amount"),
    ]
    return merge_periods(
        periods,
        "policy_id",
        "episode_start",
        "episode_end",
        EPISODE_GAP_DAYS,
        agg_exprs,
    )
