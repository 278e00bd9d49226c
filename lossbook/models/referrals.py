"""Streaming fraud detection: train on the stored fact table, then score claims as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from lossbook.models.claims import fraud_model, derive_fraud_labels
from lossbook.plans.star import FACT_CLAIMS, with_arrival
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import drain_stream

REFERRAL_RULE = Dataset(
    "models",
    "fraud_referral_rule",
    "The score above which a claim is referred, and the fact version after which scoring began.",
)
REFERRALS = Dataset(
    "monitors",
    "fraud_referrals",
    "Each new claim's probability of fraud on arrival, and whether it was referred for it.",
    key=("claim_id",),
)


def train_fraud_model(
    warehouse: Warehouse, audits: DataFrame, referral_rate: float = 0.1
) -> None:
    """Fit the fraud model on the fact table and set a threshold to refer the top ``referral_rate``.

    Retraining only affects claims scored afterwards.
    """
    fact_table = warehouse.table(FACT_CLAIMS)
    rule_table = warehouse.table(REFERRAL_RULE)
    after_version = (
        rule_table.read().first().after_version
        if rule_table.version()
        else fact_table.version()
    )
    claims = materialize(
        with_arrival(warehouse, fact_table.read().drop("customer_name", "city"))
    )
    model = fraud_model(warehouse)
    model.fit(
        claims.join(derive_fraud_labels(audits).dropna(), "claim_id"), col("is_fraud")
    )
    threshold = coalesce(
        percentile_approx(model.prediction(), 1 - referral_rate), lit(1.0)
    )
    rule_table.replace(
        claims.agg(
            threshold.alias("threshold"), lit(after_version).alias("after_version")
        )
    )


def score_new_claims(warehouse: Warehouse) -> None:
    """Score claims added since initial training or the last call, and append to ``REFERRALS``."""
    threshold, after_version = warehouse.read(REFERRAL_RULE).first()
    score = fraud_model(warehouse).prediction()

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = with_arrival(warehouse, batch_df).select(
            "claim_id", score.alias("fraud_score"), lit(threshold).alias("threshold")
        )
        referrals = scored.withColumn("referred", col("fraud_score") > col("threshold"))
        warehouse.table(REFERRALS).append(referrals, batch_id)

    claims_stream = warehouse.table(FACT_CLAIMS).read_stream(
        after_version=after_version
    )
    drain_stream(claims_stream, warehouse.checkpoint(REFERRALS), score_batch)
