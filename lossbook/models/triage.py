"""Claim triage report: one row of risk signals and scores per claim, from a loaded warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lossbook.analytics.signals import find_duplicate_claims, compute_claim_velocity
from lossbook.feeds import CLAIMS, CUSTOMERS, POLICIES
from lossbook.history.customers import join_customer_as_of_loss, customer_versions
from lossbook.history.policies import policy_versions, find_uncovered_claims
from lossbook.models.claims import learn_settlement, learn_severity
from lossbook.models.regression import is_held_out
from lossbook.plans.bronze import read_bronze
from lossbook.plans.silver import silver_dataset
from lossbook.plans.star import FACT_CLAIMS
from lossbook.plans.views import CLAIM_OUTLIERS
from lossbook.session import run_concurrently
from lossbook.sources.catalog import publish
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse

TRIAGE = Dataset(
    "reports",
    "claim_triage",
    "Each claim's warning signs, chance of settling at once and typical amount.",
    key=("claim_id",),
)


def refresh_triage(warehouse: Warehouse) -> DataFrame:
    """Fit the settlement and severity models on the fact table, and overwrite ``TRIAGE``.

    All signals use ``claim_id`` as the join key, so the claims are shuffled only once for them.
    """
    fact_df = warehouse.read(FACT_CLAIMS)
    claims_df = warehouse.read(silver_dataset(CLAIMS))
    settle_score, typical_amount = run_concurrently(
        warehouse.spark,
        [
            partial(fit_model, warehouse, fact_df)
            for fit_model in (learn_settlement, learn_severity)
        ],
    )
    policy_versions_df = policy_versions(
        POLICIES.clean(read_bronze(warehouse, POLICIES))
    )
    customer_versions_df = customer_versions(
        CUSTOMERS.clean(read_bronze(warehouse, CUSTOMERS))
    )
    signals = {
        "outlier_category": warehouse.read(CLAIM_OUTLIERS),
        "prior_claims_30d": compute_claim_velocity(claims_df),
        "original_claim_id": find_duplicate_claims(claims_df),
        "outside_cover": find_uncovered_claims(
            claims_df, policy_versions_df
        ).withColumn("outside_cover", lit(True)),
        "risk_at_loss": join_customer_as_of_loss(fact_df, customer_versions_df),
    }
    scores = {
        "held_out": is_held_out("claim_id"),
        "settle_score": settle_score,
        "typical_amount": typical_amount,
    }
    triage_df = fact_df.withColumns(scores)
    for name, signal_df in signals.items():
        triage_df = triage_df.join(
            signal_df.select("claim_id", name), "claim_id", "left"
        )
    triage_df = triage_df.select("claim_id", "claim_amount", *signals, *scores).fillna(
        {"outside_cover": False}
    )
    stored_df = warehouse.table(TRIAGE).replace(triage_df)
    publish(warehouse, [TRIAGE])
    return stored_df
