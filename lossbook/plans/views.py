"""Gold materialized views, each fully recomputed from one source table on every refresh."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lossbook.feeds import CUSTOMERS
from lossbook.plans import indicators
from lossbook.plans.privacy import masked_customers
from lossbook.plans.star import DIMENSIONS, FACT_CLAIMS
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class View(Dataset):
    """A materialized view applying ``compute`` to ``source``, read in ``ranked_by`` order if set.

    With ``keeps_layout``, ``compute`` must preserve row layout, as ``Table.replace_from`` requires.
    """

    layer: str = "gold"
    source: Dataset
    compute: Callable[[DataFrame], DataFrame]
    ranked_by: str | None = None
    keeps_layout: bool = False

    def refresh(self, warehouse: Warehouse) -> None:
        """Recompute the view from the current source table and overwrite the stored rows."""
        target_table = warehouse.table(self)
        source_table = warehouse.table(self.source)
        if self.keeps_layout:
            target_table.replace_from(source_table, self.compute)
        else:
            target_table.replace(self.compute(source_table.read()))

    def present(self, warehouse: Warehouse) -> DataFrame:
        """Read the view, sorting by ``ranked_by`` descending if set, since files are unordered."""
        df = warehouse.read(self)
        return (
            df.orderBy(desc(self.ranked_by), *self.cluster_by) if self.ranked_by else df
        )


FACT_SNAPSHOT = View(
    name="gold_base_mv",
    description="The claims fact as of the last refresh.",
    key=("claim_id",),
    cluster_by=("claim_status",),
    source=FACT_CLAIMS,
    compute=lambda fact_df: fact_df,
    keeps_layout=True,
)
MASKED_CUSTOMERS = View(
    name="gold_customer_masked",
    description="The customer dimension with names and cities masked after their first character.",
    source=DIMENSIONS[CUSTOMERS],
    compute=masked_customers,
)
CLAIMS_BY_STATUS = View(
    name="kpi_claims_by_status_mv",
    description="Total, number and mean of claim amounts per claim status.",
    cluster_by=("claim_status",),
    source=FACT_CLAIMS,
    compute=indicators.claims_by_status,
    ranked_by="total_claim_amount",
)
CUSTOMERS_BY_STATE = View(
    name="kpi_customers_by_state_mv",
    description="Claiming customers per state, split by risk category.",
    cluster_by=("customer_state",),
    source=FACT_CLAIMS,
    compute=indicators.customers_by_state,
    ranked_by="total_customers",
)
POLICIES_BY_STATUS = View(
    name="kpi_policy_status_summary_mv",
    description="Number and premium of policies with claims, per policy status.",
    cluster_by=("policy_status",),
    source=FACT_CLAIMS,
    compute=indicators.policies_by_status,
    ranked_by="total_policies",
)
PREMIUM_BY_RISK_CATEGORY = View(
    name="kpi_premium_by_risk_category_mv",
    description="Premium and number of policies with claims, per risk category of the owner.",
    cluster_by=("risk_category",),
    source=FACT_CLAIMS,
    compute=indicators.premium_by_risk_category,
    ranked_by="total_premium",
)
CLAIM_OUTLIERS = View(
    name="high_claim_outliers_mv",
    description="Every claim's amount scored against all claims and banded as high, medium or low.",
    key=("claim_id",),
    cluster_by=("outlier_category",),
    source=FACT_SNAPSHOT,
    compute=indicators.claim_outliers,
)
REPEAT_CLAIMANTS = View(
    name="repeat_claims_mv",
    description="Customers with more than one claim, and how many they have.",
    cluster_by=("customer_id",),
    source=FACT_CLAIMS,
    compute=indicators.repeat_claimants,
    ranked_by="claim_count",
)
POLICY_CLAIM_RATIOS = View(
    name="policy_kpi_mv",
    description="Claimed amount over premium for every policy with a claim.",
    cluster_by=("policy_id",),
    source=FACT_SNAPSHOT,
    compute=indicators.policy_claim_ratios,
    ranked_by="policy_claim_ratio",
)
SETTLEMENT_RATE = View(
    name="settlement_rate_kpi_mv",
    description="The number of claims, of settled claims, and the share that is settled.",
    cluster_by=("metric",),
    source=FACT_CLAIMS,
    compute=indicators.settlement_rate,
)
HIGH_RISK_CUSTOMERS = View(
    name="high_risk_customers_kpi_mv",
    description="Number, total and mean of the claims of each high-risk customer.",
    cluster_by=("customer_id",),
    source=FACT_CLAIMS,
    compute=indicators.high_risk_customers,
    ranked_by="total_claim_amount",
)

VIEWS = (
    FACT_SNAPSHOT,
    MASKED_CUSTOMERS,
    CLAIMS_BY_STATUS,
    CUSTOMERS_BY_STATE,
    POLICIES_BY_STATUS,
    PREMIUM_BY_RISK_CATEGORY,
    CLAIM_OUTLIERS,
    REPEAT_CLAIMANTS,
    POLICY_CLAIM_RATIOS,
    SETTLEMENT_RATE,
    HIGH_RISK_CUSTOMERS,
)
