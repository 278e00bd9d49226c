"""Registry of named reports and models, computed from the tables of a loaded warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics import portfolio, reserves, signals, trends
from lossbook.feeds import CLAIMS, CUSTOMERS, FEEDS, FNOL, POLICIES, VEHICLES, Feed
from lossbook.functions.dates import utc_date
from lossbook.history import claims as claim_history
from lossbook.history import exposure
from lossbook.history.policies import policy_versions
from lossbook.models.anomalies import anomaly_scores
from lossbook.models.claims import expected_claim_counts
from lossbook.models.notice_types import predicted_types
from lossbook.models.segments import segmented_customers
from lossbook.models.triage import refresh_triage
from lossbook.operators.joins import union_labelled
from lossbook.plans.bronze import backdated_files, read_bronze
from lossbook.plans.rollback import files_lacking_columns
from lossbook.plans.silver import rule_results_by_run, silver_dataset
from lossbook.plans.star import FACT_CLAIMS, policies_with_owners, with_arrival
from lossbook.quality import arrivals
from lossbook.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _compose_report(
    compute: Callable[..., DataFrame], *readers: Callable[[Warehouse], object]
) -> Report:
    return lambda warehouse: compute(*(reader(warehouse) for reader in readers))


def _warehouse(warehouse: Warehouse) -> Warehouse:
    return warehouse


def _silver_reader(feed: Feed) -> Report:
    return partial(Warehouse.read, dataset=silver_dataset(feed))


def _deliveries_reader(feed: Feed) -> Report:
    return _compose_report(feed.clean, partial(read_bronze, feed=feed))


def _spells_on_risk(warehouse: Warehouse) -> DataFrame:
    policies_df = read_bronze(warehouse, POLICIES)
    last_arrival_date = policies_df.agg(F.max(utc_date("arrived_at"))).scalar()
    versions_df = policy_versions(POLICIES.clean(policies_df))
    return exposure.build_exposure_periods(
        versions_df, _silver_reader(CUSTOMERS)(warehouse), last_arrival_date
    )


def _backdated_files(warehouse: Warehouse) -> DataFrame:
    return union_labelled(
        "feed", {feed.name: backdated_files(warehouse, feed) for feed in FEEDS}
    )


_read_fact = partial(Warehouse.read, dataset=FACT_CLAIMS)
_owner_totals = _compose_report(
    portfolio.owner_totals, _silver_reader(CLAIMS), _silver_reader(POLICIES)
)
_customer_summary = _compose_report(
    portfolio.customer_summary, _owner_totals, _silver_reader(CUSTOMERS)
)
_reporting_triangle = _compose_report(
    reserves.reporting_triangle, _silver_reader(CLAIMS)
)
_policies_with_owners = _compose_report(
    policies_with_owners, _silver_reader(POLICIES), _silver_reader(CUSTOMERS)
)

REPORTS: dict[str, Report] = {
    "headline": _compose_report(trends.headline_figures, _read_fact),
    "monthly-trend": _compose_report(trends.monthly_trend, _read_fact),
    "surge-days": _compose_report(trends.surge_days, _silver_reader(FNOL)),
    "reporting-triangle": _reporting_triangle,
    "reserves": _compose_report(reserves.chain_ladder, _reporting_triangle),
    "backlog": _compose_report(claim_history.open_backlog, _deliveries_reader(CLAIMS)),
    "status-transitions": _compose_report(
        claim_history.status_transitions, _deliveries_reader(CLAIMS)
    ),
    "settlement-times": _compose_report(
        claim_history.settlement_times, _deliveries_reader(CLAIMS)
    ),
    "earned-premium": _compose_report(
        exposure.earned_premium, _spells_on_risk, _silver_reader(CLAIMS)
    ),
    "loss-ratios": _compose_report(
        portfolio.loss_ratios, _owner_totals, _silver_reader(CUSTOMERS)
    ),
    "top-claimants": _compose_report(
        portfolio.top_claimants, _owner_totals, _silver_reader(CUSTOMERS)
    ),
    "loss-concentration": _compose_report(portfolio.loss_concentration, _owner_totals),
    "customer-summary": _customer_summary,
    "fleet-profile": _compose_report(portfolio.fleet_profile, _silver_reader(VEHICLES)),
    "peer-outliers": _compose_report(signals.peer_outliers, _read_fact),
    "triage": refresh_triage,
    "anomalies": _compose_report(
        anomaly_scores,
        _warehouse,
        _compose_report(with_arrival, _warehouse, _read_fact),
    ),
    "expected-claims": _compose_report(
        expected_claim_counts, _warehouse, _policies_with_owners, _silver_reader(CLAIMS)
    ),
    "segments": _compose_report(segmented_customers, _warehouse, _customer_summary),
    "notice-types": _compose_report(predicted_types, _warehouse, _silver_reader(FNOL)),
    "rules-by-run": rule_results_by_run,
    "backdated-files": _backdated_files,
    "incomplete-files": files_lacking_columns,
    "duplicate-files": arrivals.review_duplicate_files,
    "freshness": _compose_report(
        arrivals.freshness, partial(Warehouse.read, dataset=arrivals.INVENTORY)
    ),
}
