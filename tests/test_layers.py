"""End-to-end tests of the bronze, silver and gold layers on synthetic data small enough to verify by hand."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from lossbook.cli import main
from lossbook.feeds import CUSTOMERS, FEEDS, PAYMENTS, POLICIES
from lossbook.plans import star, views
from lossbook.plans.bronze import run_bronze
from lossbook.plans.maintenance import expire_silver, repair_fact
from lossbook.plans.silver import cleaning_log_dataset, run_silver, silver_dataset
from lossbook.reports import REPORTS
from lossbook.session import run_concurrently
from lossbook.sources.landing import LandingFolder
from lossbook.sources.warehouse import Warehouse
from tests.support import write_landing_files, collect_sorted

FIRST_DELIVERY = {
    "claims.csv": """claim_id,policy_id,claim_amount,claim_status,claim_date
CL1,PO1,500,SETTLED,2024-03-03
CL1,PO1,500,SETTLED,2024-03-03
CL2,PO1,250.505,OPEN,2024-04-01
CL3,PO2,,,
CL4,PO3,100,settled,2024-12-31
CL5,PO4,-20,OPEN,2024-02-29
CL6,PO5,40,SETTLED,2024-07-04
CL7,PO9,60,OPEN,2024-07-05
CL8,,10,OPEN,2024-07-06
,PO1,10,OPEN,2024-07-06
""",
    "customrs.csv": """customer_id,name,city,state,risk_category
CU1," Ann Vale ",Austin," tx",HIGH
CU2,,,,
CU3,"  ",X,ca,low
CU4,Zoë,Reno,NV,LOW
,Nobody,Nowhere,TX,HIGH
""",
    "policies.csv": """policy_id,customer_id,premium_amount,status,last_updated
PO1,CU1,1000,ACTIVE,2024-01-01 10:00:00
PO2,CU2,,,
PO3,CU3,300,LAPSED,2024-02-01
PO4,CU9,-50,ACTIVE,2024-03-01
PO5,,700,ACTIVE,2024-03-01
PO6,CU4,900,ACTIVE,2024-03-01
""",
    "fnol.csv": """event_id,event_time,event_type,description
EV1,05-03-2024 09:05,COLLISION,"rear bumper, minor"
EV2,,,
,05-03-2024 09:06,THEFT,no key
""",
    "paymnts.csv": "payment_id,amount\nPA1,10.005\nPA2,\nPA3,-1\n,5\n",
    "vehiclees.csv": """vehicle_id,vehicle_type,brand,model,year
VE1,CAR," Acme ",One,1900
VE2,,,,
VE3,VAN,Acme,Two,2030
VE4,VAN,Acme,Two,2031
""",
}
SECOND_DELIVERY = {
    "later/claims.csv": "claim_id,policy_id,claim_status\nCL2,PO1,SETTLED\nCL9,PO9,OPEN\n",
    "later/policies.csv": "policy_id,customer_id,premium_amount\nPO9,CU4,80\n",
    "later/customers.csv": "customer_id,name,city\nCU1,Ann Vale,Dallas\nCU9,Bo,Waco\n",
}

EXPECTED_VIEWS = {
    views.CLAIMS_BY_STATUS: [
        ("OPEN", Decimal("290.51"), 3, Decimal("96.836667"), Decimal("96.84")),
        ("SETTLED", 540, 2, 270, 270),
        ("UNKNOWN", 0, 1, 0, 0),
        ("settled", 100, 1, 100, 100),
    ],
    views.CUSTOMERS_BY_STATE: [
        ("CA", 1, 0, 0, 0),
        ("TX", 1, 1, 0, 0),
        ("UNKNOWN", 1, 0, 1, 0),
        (None, 1, 0, 0, 0),
    ],
    views.POLICIES_BY_STATUS: [
        ("ACTIVE", 2, 950, 475, 475),
        ("LAPSED", 1, 300, 300, 300),
        ("UNKNOWN", 1, 0, 0, 0),
        (None, 2, None, None, None),
    ],
    views.PREMIUM_BY_RISK_CATEGORY: [
        ("HIGH", 1000, 1, 1000, 1000),
        ("MEDIUM", 0, 1, 0, 0),
        ("low", 300, 1, 300, 300),
        (None, -50, 3, -50, -50),
    ],
    views.REPEAT_CLAIMANTS: [("CU1", 2), (None, 2)],
    views.POLICY_CLAIM_RATIOS: [
        ("PO1", Decimal("750.51"), 1000, Decimal("0.7505")),
        ("PO2", 0, 0, 0),
        ("PO3", 100, 300, Decimal("0.3333")),
        ("PO4", -20, -50, 0),
        ("PO5", 40, None, 0),
        ("PO9", 60, None, 0),
    ],
    views.SETTLEMENT_RATE: [
        ("Settled Claims", 2),
        ("Settlement Rate %", 28.57),
        ("Total Claims", 7),
    ],
    views.HIGH_RISK_CUSTOMERS: [
        (
            "CU1",
            "Ann Vale",
            "TX",
            "HIGH",
            2,
            *map(Decimal, ("750.51", "375.255", "375.26")),
        )
    ],
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = LandingFolder(str(tmp_path_factory.mktemp("landing")))
    write_landing_files(folder, FIRST_DELIVERY)
    return folder


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(["run", "--landing", landing.path, "--warehouse", root])
    return Warehouse(spark, root)


@pytest.mark.parametrize("view", EXPECTED_VIEWS, ids=lambda view: view.name)
def test_kpi_views_match_expected_rows(loaded, view):
    assert collect_sorted(loaded.read(view)) == EXPECTED_VIEWS[view]


def test_kpis_are_presented_in_descending_order(loaded):
    statuses = [
        row.claim_status for row in views.CLAIMS_BY_STATUS.present(loaded).collect()
    ]
    assert statuses == ["SETTLED", "OPEN", "settled", "UNKNOWN"]


def test_customer_name_and_city_are_masked(loaded):
    assert collect_sorted(
        loaded.read(views.MASKED_CUSTOMERS).drop("ingestion_timestamp")
    ) == [
        ("CU1", "A*******", "A*****", "TX", "HIGH"),
        ("CU2", "U******", "U******", "UNKNOWN", "MEDIUM"),
        ("CU3", "", "X", "CA", "low"),
        ("CU4", "Z**", "R***", "NV", "LOW"),
    ]


def test_all_data_quality_rules_are_logged(loaded):
    log_dfs = (
        loaded.read(cleaning_log_dataset(feed)).select(inline("rules"))
        for feed in FEEDS
    )
    rule_results = [row for log_df in log_dfs for row in collect_sorted(log_df)]
    assert len(rule_results) == 14
    assert [result for result in rule_results if result[2]] == [
        ("valid_claim_amount", 6, 1),
        ("valid_event_time", 1, 1),
        ("valid_amount", 2, 1),
        ("valid_premium", 4, 1),
        ("valid_year", 2, 2),
    ]


def test_monitors_run_on_loaded_files(loaded, capsys):
    main(["monitor", "--warehouse", loaded.root])
    episodes_df = loaded.tables()["claim_episodes"].read()
    assert collect_sorted(episodes_df.filter("claim_count > 1"), "policy_id") == [
        ("PO1",)
    ]
    main(["show", "current_status_totals", "--warehouse", loaded.root])
    assert "290.51" in capsys.readouterr().out


def test_all_reports_and_models_run_on_warehouse_tables(loaded, landing):
    main(["check-files", "--landing", landing.path, "--warehouse", loaded.root])
    jobs = (
        partial(lambda report_fn: report_fn(loaded).collect(), report)
        for report in REPORTS.values()
    )
    results = dict(zip(REPORTS, run_concurrently(loaded.spark, jobs), strict=True))
    assert {name for name, rows in results.items() if not rows} == {
        "backdated-files",
        "duplicate-files",
        "incomplete-files",
        "peer-outliers",
        "reserves",
        "status-transitions",
    }
    assert len(results["triage"]) == len(results["anomalies"]) == 7


def test_late_arriving_dimensions_update_existing_claims_only_on_repair(
    warehouse, tmp_path
):
    landing = LandingFolder(str(tmp_path / "landing"))
    for delivery in (FIRST_DELIVERY, SECOND_DELIVERY):
        write_landing_files(landing, delivery)
        run_bronze(warehouse, landing, star.FACT_FEEDS)
        run_silver(warehouse, star.FACT_FEEDS)
        star.update_fact(warehouse)

    def collect_claims_by_id():
        claims_df = warehouse.read(star.FACT_CLAIMS)
        return {
            row[0]: row[1:]
            for row in collect_sorted(claims_df, "claim_id", "claim_status", "city")
        }

    before_repair = collect_claims_by_id()
    assert before_repair["CL2"] == ("OPEN", "Austin")
    assert (before_repair["CL7"], before_repair["CL9"]) == (
        ("OPEN", None),
        ("OPEN", "Reno"),
    )
    latest_arrival_df = warehouse.read(silver_dataset(POLICIES)).agg(
        F.max("arrived_at")
    )
    expire_silver(warehouse, POLICIES, collect_sorted(latest_arrival_df)[0][0])
    assert collect_sorted(warehouse.read(silver_dataset(POLICIES)), "policy_id") == [
        ("PO9",)
    ]
    repaired_rows = collect_sorted(repair_fact(warehouse), "claim_id", "was_missing")
    assert repaired_rows == [("CL5", "customer"), ("CL7", "policy")]
    assert repair_fact(warehouse).isEmpty()
    assert collect_claims_by_id() == before_repair | {
        "CL5": ("OPEN", "Waco"),
        "CL7": ("OPEN", "Reno"),
    }
    assert warehouse.read(star.FACT_CLAIMS).count() == len(before_repair)


def test_strict_load_fails_on_unparseable_values_and_can_be_resumed(
    warehouse, tmp_path
):
    landing = LandingFolder(str(tmp_path / "landing"))
    feeds = [PAYMENTS, CUSTOMERS]
    write_landing_files(
        landing,
        FIRST_DELIVERY | {"payments_2.csv": "payment_id,amount\nPA4,100000000\n"},
    )
    run_bronze(warehouse, landing, feeds)
    with pytest.raises(
        StreamingQueryException, match="'100000000' of payment_id PA4 .*overflow"
    ):
        run_silver(warehouse, feeds, strict=True)
    assert [warehouse.table(silver_dataset(feed)).version() for feed in feeds] == [0, 1]
    run_silver(warehouse, feeds)
    payments = collect_sorted(
        warehouse.read(silver_dataset(PAYMENTS)), "payment_id", "amount_clean"
    )
    assert payments == [("PA1", Decimal("10.01")), ("PA2", 0), ("PA3", -1), ("PA4", 0)]
