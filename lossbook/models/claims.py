"""Models for fraud, immediate settlement, claim severity and claim frequency.

Each scoring function trains on the rows outside the holdout set, persists its rating table in the
warehouse, and scores all rows with that table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, exp, isnotnull, log

from lossbook.feeds import SETTLED
from lossbook.models.predictors import (
    amount_predictors,
    coverage_predictors,
    policy_age_predictors,
    region_predictors,
    reporting_predictors,
    weekend_predictors,
)
from lossbook.models.regression import Regression, is_held_out
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse

FLEET_CLAIM_THRESHOLD = 50

FRAUD = Dataset(
    "models", "fraud_ratings", "Effects on the log odds that an audit finds fraud."
)
SETTLEMENT = Dataset(
    "models", "settlement_ratings", "Effects on the log odds of settling at once."
)
SEVERITY = Dataset(
    "models", "severity_ratings", "Effects on the logarithm of a claim's amount."
)
FREQUENCY = Dataset(
    "models", "frequency_ratings", "Effects on the logarithm of expected claims."
)

_COVERAGE_COLUMNS = (
    "premium_amount",
    "policy_status",
    "risk_category",
    "customer_state",
)
_CLAIM_COLUMNS = ("claim_amount", "claim_status", "claim_date", *_COVERAGE_COLUMNS)


def fraud_model(warehouse: Warehouse) -> Regression:
    """Build the logistic model of audited fraud. Labels are scarce, so it uses few predictors."""
    predictors = (
        coverage_predictors()
        + weekend_predictors()
        + amount_predictors()
        + reporting_predictors()
    )
    return Regression("binomial", predictors, warehouse.table(FRAUD))


def settlement_model(warehouse: Warehouse) -> Regression:
    """Build the logistic model of whether a claim is settled on arrival."""
    return Regression(
        "binomial",
        coverage_predictors() + amount_predictors(),
        warehouse.table(SETTLEMENT),
    )


def severity_model(warehouse: Warehouse) -> Regression:
    """Build the linear model of the log claim amount."""
    return Regression(
        "gaussian",
        coverage_predictors() + region_predictors() + weekend_predictors(),
        warehouse.table(SEVERITY),
    )


def frequency_model(warehouse: Warehouse) -> Regression:
    """Build the Poisson model of the claim count per policy."""
    return Regression(
        "poisson",
        coverage_predictors() + region_predictors() + policy_age_predictors(),
        warehouse.table(FREQUENCY),
    )


def derive_fraud_labels(audits: DataFrame) -> DataFrame:
    """Return ``is_fraud`` per audited claim: true if any audit found fraud, null if all are null."""
    return audits.groupBy("claim_id").agg(bool_or("is_fraud").alias("is_fraud"))


def score_fraud(warehouse: Warehouse, fact: DataFrame, audits: DataFrame) -> DataFrame:
    """Fit the fraud model and compute each claim's ``fraud_score``. Requires ``arrived_at``."""
    labeled_df = fact.join(derive_fraud_labels(audits), "claim_id", "left")
    claims = _prepare_holdout_split(
        labeled_df, "claim_id", *_CLAIM_COLUMNS, "arrived_at", "is_fraud"
    )
    model = fraud_model(warehouse)
    model.fit(claims.filter(~col("held_out") & isnotnull("is_fraud")), col("is_fraud"))
    score = model.prediction().alias("fraud_score")
    return claims.select("claim_id", "is_fraud", "held_out", score)


def learn_settlement(warehouse: Warehouse, fact: DataFrame) -> Column:
    """Fit and persist the settlement model, and return its scoring expression for fact rows."""
    model = settlement_model(warehouse)
    model.fit(fact.filter(~is_held_out("claim_id")), col("claim_status") == SETTLED)
    return model.prediction()


def learn_severity(warehouse: Warehouse, fact: DataFrame) -> Column:
    """Fit and persist the severity model, and return an expression for a claim's typical amount."""
    model = severity_model(warehouse)
    train_df = fact.filter(~is_held_out("claim_id") & (col("claim_amount") > 0))
    model.fit(train_df, log("claim_amount"))
    return exp(model.prediction())


def score_settlement(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Compute each claim's ``settle_score``, used to route it to fast-track or full handling."""
    claims = _prepare_holdout_split(fact, "claim_id", *_CLAIM_COLUMNS)
    is_settled = (col("claim_status") == SETTLED).alias("is_settled")
    score = learn_settlement(warehouse, claims).alias("settle_score")
    return claims.select("claim_id", is_settled, "held_out", score)


def predict_typical_amounts(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Predict a baseline ``typical_amount`` for each claim from its policy, customer and date."""
    claims = _prepare_holdout_split(fact, "claim_id", *_CLAIM_COLUMNS)
    typical_amount = learn_severity(warehouse, claims).alias("typical_amount")
    return claims.select("claim_id", "claim_amount", "held_out", typical_amount)


def expected_claim_counts(
    warehouse: Warehouse, policies_with_owners: DataFrame, claims: DataFrame
) -> DataFrame:
    """Predict ``expected_claims`` for each policy. Fleet policies are excluded from training."""
    claim_counts = claims.groupBy("policy_id").agg(count("*").alias("claim_count"))
    policies_with_counts = policies_with_owners.join(
        claim_counts, "policy_id", "left"
    ).fillna({"claim_count": 0})
    policies = _prepare_holdout_split(
        policies_with_counts,
        "policy_id",
        *_COVERAGE_COLUMNS,
        "last_updated_clean",
        "claim_count"
    )
    train_df = policies.filter(
        ~col("held_out") & (col("claim_count") <= FLEET_CLAIM_THRESHOLD)
    )
    model = frequency_model(warehouse)
    model.fit(train_df, col("claim_count"))
    expected_claims = model.prediction().alias("expected_claims")
    return policies.select("policy_id", "claim_count", "held_out", expected_claims)


def _prepare_holdout_split(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Materialize the columns once for both training and scoring, and add a ``held_out`` flag."""
    return materialize(df.select(id_col, *columns)).withColumn(
        "held_out", is_held_out(id_col)
    )
