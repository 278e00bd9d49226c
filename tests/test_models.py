"""Test models for holdout performance, label leakage and handling of edge-case input."""

from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossbook.models import queries
from lossbook.models.anomalies import anomaly_scores
from lossbook.models.claims import SEVERITY
from lossbook.models.notice_types import predicted_types
from lossbook.models.regression import Predictors, Regression
from tests.awkward import write_awkward_archive
from tests.support import SCHEMAS, at, run_sql, sql_rows, write_archive

ARRIVAL_TIME = at("2024-03-10")

# For each model: the column that it predicts, and the SQL definition of the rows that it scores.
OUTPUTS = {
    queries.fraud_score_model: ("fraud_score", "silver_claims"),
    queries.claim_settlement_model: ("settle_score", "silver_claims"),
    queries.claim_severity_model: ("typical_amount", "silver_claims"),
    queries.claim_frequency_model: ("expected_claims", "silver_policies"),
    queries.customer_segments: ("segment", "silver_customers"),
    queries.fnol_type_classifier: ("predicted_type", "silver_fnol"),
    queries.claim_anomaly_scores: ("anomaly_score", "silver_claims"),
}


def scores(spark, query, archive) -> pd.DataFrame:
    scores_pdf = query(spark, archive).toArrow().to_pandas()
    return scores_pdf.set_index(
        scores_pdf.columns[0], verify_integrity=True
    ).sort_index()


@pytest.fixture(scope="module")
def fitted(spark, medium_archive):
    return cache(lambda query: scores(spark, query, medium_archive))


def write_modified_archive(
    source: str, folder: Path, table: str, statement: str
) -> str:
    for name in SCHEMAS:
        rows = run_sql(statement if name == table else f"FROM {name}", source)
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


def area_under_roc(labels: pd.Series, score: pd.Series) -> float:
    positive = labels.astype(bool)
    return (score.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_fraud_scores_meet_auc_and_calibration_thresholds(fitted):
    holdout = (
        fitted(queries.fraud_score_model).query("held_out").dropna(subset="is_fraud")
    )
    assert area_under_roc(holdout.is_fraud, holdout.fraud_score) >= 0.68
    assert abs(holdout.fraud_score.mean() - holdout.is_fraud.mean()) <= 0.06


def test_settlement_scores_meet_auc_and_calibration_thresholds(fitted):
    holdout = fitted(queries.claim_settlement_model).query("held_out")
    assert area_under_roc(holdout.is_settled, holdout.settle_score) >= 0.68
    assert abs(holdout.settle_score.mean() - holdout.is_settled.mean()) <= 0.03


def test_severity_model_outperforms_geometric_mean_baseline(fitted):
    claims = fitted(queries.claim_severity_model).query("claim_amount > 0")
    log_amounts = np.log(claims.claim_amount.astype(float))
    mse = ((log_amounts - np.log(claims.typical_amount))[claims.held_out] ** 2).mean()
    assert (
        mse
        <= 0.9
        * (
            (log_amounts[claims.held_out] - log_amounts[~claims.held_out].mean()) ** 2
        ).mean()
    )


def test_frequency_model_outperforms_mean_baseline(fitted):
    policies = fitted(queries.claim_frequency_model).query("claim_count <= 50")
    holdout = policies.query("held_out")
    counts = holdout.claim_count

    def deviance(expected):
        return (
            counts * np.log(counts.clip(lower=1) / expected) - counts + expected
        ).mean()

    training_mean = policies.query("not held_out").claim_count.mean()
    assert deviance(holdout.expected_claims) <= 0.85 * deviance(training_mean)
    assert holdout.expected_claims.sum() == pytest.approx(counts.sum(), rel=0.15)


def test_notice_classifier_meets_accuracy_threshold(fitted):
    holdout = (
        fitted(queries.fnol_type_classifier)
        .query("held_out")
        .dropna(subset="known_type")
    )
    assert (holdout.predicted_type == holdout.known_type).mean() >= 0.85


def test_customer_segments_are_compact_and_converged(fitted):
    customers = fitted(queries.customer_segments)
    log_features = np.log1p(
        customers.drop(columns="segment").astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.25 * (points**2).to_numpy().sum()


def test_anomaly_scores_rank_injected_outlier_and_audited_fraud_high(
    spark, medium_archive, tmp_path
):
    # Synthetic outlier: a large round amount, reported a year late, on a low-premium lapsed policy.
    inject_outlier_sql = """
        FROM raw_claims UNION ALL (
            SELECT 1, policy_id, '9000', 'OPEN', '2023-06-01', TIMESTAMPTZ '2024-06-01', 1
            FROM raw_policies WHERE status = 'LAPSED' AND try_cast(premium_amount AS DOUBLE) > 100
            ORDER BY try_cast(premium_amount AS DOUBLE) LIMIT 1
        )"""
    archive = write_modified_archive(
        medium_archive, tmp_path, "raw_claims", inject_outlier_sql
    )
    ranked = scores(spark, queries.claim_anomaly_scores, archive).sort_values(
        "anomaly_rank"
    )
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing
    assert ranked.anomaly_rank[1] <= len(ranked) / 100

    labels_sql = "SELECT claim_id, bool_or(is_fraud)::INT AS fraud FROM claim_audits GROUP BY ALL"
    audited = run_sql(labels_sql, archive).to_pandas().set_index("claim_id")
    fraud = audited.fraud.reindex(ranked.index).dropna()
    assert fraud.head(len(fraud) // 10).mean() > 1.3 * fraud.mean()


@pytest.mark.parametrize(
    ("query", "table", "row_id", "column", "other_value"),
    [
        (
            queries.fraud_score_model,
            "claim_audits",
            "claim_id",
            "is_fraud",
            "NOT is_fraud",
        ),
        (
            queries.claim_settlement_model,
            "raw_claims",
            "claim_id",
            "claim_status",
            "'SETTLED'",
        ),
        (
            queries.claim_severity_model,
            "raw_claims",
            "claim_id",
            "claim_amount",
            "'77777'",
        ),
        (queries.claim_frequency_model, "raw_claims", "policy_id", "policy_id", "5"),
        (
            queries.fnol_type_classifier,
            "raw_fnol",
            "event_id",
            "event_type",
            "'METEOR'",
        ),
    ],
    ids=["fraud", "settlement", "severity", "frequency", "notice types"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, fitted, medium_archive, tmp_path, query, table, row_id, column, other_value
):
    relabel_expr = f"if({row_id} % 5 = 0, {other_value}, {column}) AS {column}"
    statement = f"SELECT * REPLACE ({relabel_expr}) FROM {table}"
    actual = scores(
        spark, query, write_modified_archive(medium_archive, tmp_path, table, statement)
    )
    prediction_col, _ = OUTPUTS[query]
    pd.testing.assert_series_equal(
        actual[prediction_col], fitted(query)[prediction_col], rtol=1e-9
    )


@pytest.mark.parametrize(
    "write", [write_awkward_archive, write_archive], ids=["awkward", "empty"]
)
@pytest.mark.parametrize("query", OUTPUTS)
def test_every_row_has_a_valid_prediction(spark, tmp_path, query, write):
    archive = write(tmp_path)
    prediction_col, source_table = OUTPUTS[query]
    predictions = scores(spark, query, archive)[prediction_col]
    assert len(predictions) == len(sql_rows(source_table, archive))
    assert predictions.notna().all()
    if predictions.dtype == float:
        assert (np.isfinite(predictions) & (predictions > 0)).all()


def test_predictions_are_constant_for_degenerate_training_data(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        raw_claims=[
            (1, 5, "-3", "OPEN", "2024-03-02", ARRIVAL_TIME, 1),
            (2, 5, None, "REJECTED", None, ARRIVAL_TIME, 2),
            (5, 5, "900", "SETTLED", "2024-03-05", ARRIVAL_TIME, 3),
        ],
        raw_policies=[
            (n, n, f"{n}00", "ACTIVE", None, ARRIVAL_TIME, n) for n in (1, 2, 5)
        ],
        raw_customers=[(n, None, None, None, None, ARRIVAL_TIME, n) for n in (8, 9)],
        raw_fnol=[
            (5, None, "FIRE", "smoke", ARRIVAL_TIME, 1),
            (6, None, " ", "smoke", ARRIVAL_TIME, 2),
        ],
        claim_audits=[
            (1, None, True),
            (2, None, True),
            (2, None, False),
            (5, None, False),
        ],
    )
    assert scores(spark, queries.fraud_score_model, archive).fraud_score.nunique() == 1
    assert (
        scores(spark, queries.claim_settlement_model, archive).settle_score.nunique()
        == 1
    )
    assert set(scores(spark, queries.claim_severity_model, archive).typical_amount) == {
        1.0
    }
    (expected_claims,) = set(
        scores(spark, queries.claim_frequency_model, archive).expected_claims
    )
    assert expected_claims > 0
    assert set(scores(spark, queries.customer_segments, archive).segment) == {0}
    assert (
        scores(spark, queries.fnol_type_classifier, archive).predicted_type.isna().all()
    )


def test_notice_classifier_is_case_insensitive_and_does_not_truncate_text(
    spark, tmp_path
):
    # Synthetic descriptions.
    notices = {
        1: ("GLASS", "cracked screen"),
        2: ("GLASS", "screen chipped"),
        3: ("fire ", "smoke on the straße"),
        5: (None, "STRASSE"),
        10: (None, "Straße"),
        15: (None, "unseen " * 5_000 + "smoke"),
    }
    rows = [
        (event_id, None, *notice, ARRIVAL_TIME, event_id)
        for event_id, notice in notices.items()
    ]
    actual = scores(
        spark, queries.fnol_type_classifier, write_archive(tmp_path, raw_fnol=rows)
    )
    assert list(actual.predicted_type) == ["GLASS"] * 2 + ["FIRE"] * 4


def test_notice_classifier_predicts_rare_class(spark, warehouse):
    # Synthetic descriptions. Fewer than 1 in 500 notices are FIRE.
    notices_df = spark.range(20_035).selectExpr(
        "id AS event_id",
        "if(id < 35, 'FIRE', 'GLASS') AS event_type",
        "if(id < 35, 'engine in flames', 'cracked screen') || ' town' || id % 900 AS description",
    )
    predictions_df = predicted_types(warehouse, notices_df)
    assert predictions_df.where("predicted_type = known_type").count() == 20_035


@pytest.mark.parametrize("family", ["binomial", "gaussian", "poisson"])
def test_regression_fits_a_coefficient_per_level_at_high_cardinality(
    spark, warehouse, family
):
    df = spark.range(5_000 * 200).selectExpr("id % 5000 AS level", "int(id % 2) AS odd")
    model = Regression(
        family, Predictors({}, {"kind": col("level")}), warehouse.table(SEVERITY)
    )
    model.fit(df, col("odd"))
    assert warehouse.read(SEVERITY).count() == 5_001
    assert (
        df.limit(5_000).where(F.abs(model.prediction() - col("odd")) > 0.15).isEmpty()
    )


def test_rare_combination_outranks_missing_and_default_values(spark, warehouse):
    # Synthetic data: amounts correlate with premiums, except claim 0 (high amount, low premium).
    fact_df = spark.range(4_000).selectExpr(
        "id AS claim_id",
        "id AS policy_id",
        "if(id = 3, NULL, id) AS customer_id",
        "decimal(if(id = 1, 0, if(id % 2 = 1 OR id = 0, 9001, 301))) AS claim_amount",
        "decimal(if(id = 2, 0, if(id = 3, NULL, 200 + 3000 * (id % 2)))) AS premium_amount",
        "CASE WHEN id = 6 THEN 'UNKNOWN' WHEN id != 3 THEN 'ACTIVE' END AS policy_status",
        "if(id = 3, NULL, 'LOW') AS risk_category",
        "if(id = 4, DATE '1900-01-01', if(id = 5, NULL, DATE '2024-03-01')) AS claim_date",
        "TIMESTAMP '2024-03-05' AS arrived_at",
    )
    actual = (
        anomaly_scores(warehouse, fact_df)
        .toArrow()
        .to_pandas()
        .set_index("claim_id")
        .sort_index()
    )
    assert (actual.anomaly_rank[0], actual.main_reason[0]) == (1, "amount")
    assert actual.anomaly_score[1:7].max() < actual.anomaly_score.median() + 1.5
    unknown_aspects = list(actual.unknown_aspects[1:6])
    assert unknown_aspects == [
        "amount",
        "policy",
        "policy,customer",
        "timing",
        "timing",
    ]
