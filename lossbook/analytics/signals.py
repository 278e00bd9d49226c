"""Anomaly signals for flagging claims for review."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    lower,
    nullif,
    struct,
    trim,
    unix_date,
)

from lossbook.feeds import get_arrival_order_columns
from lossbook.functions.dates import utc_days_between
from lossbook.functions.money import CLAIM_TOTAL_TYPE, total
from lossbook.operators import outliers
from lossbook.operators.components import connected_components
from lossbook.operators.joins import lookup_join
from lossbook.operators.ranking import stratified_sample
from lossbook.sources.scratch import materialize

VELOCITY_WINDOW_DAYS = 30
AUDIT_SAMPLE_RATES = {
    "high": Fraction(1, 2),
    "medium": Fraction(1, 5),
    "low": Fraction(1, 100),
}


def compute_claim_velocity(claims: DataFrame) -> DataFrame:
    """For each dated silver claim, summarize its policy's same-day and prior 30-day claims.

    The window runs over daily aggregates, so even a large fleet policy has at most one row per day.
    """
    claim_date = col("claim_date_clean").alias("claim_date")
    materialized = materialize(
        claims.select("claim_id", "policy_id", claim_date, "claim_amount_clean")
    )
    dated_claims = materialized.filter(col("claim_date").isNotNull())
    daily_totals = dated_claims.groupBy("policy_id", "claim_date").agg(
        count("*").alias("claims"), F.sum("claim_amount_clean").alias("amount")
    )
    policy_window = Window.partitionBy("policy_id").orderBy("day")
    lookback_window = policy_window.rangeBetween(-VELOCITY_WINDOW_DAYS, -1)
    metrics = {
        "prior_claims_30d": coalesce(F.sum("claims").over(lookback_window), lit(0)),
        "prior_amount_30d": coalesce(
            F.sum("amount").over(lookback_window), lit(0)
        ).cast(CLAIM_TOTAL_TYPE),
        "same_day_claims": col("claims") - 1,
        "days_since_previous": col("day") - lag("day").over(policy_window),
    }
    daily_metrics = daily_totals.withColumn("day", unix_date("claim_date")).withColumns(
        metrics
    )
    return lookup_join(
        dated_claims, daily_metrics, ["policy_id", "claim_date"], spread_by="claim_id"
    ).select("claim_id", "policy_id", "claim_date", *metrics)


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Find silver claims with the same policy, date and positive amount as an earlier claim."""
    order_columns = get_arrival_order_columns(claims)
    match_keys = ["policy_id", "claim_date", "claim_amount"]
    renamed = claims.withColumnsRenamed(
        {"claim_date_clean": "claim_date", "claim_amount_clean": "claim_amount"}
    )
    candidates = materialize(
        renamed.select("claim_id", *match_keys, *order_columns)
    ).filter(col("claim_date").isNotNull() & (col("claim_amount") > 0))
    duplicate_groups = (
        candidates.groupBy(match_keys)
        .agg(
            F.min(struct(*order_columns, "claim_id")).alias("first"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return (
        lookup_join(
            candidates, duplicate_groups, match_keys, spread_by="claim_id", how="inner"
        )
        .filter(col("claim_id") != col("first.claim_id"))
        .select(
            "claim_id",
            col("first.claim_id").alias("original_claim_id"),
            *match_keys,
            "group_size",
            utc_days_between("first.arrived_at", "arrived_at").alias("days_later"),
        )
    )


def peer_outliers(fact: DataFrame) -> DataFrame:
    """Find claims that are unusually large for their customer state and risk category."""
    columns = ["claim_id", "customer_state", "risk_category", "claim_amount"]
    # A struct join key compares its fields null-safely, so unknown customers form a peer group too.
    group_key = struct("customer_state", "risk_category")
    claims = materialize(fact.select(columns)).withColumn("group", group_key)
    peer_stats = claims.groupBy("group").agg(
        outliers.spread("claim_amount").alias("peers")
    )
    z_score = outliers.z_score(
        "claim_amount", col("peers.mean"), col("peers.deviation")
    )
    return (
        lookup_join(
            claims,
            materialize(peer_stats),
            ["group"],
            spread_by="claim_id",
            how="inner",
        )
        .filter(z_score > outliers.MEDIUM_Z)
        .select(
            *columns,
            col("peers.size").alias("peer_claims"),
            col("peers.mean").alias("peer_mean"),
            z_score.alias("z_score"),
            outliers.outlier_category(z_score).alias("outlier_category"),
        )
    )


def sample_claims_for_audit(
    claims: DataFrame, seed: int, rates: Mapping[str, Fraction] = AUDIT_SAMPLE_RATES
) -> DataFrame:
    """Draw a reproducible stratified sample of silver claims, oversampling higher outliers."""
    scored = outliers.with_outlier_scores(
        materialize(_select_claim_amounts(claims)), "claim_amount"
    )
    return stratified_sample(
        scored.drop("z_score"), "outlier_category", "claim_id", rates, seed
    )


def find_outliers_iteratively(claims: DataFrame, max_iterations: int = 30) -> DataFrame:
    """Find high outliers in silver claims, including those exposed by trimming larger ones."""
    return outliers.trim_high_outliers(
        _select_claim_amounts(claims), "claim_amount", max_iterations
    )


def build_identity_clusters(
    raw_customers: DataFrame, customer_totals: DataFrame
) -> DataFrame:
    """Find connected components of customer ids that have ever shared a name and address.

    ``customer_totals`` provides ``total_claims`` per customer id. Each id is linked only to the
    smallest id with the same match key, so a common key yields a star graph instead of all pairs.
    """
    match_keys = ["name", "city", "state"]
    normalized_columns = (
        nullif(lower(trim(name)), lit("")).alias(name) for name in match_keys
    )
    identities = materialize(
        raw_customers.select("customer_id", *normalized_columns).dropna().distinct()
    )
    shared_keys = (
        identities.groupBy(match_keys)
        .agg(F.min("customer_id").alias("b"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = lookup_join(
        identities, shared_keys, match_keys, spread_by="customer_id", how="inner"
    )
    members = connected_components(edges.withColumnRenamed("customer_id", "a")).toDF(
        "customer_id", "cluster_id"
    )
    clusters = (
        members.join(customer_totals, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            total("total_claims").alias("cluster_claims"),
        )
    )
    return lookup_join(
        members, clusters, ["cluster_id"], spread_by="customer_id"
    ).select("customer_id", *clusters.columns)


def _select_claim_amounts(claims: DataFrame) -> DataFrame:
    return claims.select("claim_id", col("claim_amount_clean").alias("claim_amount"))
