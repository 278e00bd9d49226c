"""Unsupervised anomaly detection for claims, based on feature co-occurrence counts.

A claim has four features. Each is bucketed and compared with claims that share its context: the
amount with claims of similar premium and risk category, and so on. Rarer buckets have a higher
surprisal, in bits. The sum is the claim's anomaly score, and the largest is its main reason. The
model is a table of counts whose size does not grow with the number of claims.

Missing, defaulted and invalid values are data quality issues, not anomalies. A feature that
depends on one gets the minimum surprisal and is listed in ``unknown_aspects`` instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    when,
)

from lossbook.feeds import ACTIVE, RISK_CATEGORIES, UNKNOWN
from lossbook.models.predictors import (
    has_valid_premium,
    is_round_amount,
    normalize_category,
    reporting_delay,
)
from lossbook.operators.joins import lookup_join
from lossbook.operators.ranking import with_rank
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse

SURPRISALS = Dataset(
    "models",
    "claim_surprises",
    "Bits of surprise for each band of a claim's amount, timing, policy and customer, by context.",
)
ANOMALY_FEATURES = ("amount", "timing", "policy", "customer")

# Smoothing weight: contexts with far fewer claims than this rely mostly on global frequencies.
_MIN_CONTEXT_CLAIMS = 50
# Claims expire long before this, so a longer delay means the loss date is a placeholder.
_MAX_DELAY_DAYS = 3_650


def anomaly_scores(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Rank fact rows, most anomalous first, and persist ``SURPRISALS``. Requires ``arrived_at``."""
    claims = _with_anomaly_features(materialize(fact.drop("customer_name", "city")))
    surprisals = warehouse.table(SURPRISALS).replace(_compute_surprisals(claims))
    surprisal_cols = {feature: f"{feature}_surprise" for feature in ANOMALY_FEATURES}
    for feature, col_name in surprisal_cols.items():
        lookup_df = (
            surprisals.filter(col("aspect") == feature)
            .select("cell", "bits")
            .toDF(feature, col_name)
        )
        imputed_surprisal = coalesce(
            col_name, lookup_df.agg(F.min(col_name)).scalar(), lit(0.0)
        )
        claims = lookup_join(
            claims, lookup_df, [feature], spread_by="claim_id"
        ).withColumn(col_name, imputed_surprisal)
    reasons = (
        when(
            isnotnull(feature),
            expr(f"struct({col_name} AS bits, '{feature}' AS aspect)"),
        )
        for feature, col_name in surprisal_cols.items()
    )
    missing_features = array_compact(
        array(*(when(isnull(feature), feature) for feature in ANOMALY_FEATURES))
    )
    scored = claims.select(
        "claim_id",
        "policy_id",
        "customer_id",
        "claim_amount",
        *surprisal_cols.values(),
        greatest(*reasons)["aspect"].alias("main_reason"),
        array_join(missing_features, ",").alias("unknown_aspects"),
        sum(map(col, surprisal_cols.values())).alias("anomaly_score"),
    )
    ranked, _ = with_rank(scored, [desc("anomaly_score"), "claim_id"])
    return ranked.withColumnRenamed("rank", "anomaly_rank")


def _with_anomaly_features(fact: DataFrame) -> DataFrame:
    """Return each claim's IDs and amount, with a (``context``, ``band``) key for each feature."""
    claim_counts = fact.groupBy("customer_id").agg(count("*").alias("customer_claims"))
    # The silver layer defaults a missing risk category to medium; do the same for unknown customers.
    normalized_risk = normalize_category("risk_category")
    risk_category = when(
        normalized_risk.isin(*RISK_CATEGORIES), normalized_risk
    ).otherwise("MEDIUM")
    amount_bucket = _log2_bucket(when(col("claim_amount") > 0, col("claim_amount")))
    premium_bucket = _log2_bucket(when(has_valid_premium(), col("premium_amount")))
    delay_days = reporting_delay()
    delay_bucket = _log2_bucket(
        when(delay_days.between(0, _MAX_DELAY_DAYS), delay_days)
    )
    in_force = normalize_category("policy_status").isin(ACTIVE, UNKNOWN)
    return materialize(
        lookup_join(fact, claim_counts, ["customer_id"], spread_by="claim_id").select(
            "claim_id",
            "policy_id",
            "customer_id",
            "claim_amount",
            _context_band_key(
                [amount_bucket, is_round_amount()],
                given=[premium_bucket, risk_category],
            ).alias("amount"),
            _context_band_key([delay_bucket], given=[amount_bucket]).alias("timing"),
            _context_band_key([premium_bucket, in_force], given=[risk_category]).alias(
                "policy"
            ),
            _context_band_key(
                [_log2_bucket(col("customer_claims"))], given=[risk_category]
            ).alias("customer"),
        )
    )


def _compute_surprisals(claims: DataFrame) -> DataFrame:
    """Compute the ``SURPRISALS`` rows. The windows run over aggregated counts, not claims."""

    def count_claims_by(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("aspect", *partition_cols))

    prior = count_claims_by("cell.band") / count_claims_by()
    likelihood = (col("count") + _MIN_CONTEXT_CLAIMS * prior) / (
        count_claims_by("cell.context") + _MIN_CONTEXT_CLAIMS
    )
    cells = claims.unpivot([], list(ANOMALY_FEATURES), "aspect", "cell").filter(
        isnotnull("cell")
    )
    return (
        cells.groupBy("aspect", "cell").count().withColumn("bits", log2(1 / likelihood))
    )


def _log2_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale, so each bucket is twice as wide as the previous one."""
    return ceil(log2(value + 1))


def _context_band_key(band: list[Column], given: list[Column]) -> Column:
    """Build a (``context``, ``band``) struct key, or null if the first band column is null."""

    def concat_key(parts: list[Column]) -> Column:
        return array_join(array(*(part.cast("string") for part in parts)), "/", "?")

    key = struct(concat_key(given).alias("context"), concat_key(band).alias("band"))
    return when(band[0].isNotNull(), key)
