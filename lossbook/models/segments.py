"""K-means segmentation of customers by policy holdings and claim history.

The features are four customer totals, log-transformed and standardized so that a few large fleet
customers do not dominate the clusters. Identical feature vectors are aggregated first, and k-means
runs on the distinct vectors, weighted by count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from lossbook.functions.literals import create_literal_df
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse

TOTALS = ("total_policies", "total_premium", "total_claims", "total_claim_amount")
CENTRES = Dataset(
    "models",
    "segment_centres",
    "For the logarithm of each customer total: its mean, its scale and every segment's centre.",
)

_CENTRES_SCHEMA = "total string, mean double, scale double, centres array<double>"


def segmented_customers(
    warehouse: Warehouse, summary_df: DataFrame, segments: int = 5
) -> DataFrame:
    """Fit and store the cluster centres, and return each customer's totals and ``segment``."""
    customers_df = materialize(summary_df.select("customer_id", *TOTALS))
    fit_centres(warehouse, customers_df, segments)
    return customers_df.withColumn("segment", nearest_segment(warehouse))


def fit_centres(warehouse: Warehouse, customers_df: DataFrame, segments: int) -> None:
    """Fit and overwrite ``CENTRES``, capping ``segments`` at the number of distinct points."""
    log_totals = [_log_total(name) for name in TOTALS]
    stats = customers_df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_totals)
    ).first()
    means = [mean or 0.0 for mean, _ in stats]
    # A constant feature varies only by floating-point noise, which scaling must not amplify.
    scales = [stddev if (stddev or 0) > 1e-9 else 1.0 for _, stddev in stats]
    features = [
        (col - mean) / scale for col, mean, scale in zip(log_totals, means, scales)
    ]
    points_df = materialize(
        customers_df.groupBy(array(*features).alias("point")).agg(
            count("*").alias("weight")
        )
    )
    centres = [row.point for row in points_df.head(segments + 1)] or [
        [0.0] * len(TOTALS)
    ]
    if len(centres) > segments:
        kmeans = KMeans(k=segments, weightCol="weight", seed=1, maxIter=100, tol=0.01)
        model = kmeans.fit(points_df.withColumn("features", array_to_vector("point")))
        centres = [centre.tolist() for centre in model.clusterCenters()]
    rows = list(zip(TOTALS, means, scales, map(list, zip(*sorted(centres)))))
    warehouse.table(CENTRES).replace(
        create_literal_df(warehouse.spark, rows, _CENTRES_SCHEMA)
    )


def nearest_segment(warehouse: Warehouse) -> Column:
    """Return the index of the stored cluster centre nearest to each row's scaled totals."""
    squared_diffs_by_feature = (
        [F.pow((_log_total(total) - mean) / scale - centre, 2) for centre in centres]
        for total, mean, scale, centres in warehouse.read(CENTRES).collect()
    )
    distances = array(
        *(sum(squared_diffs) for squared_diffs in zip(*squared_diffs_by_feature))
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _log_total(name: str) -> Column:
    return log1p(greatest(F.col(name).cast("double"), lit(0.0)))
