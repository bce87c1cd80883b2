"""Behavioural customer segmentation using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, greatest, lit

from tillroll.functions.dates import days_since
from tillroll.functions.measures import is_promoted
from tillroll.scaling.scratch import materialize_with_metrics

# Log-transform counts and durations so that a few very large accounts do not dominate the scale.
_FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "ln(total_transactions)",
    "basket": "log1p(greatest(avg_basket_size, 0))",
    "promotions": "promo_share",
}


def customer_clusters(
    sales: DataFrame, as_of: date | None = None, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, frequency, basket size, promotion share and cluster ID."""
    customers, moments = materialize_with_metrics(
        sales.groupBy("customer_name").agg(
            greatest(days_since(F.max("txn_ts"), as_of), lit(0)).alias("recency_days"),
            count("*").alias("total_transactions"),
            avg("total_items").alias("avg_basket_size"),
            avg(is_promoted().cast("int")).alias("promo_share"),
        ),
        **{f"{name}_mean": F.expr(f"avg({expr})") for name, expr in _FEATURES.items()},
        **{
            f"{name}_spread": F.expr(f"stddev_pop({expr})")
            for name, expr in _FEATURES.items()
        },
    )
    if not any(moments[f"{name}_spread"] for name in _FEATURES):
        return customers.withColumn("cluster_id", lit(0))
    scaled_features = (
        (F.expr(expr) - moments[f"{name}_mean"]) / (moments[f"{name}_spread"] or 1.0)
        for name, expr in _FEATURES.items()
    )
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
