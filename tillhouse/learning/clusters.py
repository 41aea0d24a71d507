"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from tillhouse.operators.scratch import materialize

_FEATURES = {
    "recency_z": "double(customer_recency_days)",
    "frequency_z": "log1p(customer_total_orders)",
    "monetary_z": "log1p(greatest(customer_lifetime_value, 0))",
}


def rfm_clusters(metrics: DataFrame, num_clusters: int = 6, seed: int = 7) -> DataFrame:
    """Return the standardized RFM features and a `cluster_id` for each known customer with a dated order."""
    features = materialize(
        metrics.filter(
            "customer_id IS NOT NULL AND customer_recency_days IS NOT NULL"
        ).selectExpr(
            "customer_id",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    feature_stats = features.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in _FEATURES
        )
    ).first()
    standardized = features.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
        }
    )
    if not any(has_variance for _, _, has_variance in feature_stats):
        return standardized.withColumn("cluster_id", lit(0))

    assembled = standardized.withColumn("features", array_to_vector(array(*_FEATURES)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=60, tol=0.005, predictionCol="cluster_id"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
