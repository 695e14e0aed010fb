"""Customer segmentation by k-means on purchase recency, frequency and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_distinct, lit, log1p, stddev_pop

from tillhouse.analytics.purchases import get_customer_purchases
from tillhouse.runtime import checkpoint_with_metrics

_FEATURES = ("recency_days", "buying_days", "units")
_SPREAD_EPSILON = 1e-12


def segment_customers(facts: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each customer's features and `segment`, clustered on standardized log features."""
    log_features = {name: log1p(name) for name in _FEATURES}
    customers, moments = checkpoint_with_metrics(
        get_customer_purchases(facts)
        .groupBy("customer_id")
        .agg(
            F.min("age").alias("recency_days"),
            count_distinct("age").alias("buying_days"),
            F.sum("quantity").alias("units"),
        ),
        **{f"mean_{name}": avg(value) for name, value in log_features.items()},
        **{f"spread_{name}": stddev_pop(value) for name, value in log_features.items()},
    )
    varying_features = [
        name for name in _FEATURES if (moments[f"spread_{name}"] or 0) > _SPREAD_EPSILON
    ]
    if not varying_features:
        return customers.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        return (log_features[name] - moments[f"mean_{name}"]) / moments[
            f"spread_{name}"
        ]

    vectorized = customers.withColumn(
        "features", array_to_vector(array(*map(standardize, varying_features)))
    )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
    )
    return k_means.fit(vectorized).transform(vectorized).drop("features")
