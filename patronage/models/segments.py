"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.history import clamped_log1p
from patronage.sources.scratch import materialize


def cluster_customers(features: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster_id`` to RFM features.

    Frequency and spend are long-tailed, so they are log-transformed. All three features are then
    standardized to give them equal weight.
    """
    features = materialize(features, "rfm-features")
    feature_cols = [F.col("r").cast("double"), F.log("f"), clamped_log1p("m")]
    stats = features.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in feature_cols]
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("cluster_id", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats)
    ]
    scaled_df = features.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    estimator = KMeans(
        k=clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        featuresCol="point",
        predictionCol="cluster_id",
    )
    return estimator.fit(scaled_df).transform(scaled_df).drop("point")
