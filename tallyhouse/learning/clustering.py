"""K-means clustering of buyers on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.reports.customers import build_buyer_profiles
from tallyhouse.sources.workspace import materialize

NUM_CLUSTERS = 5
FEATURES = ("recency_days", "frequency", "monetary")


def cluster_buyers(
    conversions: DataFrame, as_of: date, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return buyer profiles with their `cluster`, numbered from 0 in ascending order of revenue.

    Features are log-transformed and standardised, so that neither bulk buyers nor feature scales
    dominate the clustering.
    """
    profiles = materialize(build_buyer_profiles(conversions, as_of))
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURES]
    stats = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("cluster", lit(0))

    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_clusters, seed=1, maxIter=50, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    ids_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster_id: centroids[cluster_id][-1]
    )
    ranks = lit(
        [ids_by_revenue.index(cluster_id) for cluster_id in range(len(centroids))]
    )
    cluster = get(ranks, "prediction").alias("cluster")
    return model.transform(features_df).select(*profiles.columns, cluster)
