"""Cluster products by their seasonal demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import array_mean
from shelfcast.operators.periods import MONTH_NAMES, monthly_mean_demand_aggregates
from shelfcast.operators.selection import SEED
from shelfcast.sources.storage import materialize

_MAX_ITERATIONS = 300
_MAX_STARTS = 20


def build_seasonal_profiles(demand_df: DataFrame) -> DataFrame:
    """Normalize monthly mean demand by its average, for products with data in all twelve months."""
    monthly_means = demand_df.groupBy("product_id").agg(
        F.array(*monthly_mean_demand_aggregates()).alias("means")
    )
    overall_mean = array_mean("means")
    return monthly_means.filter(overall_mean > 0).select(
        "product_id",
        F.transform("means", lambda mean: mean / overall_mean).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    materialized = materialize(profiles)
    n_clusters = min(n_clusters, materialized.select("profile").distinct().count())
    if n_clusters < 2:
        clustered = materialized.withColumn("cluster", F.lit(0))
    else:
        clustered = _assign_clusters(materialized, n_clusters, seed)

    months = range(len(MONTH_NAMES))
    centroids = clustered.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[month]) for month in months)).alias("centre")
    )
    squared_dist = sum(
        (F.col("profile")[month] - F.col("centre")[month]) ** 2 for month in months
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *materialized.columns, "cluster", F.sqrt(squared_dist).alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, restarting with a new seed if any cluster is empty."""
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    k_means = KMeans(
        k=n_clusters, predictionCol="cluster", maxIter=_MAX_ITERATIONS, tol=1e-6
    )
    for attempt in range(_MAX_STARTS):
        model = k_means.setSeed(seed + attempt).fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == n_clusters and all(cluster_sizes):
            break
    return model.transform(vectors).drop("features")
