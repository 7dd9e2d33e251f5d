"""Cluster communities by hourly posting activity, so each cluster can be fetched during its peak hours."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.archive import archived_posts, filter_with_created_time
from threadmart.storage.scratch import materialize

SEEDS = range(8)
MAX_ITERATIONS = 100


def build_hourly_profiles(posts: DataFrame, min_posts: int) -> DataFrame:
    """Compute the ``shares`` of posts by UTC hour for each community with at least ``min_posts`` posts."""
    hourly_counts = [F.count_if(F.col("hour") == hour) for hour in range(24)]
    community_counts = (
        filter_with_created_time(posts)
        .select("community", times.utc_hour("created_ts").alias("hour"))
        .groupBy("community")
        .agg(F.count("*").alias("posts"), F.array(*hourly_counts).alias("hourly"))
    )
    return community_counts.filter(F.col("posts") >= min_posts).select(
        "community",
        "posts",
        (F.array_position("hourly", F.array_max("hourly")) - 1).alias("peak_hour"),
        F.transform("hourly", lambda count: count / F.col("posts")).alias("shares"),
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if any cluster is empty."""
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, tol=0.0, maxIter=MAX_ITERATIONS
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model


def cluster_hourly_profiles(
    posts: DataFrame, num_clusters: int = 4, min_posts: int = 20
) -> DataFrame:
    """Cluster the hourly profiles with k-means, capping k at the number of distinct profiles."""
    profiles = materialize(build_hourly_profiles(posts, min_posts))
    effective_k = profiles.select("shares").distinct().limit(num_clusters).count()
    if effective_k < 2:
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector("shares"))
        clustered = _fit_kmeans(features_df, effective_k).transform(features_df)
    return clustered.select(
        "community",
        "posts",
        "peak_hour",
        F.col("prediction").cast("long").alias("cluster_id"),
    )


def community_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and peak hour of each community with at least twenty posts."""
    return cluster_hourly_profiles(archived_posts(spark, data_dir))
