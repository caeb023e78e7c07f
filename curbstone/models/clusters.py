"""Cluster streets by their hourly ticket distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.models.examples import SEED
from curbstone.sources.scratch import materialize

HOURS = range(24)

_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 10


def build_hourly_profiles(tickets_df: DataFrame, min_tickets: int = 10) -> DataFrame:
    """Return the count ``n`` and 24 hourly ``shares`` per street with at least ``min_tickets`` known-hour tickets."""
    hourly_counts = F.array(
        *[F.count_if(F.col("violation_hour") == hour) for hour in HOURS]
    )
    return (
        tickets_df.dropna(subset="street_name")
        .groupBy("street_name")
        .agg(F.count("violation_hour").alias("n"), hourly_counts.alias("per_hour"))
        .where(F.col("n") >= min_tickets)
        .select(
            "street_name",
            "n",
            F.transform("per_hour", lambda count: count / F.col("n")).alias("shares"),
        )
    )


def cluster_profiles(profiles_df: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Add each street's k-means ``cluster`` and its squared ``distance`` to the cluster centroid.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    """
    profiles_df = materialize(profiles_df)
    k = profiles_df.select("shares").distinct().limit(k).count()
    if k < 2:
        return profiles_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    features_df = profiles_df.withColumn("features", array_to_vector(F.col("shares")))
    clustered_df = _fit_without_empty_clusters(features_df, k, seed).transform(
        features_df
    )
    centroid = F.array(*[F.avg(F.col("shares")[hour]) for hour in HOURS])
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    squared_distance = sum(
        (F.col("shares")[hour] - F.col("mean")[hour]) ** 2 for hour in HOURS
    )
    joined_df = clustered_df.join(F.broadcast(centroids_df), "cluster")
    return joined_df.select(
        *profiles_df.columns, "cluster", squared_distance.alias("distance")
    )


def _fit_without_empty_clusters(
    features_df: DataFrame, k: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialization leaves a cluster empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"No grouping into {k} clusters was found in {_MAX_ATTEMPTS} attempts"
    )
