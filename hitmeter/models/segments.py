"""Client segmentation by request volume, cost and burstiness, as a basis for rate limit tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import floor_to
from hitmeter.settings import DEFAULT_WINDOW_MS

FEATURES = ("requests", "hits", "peak_hits")
# About 1 in 50 initializations converges to a poor local optimum, so keep the best of several.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def build_usage_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate each client's charged `requests`, total `hits` and tumbling-window `peak_hits`."""
    return (
        requests.filter(F.col("hits") > 0)
        .groupBy("client", floor_to("event_ms", DEFAULT_WINDOW_MS))
        .agg(F.count("*").alias("requests"), F.sum("hits").alias("hits"))
        .groupBy("client")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("hits").alias("hits"),
            F.max("hits").alias("peak_hits"),
        )
    )


def fit_centroids(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Fit k-means on log-transformed `FEATURES` and return centroids numbered by ascending usage.

    Returns fewer than `num_segments` centroids if there are fewer distinct profiles.
    """
    centroids = []
    if not profiles.isEmpty():
        features_df = profiles.select(
            array_to_vector(F.array(*map(F.log, FEATURES))).alias("features")
        )
        k_means = KMeans(k=num_segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        models = (
            k_means.setSeed(seed).fit(features_df)
            for seed in range(NUM_INITIALIZATIONS)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
        )
    exploded_centroids = F.posexplode(
        F.lit(centroids).cast("array<array<double>>")
    ).alias("segment", "centre")
    return profiles.sparkSession.range(1, numPartitions=1).select(exploded_centroids)


def assign_segments(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest centroid. New clients are assigned the same way."""
    centroid_array = centroids.agg(
        F.collect_list(F.struct("segment", "centre"))
    ).scalar()

    def squared_distance_to(centroid: Column) -> Column:
        deltas = (
            F.log(name) - centroid["centre"][axis] for axis, name in enumerate(FEATURES)
        )
        return F.struct(
            sum(d * d for d in deltas), centroid["segment"].alias("segment")
        )

    nearest_segment = F.array_min(F.transform("centres", squared_distance_to))[
        "segment"
    ]
    profiles_with_centroids = profiles.withColumn("centres", centroid_array)
    return profiles_with_centroids.withColumn("segment", nearest_segment).drop(
        "centres"
    )
