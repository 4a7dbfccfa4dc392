"""Cluster URLs by the distribution of their clicks over the hours of the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from clickmill.functions.periods import hour_of_day
from clickmill.operators.history import HOURS_PER_DAY, filter_history_clicks

CENTRES = "cluster_no int, centre array<double>"

# Convergence tolerance: once no centroid moves further than this, each is about this close to its cluster's mean.
_STANDSTILL = 1e-4
_MAX_ITERATIONS = 10_000
_ATTEMPTS = 20


def build_hourly_profiles(history: DataFrame, min_clicks: int = 24) -> DataFrame:
    """Compute `shape` (the fraction of clicks per UTC hour) and `peak_hour` for each URL with at least `min_clicks`."""
    hourly_counts = (
        filter_history_clicks(history)
        .groupBy("url", hour_of_day("event_time").alias("hour"))
        .count()
    )
    by_hour = map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour")
    urls = (
        hourly_counts.groupBy("url")
        .agg(F.sum("count").alias("clicks"), by_hour)
        .filter(col("clicks") >= min_clicks)
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)) / col("clicks"),
    )
    peak_hour = (array_position("shape", array_max("shape")) - 1).cast("int")
    return urls.select("url", "clicks", profile.alias("shape")).withColumn(
        "peak_hour", peak_hour
    )


def fit_centroids(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Fit `num_clusters` k-means centroids, or one per distinct profile if there are fewer."""
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("shape").distinct().take(num_clusters + 1)
    ]
    centroids = (
        distinct_profiles
        if len(distinct_profiles) <= num_clusters
        else _run_kmeans(profiles, num_clusters, seed)
    )
    return profiles.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(sorted(centroids)).cast("array<array<double>>")).alias(
            "cluster_no", "centre"
        )
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each URL the `cluster_no` of its nearest centroid and the Euclidean `distance` to it."""
    centroid_array = lit(
        [centroid for _, centroid in sorted(centroids.collect())]
    ).cast("array<array<double>>")
    distances = transform(
        centroid_array,
        lambda centroid: sqrt(
            aggregate(
                zip_with("shape", centroid, lambda a, b: (a - b) ** 2),
                lit(0.0),
                lambda acc, x: acc + x,
            )
        ),
    )
    min_distance = array_min("distances")
    cluster_no = (array_position("distances", min_distance) - 1).cast("int")
    return profiles.withColumn("distances", distances).select(
        "url",
        "clicks",
        "peak_hour",
        cluster_no.alias("cluster_no"),
        min_distance.alias("distance"),
    )


def _run_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> list[list[float]]:
    """Run k-means, retrying with a new seed in the rare case that a cluster ends up empty."""
    features = profiles.select(array_to_vector("shape").alias("features"))
    for attempt in range(_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            tol=_STANDSTILL,
            maxIter=_MAX_ITERATIONS,
        ).fit(features)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means has not converged after {_MAX_ITERATIONS} iterations"
            )
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == num_clusters and all(cluster_sizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty in each of {_ATTEMPTS} attempts"
    )
