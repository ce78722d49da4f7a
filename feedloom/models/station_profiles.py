"""Cluster stations by their hourly service profile: peak only, all day, night and so on."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.models.training import SEED, repartition_deterministically
from feedloom.schemas import STATION_KEY
from feedloom.sources.scratch import materialize, materialize_with_count

HOURS = range(24)


@dataclass(frozen=True)
class StationClusters:
    #: One row per station, with its ``cluster`` and its ``distance`` to that cluster's centroid.
    stations: DataFrame
    #: One row per ``cluster``, with its ``n_stations`` and its centroid (``centre``), the mean station profile.
    centres: DataFrame


def build_station_profiles(calls: DataFrame, min_calls: int = 10) -> DataFrame:
    """Compute each station's ``profile``: the fraction of its regular, timed calls in each hour of the day.

    Stations with fewer than ``min_calls`` such calls are dropped.
    """
    hourly_shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        calls.where("regular AND hour IS NOT NULL")
        .groupBy(*STATION_KEY, F.expr("hour % 24 AS hour"))
        .count()
        .groupBy(STATION_KEY)
        .agg(
            F.expr("sum(count) AS n_calls"),
            F.expr(f"array({hourly_shares}) AS profile"),
        )
        .where(F.col("n_calls") >= min_calls)
    )


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    return assigned.groupBy("cluster").agg(
        F.expr("count(*) AS n_stations"),
        F.expr(f"array({hourly_means}) AS centre"),
        F.expr("min(profile) != max(profile) AS is_mixed"),
    )


def _distance_to_centroid() -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow(profile[{hour}] - centre[{hour}], 2)' for hour in HOURS)})"
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 5) -> StationClusters:
    """Cluster station profiles with k-means. No cluster is empty unless there are too few distinct profiles."""
    assigned, n_stations = materialize_with_count(profiles, "profiles")
    if n_stations:
        vectors = assigned.withColumn("features", array_to_vector("profile"))
        # The block solver fails when initialization finds fewer than k centroids.
        k_means = KMeans(
            k=n_clusters,
            seed=SEED,
            maxIter=100,
            tol=1e-3,
            solver="row",
            predictionCol="cluster",
        )
        model = k_means.fit(
            repartition_deterministically(vectors, STATION_KEY, n_stations)
        )
        assigned = materialize(model.transform(vectors).drop("features"), "assigned")
    else:
        assigned = assigned.withColumn("cluster", F.lit(0))

    while True:
        centroids = materialize(_compute_centroids(assigned), "centres")
        distances = assigned.join(centroids, "cluster").withColumn(
            "distance", _distance_to_centroid()
        )
        is_mixed = dict(centroids.select("cluster", "is_mixed").collect())
        if len(is_mixed) == n_clusters or not any(is_mixed.values()):
            return StationClusters(
                distances.select(*STATION_KEY, "n_calls", "cluster", "distance"),
                centroids.drop("is_mixed"),
            )
        # k-means left a cluster empty: reseed it with the profile that is farthest from its own centroid.
        farthest = (
            distances.where("is_mixed")
            .orderBy(F.desc(F.bround("distance", 9)), "profile")
            .first()["profile"]
        )
        empty_cluster = min(set(range(n_clusters)) - set(is_mixed))
        new_cluster = F.when(
            F.col("profile") == F.lit(farthest), empty_cluster
        ).otherwise(F.col("cluster"))
        assigned = assigned.withColumn("cluster", new_cluster)
