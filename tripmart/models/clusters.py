"""K-means clustering of zones by their hourly pickup distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmart.functions.times import hour_of_day
from tripmart.workspace import materialize

Profile = tuple[float, ...]


def build_zone_profiles(facts: DataFrame) -> DataFrame:
    """Return each pickup zone's total `trips`, its `counts` by UTC hour, and the normalized counts as `profile`."""
    return (
        facts.filter("pickup_location_id IS NOT NULL")
        .groupBy(
            col("pickup_location_id").alias("location_id"),
            hour_of_day("pickup_datetime").alias("hour"),
        )
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
        )
        .selectExpr(
            "location_id",
            "trips",
            "transform(sequence(0, 23), hour -> ifnull(by_hour[hour], 0)) AS counts",
        )
        .withColumn("profile", expr("transform(counts, count -> count / trips)"))
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster zones with trip-weighted k-means. `cluster_id` is the smallest location id in the zone's cluster.

    MLlib's k-means ignores weights during initialization, so it wastes clusters on the noisy profiles of low-volume
    zones. Here each new centroid is seeded from the zone with the largest weighted squared distance to its centroid.
    Lloyd's algorithm then runs to convergence; only the centroids are collected to the driver.
    """
    profiles = materialize(profiles)
    hourly_shares_sql = ", ".join(
        f"sum(counts[{hour}]) / sum(trips)" for hour in range(24)
    )
    aggregations = expr(f"array({hourly_shares_sql}) AS centre"), expr(
        "max(struct(trips * distance AS misfit, profile)) AS worst"
    )

    centroids, visited = ((0.0,) * 24,), set()
    while centroids not in visited:
        visited.add(centroids)
        cluster_stats = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(*aggregations)
            .collect()
        )
        new_centroids = [tuple(row.centre) for row in cluster_stats]
        farthest = max((row.worst for row in cluster_stats), default=None)
        if (
            len(cluster_stats) < n_clusters
            and len(visited) > 1
            and farthest
            and farthest.misfit > 0
        ):
            new_centroids.append(tuple(farthest.profile))
        centroids = tuple(sorted(new_centroids)) or centroids

    assignments = _assign_clusters(profiles, centroids)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "location_id", "trips", "cluster_id"
    )


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Profile]) -> DataFrame:
    """Add the index of the nearest centroid as `cluster` and the squared Euclidean distance to it as `distance`."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part)"
    candidate_sql = f"named_struct('distance', {distance_sql}, 'cluster', cluster)"
    candidates_sql = (
        f"transform(array({centroids_sql}), (centre, cluster) -> {candidate_sql})"
    )
    return profiles.selectExpr("*", f"inline(array(array_min({candidates_sql})))")
