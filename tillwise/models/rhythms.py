"""Cluster shops by the distribution of their payments over the hours of the day.

Implements k-means with one aggregation per iteration. Spark ML's KMeans does not accept initial centroids, and its
random initialization tends to waste clusters on the outlier profiles of shops with only one or two payments.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.events import drop_null_timestamps, listed
from tillwise.plans.stages import materialize

_HOURS = 24
# K-means stops when another iteration would reassign at most this fraction of the shops.
_CONVERGENCE_TOLERANCE = 0.01

Centroids = dict[int, list[float]]


class _Clustering(NamedTuple):
    """A cluster `assignment`, its centroids (`centres`) and the fraction of shops it reassigned (`moved`).

    `explained` is the part of the profiles' sum of squares that the centroids account for. A higher value means a
    lower total squared distance.
    """

    assignment: Column
    centres: Centroids
    moved: float
    explained: float


def build_hourly_profiles(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each listed shop's `payments` count, `mean_hour`, hourly `counts` and normalized hourly `profile`.

    Payments with a null timestamp are excluded.
    """
    count_exprs = ", ".join(f"count_if(hour = {hour})" for hour in range(_HOURS))
    per_shop = (
        drop_null_timestamps(payments)
        .withColumn("hour", F.hour("time_stamp"))
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("payments"),
            F.avg("hour").alias("mean_hour"),
            F.expr(f"array({count_exprs}) AS counts"),
        )
    )
    return listed(per_shop, shops).withColumn(
        "profile", F.expr("transform(counts, n -> n / payments)")
    )


def cluster_hourly_profiles(
    payments: DataFrame, shops: DataFrame, num_clusters: int
) -> DataFrame:
    """Cluster shops by hourly profile, returning each shop's `cluster_id` and squared `distance` to its centroid.

    Clusters are initialized from quantiles of the mean payment hour. If the result is worse than a baseline that
    groups shops by peak period, k-means restarts from that baseline; every iteration lowers the total distance.
    """
    if num_clusters < 2 or _HOURS % num_clusters:
        raise ValueError(
            f"{num_clusters} clusters do not cut the day into equal parts of whole hours"
        )
    profiles = materialize(build_hourly_profiles(payments, shops))
    best = _run_kmeans(
        profiles,
        _summarize_clusters(profiles, _initial_assignment(profiles, num_clusters)),
    )
    baseline = _summarize_clusters(profiles, _peak_period_assignment(num_clusters))
    if baseline.explained > best.explained:
        best = _run_kmeans(profiles, baseline)
    distances = F.array(
        [
            _squared_distance(best.centres.get(cluster, [0.0] * _HOURS))
            for cluster in range(num_clusters)
        ]
    )
    return profiles.withColumn("cluster_id", best.assignment).select(
        "shop_id",
        "payments",
        "cluster_id",
        distances[F.col("cluster_id")].alias("distance"),
    )


def _initial_assignment(profiles: DataFrame, num_clusters: int) -> Column:
    quantiles = profiles.approxQuantile(
        "mean_hour",
        [cluster / num_clusters for cluster in range(1, num_clusters)],
        0.001,
    )
    return sum(
        ((F.col("mean_hour") > quantile).cast("int") for quantile in quantiles),
        F.lit(0),
    )


def _peak_period_assignment(num_clusters: int) -> Column:
    period_hours = _HOURS // num_clusters
    period_exprs = (
        " + ".join(
            f"counts[{period * period_hours + hour}]" for hour in range(period_hours)
        )
        for period in range(num_clusters)
    )
    totals = F.array([F.expr(expr) for expr in period_exprs])
    return (F.array_position(totals, F.array_max(totals)) - 1).cast("int")


def _run_kmeans(profiles: DataFrame, clustering: _Clustering) -> _Clustering:
    while clustering.centres:
        next_clustering = _summarize_clusters(
            profiles, _nearest_cluster(clustering.centres), clustering.assignment
        )
        if next_clustering.moved <= _CONVERGENCE_TOLERANCE:
            break
        clustering = next_clustering
    return clustering


def _summarize_clusters(
    profiles: DataFrame, assignment: Column, prev_assignment: Column | None = None
) -> _Clustering:
    """Compute the centroids and metrics of an assignment, collecting one row per cluster."""
    centroid = F.expr(
        "array(" + ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS)) + ")"
    )
    is_reassigned = F.col("cluster") != F.col("previous")
    rows = (
        profiles.withColumns(
            {
                "cluster": assignment,
                "previous": assignment if prev_assignment is None else prev_assignment,
            }
        )
        .groupBy("cluster")
        .agg(
            centroid.alias("centre"),
            F.count("*").alias("shops"),
            F.count_if(is_reassigned).alias("moved"),
        )
        .collect()
    )
    return _Clustering(
        assignment,
        centres={row.cluster: row.centre for row in rows},
        moved=sum(row.moved for row in rows) / max(sum(row.shops for row in rows), 1),
        explained=sum(row.shops * share**2 for row in rows for share in row.centre),
    )


def _squared_distance(centroid: list[float]) -> Column:
    centroid_sql = "array(" + ", ".join(f"{share:.17e}" for share in centroid) + ")"
    return F.expr(
        f"aggregate(zip_with(profile, {centroid_sql}, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    candidates = [
        F.struct(_squared_distance(centroid), F.lit(cluster).alias("cluster"))
        for cluster, centroid in centroids.items()
    ]
    return F.array_min(F.array(candidates))["cluster"]
