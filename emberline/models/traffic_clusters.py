"""Cluster services by their daily traffic profile."""

import json
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_remove,
    array_size,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    log2,
    struct,
    transform,
    zip_with,
)

from emberline.functions.binding import let
from emberline.functions.times import has_timestamp
from emberline.operators.grouping import SERVICE_COLUMN, group_by_service
from emberline.sources.scratch import checkpoint_rows

MIN_HOURS_OF_DAY = 12

_HOURS = range(24)


class _Cluster(NamedTuple):
    size: int
    mean: np.ndarray


def traffic_profiles(metrics: DataFrame) -> DataFrame:
    """Compute each service's fraction of requests per UTC hour as a 24-element `shares` array.

    Services with traffic in fewer than `MIN_HOURS_OF_DAY` hours of the day are excluded.
    """
    active_metrics = metrics.where("total_count > 0").where(has_timestamp())
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour}, total_count, 0))" for hour in _HOURS
    )
    return (
        group_by_service(active_metrics.withColumn("hour", F.hour("timestamp")))
        .agg(
            expr(f"array({hourly_sums_sql})").alias("requests"),
            F.sum("total_count").alias("total"),
        )
        .where(array_size(array_remove("requests", 0.0)) >= MIN_HOURS_OF_DAY)
        .selectExpr(
            SERVICE_COLUMN,
            "int(array_position(requests, array_max(requests)) - 1) AS peak_hour",
            "array_max(requests) / total AS peak_share",
            "transform(requests, amount -> amount / total) AS shares",
        )
    )


def traffic_profile_clusters(
    metrics: DataFrame, clusters: int = 6, max_passes: int = 5
) -> DataFrame:
    """Cluster services with k-means to separate daytime, evening, night-batch and constant traffic.

    Random initialization would make the result depend on the table's file layout and sometimes
    converges to a poor local optimum. Centroids are instead seeded from at most 120 groups of
    profiles, bucketed by peak hour and peak share. Each pass is one aggregation over the profiles.
    `squared_distance` is the squared distance from a service's profile to its cluster's centroid.
    """
    if clusters < 1 or max_passes < 1:
        raise ValueError("clusters and max_passes must be at least 1")
    profiles = checkpoint_rows(traffic_profiles(metrics))
    peak_share_bucket = log2(col("peak_share") * 24).cast("int")
    seeds = _group_means(profiles, struct("peak_hour", peak_share_bucket))
    centroids = sorted(_merge_clusters(list(seeds.values()), clusters), key=np.argmax)
    for _ in range(max_passes):
        cluster_id = let(_squared_distances(centroids), _argmin)
        groups = _group_means(profiles, cluster_id)
        new_centroids = [
            groups[i].mean if i in groups else centroid
            for i, centroid in enumerate(centroids)
        ]
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return profiles.withColumn("cluster_id", cluster_id).select(
        SERVICE_COLUMN,
        "peak_hour",
        "peak_share",
        "cluster_id",
        get(_squared_distances(new_centroids), "cluster_id").alias("squared_distance"),
    )


def _group_means(profiles: DataFrame, group_key: Column) -> dict[object, _Cluster]:
    mean_shares = expr(f"array({', '.join(f'avg(shares[{hour}])' for hour in _HOURS)})")
    groups = profiles.groupBy(group_key).agg(count("*"), mean_shares)
    return {
        key: _Cluster(size, np.array(mean))
        for key, size, mean in sorted(groups.collect())
    }


def _merge_clusters(groups: list[_Cluster], num_clusters: int) -> list[np.ndarray]:
    """Reduce `groups` to at most `num_clusters` centroids using Ward's method.

    Each step merges the pair that least increases the within-cluster sum of squares.
    """

    def merge_cost(pair: tuple[int, int]) -> float:
        left, right = groups[pair[0]], groups[pair[1]]
        diff = left.mean - right.mean
        return left.size * right.size / (left.size + right.size) * (diff @ diff)

    while len(groups) > num_clusters:
        i, j = min(combinations(range(len(groups)), 2), key=merge_cost)
        left, right = groups[i], groups.pop(j)
        size = left.size + right.size
        groups[i] = _Cluster(
            size, (left.size * left.mean + right.size * right.mean) / size
        )
    return [group.mean for group in groups]


def _squared_distances(centroids: list[np.ndarray]) -> Column:
    """Return the squared Euclidean distance from a profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with("shares", centroid, lambda share, mean: share - mean)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    centroids_json = lit(json.dumps([centroid.tolist() for centroid in centroids]))
    return transform(
        from_json(centroids_json, "array<array<double>>"), squared_distance
    )


def _argmin(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")
