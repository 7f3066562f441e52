"""Cluster centres by their hourly call distribution."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    log,
    max_by,
    posexplode,
    rint,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ringledger.functions.numbers import total
from ringledger.runtime import materialize

HOURS = range(24)

# k-means can converge to a poor local optimum, so keep the best of this many initializations.
N_STARTS = 4

MAX_ITERATIONS = 20

# Shares are summed as integer multiples of this step, so the result is independent of row order.
_FIXED_POINT_STEP = 2.0**-32

# Mean profiles, indexed by initialization and then by cluster.
Centroids = list[list[list[float]]]


def build_hourly_profiles(calls: DataFrame, min_calls: int = 100) -> DataFrame:
    """Build a ``profile`` of 24 call shares by start hour for centres with at least ``min_calls``."""
    hourly_counts = calls.groupBy(
        "centre_id", F.hour("start_time").alias("hour")
    ).count()
    n_calls = F.sum("count")
    shares = [
        total(when(col("hour") == hour, col("count"))) / n_calls for hour in HOURS
    ]
    return (
        hourly_counts.groupBy("centre_id")
        .agg(n_calls.alias("n_calls"), array(*shares).alias("profile"))
        .filter(col("n_calls") >= min_calls)
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each centre's ``cluster`` and its squared ``distance`` to the centroid.

    Clusters are numbered in order of their lowest centre id.
    """
    profiles = materialize(profiles)
    n_distinct_profiles = profiles.select("profile").distinct().count()
    if n_distinct_profiles < 2:
        return profiles.drop("profile").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )
    assignments = _k_means(profiles, min(n_clusters, n_distinct_profiles))
    centroids = assignments.groupBy("group").agg(
        F.min("centre_id").alias("lowest"),
        array(*[avg(col("profile")[h]) for h in HOURS]).alias("mean"),
    )
    # One row per cluster, so this side is small enough to collect into an array and broadcast.
    sorted_clusters = array_sort(collect_list(struct("lowest", "group", "mean")))
    numbered_clusters = (
        centroids.select(sorted_clusters.alias("clusters"))
        .select(posexplode("clusters").alias("cluster", "entry"))
        .select("cluster", "entry.group", "entry.mean")
    )
    return assignments.join(broadcast(numbered_clusters), "group").select(
        "centre_id",
        "n_calls",
        "cluster",
        _squared_distance_to(col("mean")).alias("distance"),
    )


def _squared_distance_to(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each centre to its nearest centroid, once per initialization (``start``).

    ``group`` is the index of that centroid and ``gap`` is the squared distance to it.
    """
    centroids_literal = from_json(
        lit(json.dumps(centroids)), "array<array<array<double>>>"
    )
    exploded = profiles.select(
        "*", posexplode(centroids_literal).alias("start", "means")
    )
    distances = transform(
        "means",
        lambda x, i: struct(_squared_distance_to(x).alias("gap"), i.alias("group")),
    )
    return exploded.select(
        *profiles.columns, "start", inline(array(array_min(distances)))
    )


def _fixed_point_mean(value: Column) -> Column:
    return (
        F.sum(rint(value / _FIXED_POINT_STEP).cast("bigint"))
        * _FIXED_POINT_STEP
        / count("*")
    )


def _init_centroids(profiles: DataFrame, n_clusters: int) -> Centroids:
    """Choose initial centroids with k-means++, using centre id hashes as the source of randomness.

    Profiles far from the existing centroids are more likely to be chosen.
    """
    centroids: Centroids = [[] for _ in range(N_STARTS)]
    for cluster_index in range(n_clusters):
        exponential_draw = -log(
            xxhash64("centre_id", "start", lit(cluster_index)) / 2.0**64 + 0.5
        )
        sampling_key = struct(coalesce("gap", lit(1.0)) / exponential_draw, "centre_id")
        sampled = (
            _assign_clusters(profiles, centroids)
            .groupBy("start")
            .agg(max_by("profile", sampling_key))
        )
        for start, profile in sampled.collect():
            centroids[start].append(profile)
    return centroids


def _k_means(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means and add each centre's cluster index as ``group``.

    All initializations iterate together, and only their centroids are collected to the driver.
    """
    centroids = _init_centroids(profiles, n_clusters)
    mean_profile = array(*[_fixed_point_mean(col("profile")[hour]) for hour in HOURS])
    for _ in range(MAX_ITERATIONS):
        updates = (
            _assign_clusters(profiles, centroids)
            .groupBy("start", "group")
            .agg(mean_profile)
            .collect()
        )
        if all(
            centroids[start][group] == centroid for start, group, centroid in updates
        ):
            break
        for start, group, centroid in updates:
            centroids[start][group] = centroid
    costs = (
        _assign_clusters(profiles, centroids)
        .groupBy("start")
        .agg(_fixed_point_mean(col("gap")))
    )
    _, best_start = min((cost, start) for start, cost in costs.collect())
    return _assign_clusters(profiles, [centroids[best_start]])
