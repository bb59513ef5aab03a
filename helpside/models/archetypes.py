"""Cluster defenders into archetypes by the height distribution of the players they guard."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    struct,
    when,
)

from helpside.functions.measures import sum_columns
from helpside.operators.league import League
from helpside.rules import BAND_FREQS
from helpside.schemas import PLAYER_KEY
from helpside.workspace import pin

# Centres that move less than this distance are considered converged.
_TOLERANCE = 5e-4
_MAX_ITERATIONS = 200

Centres = list[list[float]]


class Archetypes(NamedTuple):
    """Each ranked defender's archetype, and each archetype's centre and size."""

    defenders: DataFrame
    centres: DataFrame


def defender_archetypes(
    league: League, n_clusters: int = 5, seed: int = 0
) -> Archetypes:
    """Cluster ranked defenders across seasons, numbering archetypes by tallest-band share."""
    points = pin(league.regulars(league.height_mixes).select(*PLAYER_KEY, *BAND_FREQS))
    assignment_centres, means = _finalize_clusters(
        points, _fit_k_means(points, n_clusters, seed), n_clusters
    )
    clusters_by_height = sorted(means, key=lambda cluster: means[cluster][::-1])

    def lookup_by_cluster(values: dict[int, Column | int], dtype: str) -> Column:
        cases = [
            when(col("cluster") == cluster, value) for cluster, value in values.items()
        ]
        return coalesce(*cases, lit(None).cast(dtype))

    archetype_ids = {
        cluster: number for number, cluster in enumerate(clusters_by_height, start=1)
    }
    distances = {cluster: _distance(mean) for cluster, mean in means.items()}
    defenders = points.withColumn(
        "cluster", _nearest_centre(assignment_centres)
    ).select(
        *points.columns,
        lookup_by_cluster(archetype_ids, "int").alias("archetype"),
        lookup_by_cluster(distances, "double").alias("distance"),
    )
    centres = defenders.groupBy("archetype").agg(
        count("*").alias("n_defenders"), *[avg(name).alias(name) for name in BAND_FREQS]
    )
    return Archetypes(defenders, centres)


def _distance(centre: list[float]) -> Column:
    diffs = [col(name) - value for name, value in zip(BAND_FREQS, centre)]
    return sqrt(sum_columns(diff * diff for diff in diffs))


def _nearest_centre(centres: Centres) -> Column:
    candidates = [
        struct(_distance(centre).alias("distance"), lit(index).alias("index"))
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))["index"]


def _fit_k_means(points: DataFrame, n_clusters: int, seed: int) -> Centres:
    if points.isEmpty():
        return [[0.0] * len(BAND_FREQS)]
    vectors = points.select(array_to_vector(array(*BAND_FREQS)).alias("features"))
    model = KMeans(
        k=n_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    ).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _finalize_clusters(
    points: DataFrame, centres: Centres, n_clusters: int
) -> tuple[Centres, dict[int, list[float]]]:
    """Return the centres used to assign points and the exact mean of each resulting cluster.

    K-means can return fewer clusters than requested. In that case, split a cluster that has
    distinct points and iterate until the centres converge again. One pass is usually enough.
    """
    point = array(*BAND_FREQS)
    next_centres = centres
    for _ in range(_MAX_ITERATIONS):
        centres = next_centres
        summary = points.groupBy(_nearest_centre(centres).alias("cluster")).agg(
            array(*map(avg, BAND_FREQS)).alias("mean"),
            F.min(point).alias("low"),
            F.max(point).alias("high"),
        )
        clusters = sorted(summary.collect())
        next_centres = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.low != cluster.high]
        if len(clusters) < n_clusters and splittable:
            widest = max(
                splittable, key=lambda cluster: math.dist(cluster.low, cluster.high)
            )
            next_centres.remove(widest.mean)
            next_centres += [widest.low, widest.high]
        elif all(
            math.dist(row.mean, centres[row.cluster]) <= 2 * _TOLERANCE
            for row in clusters
        ):
            break
    return centres, {cluster.cluster: cluster.mean for cluster in clusters}
