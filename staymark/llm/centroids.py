"""Lloyd's k-means on integer vectors, using only JVM expressions.

Centroids are embedded in the plan as array literals. ``zip_with`` and ``aggregate`` compute the
squared distance to each, and ``array_min`` over ``(distance, cluster)`` structs selects the nearest.
Each update is a single generated aggregation with one sum per component. Map-side partial
aggregation emits one row per cluster per task regardless of cluster size, and vectors are never
shuffled.

All arithmetic is on integers, so the result does not depend on the partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm.tables import stage_table
from staymark.operators.frames import alias_columns

NUM_CLUSTERS = 8
NUM_ITERATIONS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3

Centroids = Sequence[Sequence[int]]


class Clustering(NamedTuple):
    """K-means result: ``(vec_id, cluster, distance)`` assignments, centroids and cluster inertias."""

    assignments: DataFrame
    centroids: Centroids
    inertias: Sequence[int]


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = NUM_CLUSTERS,
    max_iterations: int = NUM_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> Clustering:
    """Run k-means on valid ``(vec_id, embedding)`` rows, quantised as ``floor(scale * x)``.

    A vector is valid if it has ``dimensions`` components, all non-null and finite. Invalid vectors
    are dropped. The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``,
    with duplicate ids ordered by their components and null ids last. Each iteration updates the
    centroid of every non-empty cluster to its mean, rounded down. Ties go to the lower cluster id,
    and distances are squared.

    Duplicate rows are all counted. The number of clusters is capped at the number of vectors, so
    empty input gives no clusters. Other columns are ignored. Raises ``ValueError`` if components
    are large enough that a distance could overflow 64 bits.
    """
    if min(clusters, dimensions) < 1:
        raise ValueError("clustering needs at least one cluster and one dimension")
    points = stage_table(quantise_vectors(vectors, dimensions, scale))
    _check_distance_overflow(points, dimensions)

    centroids = _init_centroids(points, clusters, seed)
    for _ in range(max_iterations):
        prev_centroids, centroids = centroids, _update_centroids(
            points, centroids, dimensions
        )
        if centroids == prev_centroids:
            break

    assigned = points.select("vec_id", nearest("point", centroids).alias("nearest"))
    assignments = stage_table(assigned).select(
        "vec_id", "nearest.cluster", "nearest.distance"
    )
    inertias = dict(assignments.groupBy("cluster").agg(F.sum("distance")).collect())
    return Clustering(
        assignments, centroids, [inertias.get(i, 0) for i in range(len(centroids))]
    )


def quantise_vectors(
    vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """Drop invalid vectors and quantise the rest to integers, returning ``(vec_id, point)``."""
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter((F.size("embedding") == dimensions) & is_finite)
    point = F.transform(components, lambda x: F.floor(x * scale))
    return valid_vectors.select("vec_id", point.alias("point"))


def nearest(point: Column | str, centroids: Centroids) -> Column:
    """Return a ``(distance, cluster)`` struct for the centroid nearest to an integer vector."""

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        differences = F.zip_with(point, centroid, lambda x, c: x - c)
        distance = F.aggregate(
            differences, F.lit(0).cast("long"), lambda acc, d: acc + d * d
        )
        return F.struct(*alias_columns(distance=distance, cluster=cluster_id))

    centroids_sql = ", ".join(
        f"array({', '.join(map(str, centroid))})" for centroid in centroids
    )
    return F.array_min(
        F.transform(
            F.expr(f"array({centroids_sql})").cast("array<array<long>>"),
            build_candidate,
        )
    )


def compute_cluster_sums(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> DataFrame:
    """Return the id, point count and per-component sums of each non-empty cluster."""
    assigned = points.withColumn("cluster", nearest("point", centroids)["cluster"])
    sums = [F.expr(f"sum(point[{dim}])") for dim in range(dimensions)]
    return assigned.groupBy("cluster").agg(F.count("*"), *sums)


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> Centroids:
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sorted_points = points.withColumn("draw", seeded_hash).orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    return [row.point for row in sorted_points.limit(clusters).collect()]


def _update_centroids(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    means = {
        cluster: [total // count for total in sums]
        for cluster, count, *sums in compute_cluster_sums(
            points, centroids, dimensions
        ).collect()
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def _check_distance_overflow(points: DataFrame, dimensions: int) -> None:
    min_value, max_value = points.agg(
        F.min(F.array_min("point")), F.max(F.array_max("point"))
    ).first()
    if (
        min_value is not None
        and dimensions * (max(max_value, 0) - min(min_value, 0)) ** 2 >= 2**63
    ):
        raise ValueError(
            f"scaled components from {min_value} to {max_value} are too large; lower the scale"
        )
