"""K-means segmentation of members by topic distribution. Profiles are sparse; centroids are dense."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staymark.functions.vectors import sparse_vector
from staymark.models.settings import SEED
from staymark.operators.frames import lookup_join, alias_columns
from staymark.operators.vocabulary import Vocabulary


def topic_profiles(topic_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(member_id, visits, profile)``, where a profile pairs topic indices with visit shares."""
    indexed_counts = lookup_join(
        topic_counts, vocabulary.terms, ["kind", "term"], spread_by="member_id"
    )
    members = indexed_counts.groupBy("member_id").agg(
        F.sum("mentions").alias("visits"),
        F.sort_array(F.collect_list(F.struct("term_no", "mentions"))).alias("topics"),
    )

    def to_profile_entry(topic: Column) -> Column:
        key = (topic.term_no - 1).cast("int")
        return F.struct(*alias_columns(key=key, value=topic.mentions / F.col("visits")))

    return members.select(
        "member_id", "visits", F.transform("topics", to_profile_entry).alias("profile")
    )


def segment_profiles(
    profiles: DataFrame, num_topics: int, num_segments: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based k-means ``segment`` and the ``squared_distance`` to the segment's mean.

    ``profiles`` is read repeatedly, so it should be materialized.
    """
    if profiles.isEmpty():
        return profiles.withColumns(
            {"segment": F.lit(1), "squared_distance": F.lit(0.0)}
        )
    profile_counts = profiles.groupBy("profile").count()
    profile_counts = profile_counts.withColumn(
        "features", sparse_vector(F.col("profile"), num_topics)
    )
    estimator = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=200, tol=1e-4
    )
    centroids = estimator.fit(profile_counts).clusterCenters()

    # K-means may leave clusters empty; reseed each with the farthest profile of any multi-profile cluster.
    clusters = _summarize_clusters(profiles, centroids)
    while len(clusters) < num_segments and (
        splittable := [row for row in clusters if row.is_mixed]
    ):
        keys, shares = zip(
            *max(splittable, key=lambda row: row.radius).farthest, strict=True
        )
        centroids = [
            *[centroids[row.centre] for row in clusters],
            np.bincount(keys, shares, num_topics),
        ]
        clusters = _summarize_clusters(profiles, centroids)

    assignment = _assign_cluster(
        [centroids[row.centre] for row in clusters],
        [row.mean.toArray() for row in clusters],
    )
    members = profiles.withColumn("placed", assignment)
    return members.select(
        *profiles.columns,
        (members.placed.centre + 1).alias("segment"),
        "placed.squared_distance",
    )


def _summarize_clusters(profiles: DataFrame, centroids: list) -> list[Row]:
    """Return one row of summary statistics for each non-empty cluster."""
    assigned_df = profiles.withColumn(
        "placed", _assign_cluster(centroids, centroids)
    ).select("profile", "placed.*")
    cluster_stats = assigned_df.groupBy("centre").agg(
        Summarizer.mean(sparse_vector(F.col("profile"), len(centroids[0]))).alias(
            "mean"
        ),
        F.max("squared_distance").alias("radius"),
        F.max_by("profile", "squared_distance").alias("farthest"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )
    return sorted(cluster_stats.collect(), key=lambda row: row.centre)


def _assign_cluster(centroids: list, means: list) -> Column:
    """Return each ``profile``'s nearest centroid index and squared distance to that cluster's mean."""

    @F.arrow_udf("centre int, squared_distance double")
    def assign_nearest(profiles: pa.Array) -> pa.Array:
        row_indices = np.repeat(np.arange(len(profiles)), profiles.value_lengths())
        keys, shares = (field.to_numpy() for field in profiles.flatten().flatten())

        def squared_distances(point: np.ndarray) -> np.ndarray:
            sparse_term = np.bincount(
                row_indices, shares * (shares - 2 * point[keys]), len(profiles)
            )
            return np.maximum(sparse_term + point @ point, 0)

        nearest = np.argmin(
            [squared_distances(centroid) for centroid in centroids], axis=0
        )
        distances_to_means = np.array([squared_distances(mean) for mean in means])
        fields = [
            nearest.astype(np.int32),
            distances_to_means[nearest, np.arange(len(profiles))],
        ]
        return pa.StructArray.from_arrays(fields, ["centre", "squared_distance"])

    return assign_nearest("profile")
