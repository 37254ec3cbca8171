"""Test integer k-means against a simple Python reference implementation."""

import hashlib
import math
import re

import numpy as np
import pytest

from staymark.llm import centroids, jobs
from staymark.llm.centroids import cluster_vectors
from staymark.llm.tables import stage_table
from tests.llm.support import documents
from tests.support import assert_same_rows, read_rows

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, num_clusters, dimensions):
    """Return ``(vec_id, cluster, distance)`` rows and the final centroids."""
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector, *_ in rows
        if len(vector or []) == dimensions
        and None not in vector
        and np.isfinite(vector).all()
    ]
    hash_ordered = sorted(
        ("z" if vec_id is None else sha256(f"3:{vec_id}"), point)
        for vec_id, point in points
    )
    centres = [point for _, point in hash_ordered[:num_clusters]]

    def find_nearest_centroid(point):
        distances = ((np.array(centres) - point) ** 2).sum(axis=1).tolist()
        return distances.index(min(distances)), min(distances)

    for _ in range(10):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            cluster_points = [
                point
                for (_, point), label in zip(points, labels, strict=True)
                if label == cluster
            ]
            centres[cluster] = [
                sum(values) // len(cluster_points)
                for values in zip(*cluster_points, strict=True)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centres


@pytest.mark.usefixtures("cluster_like")
def test_drops_invalid_vectors_and_clusters_remaining_edge_cases(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(-0.3, 50, (90, 3)).tolist()))
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    rows += [
        *enumerate(invalid_vectors, start=100),
        rows[0],
        rows[0],
        (None, [0.0, -0.0, -1e-9]),
    ]
    result = cluster_vectors(documents(spark, rows, SCHEMA), clusters=5, dimensions=3)

    expected, centres = reference_k_means(rows, 5, 3)
    assert_same_rows(result.assignments.collect(), expected)
    assert result.centroids == centres
    assert result.inertias == [
        sum(row[2] for row in expected if row[1] == cluster) for cluster in range(5)
    ]


def test_ties_use_lowest_cluster_id_and_empty_clusters_are_retained(spark):
    rows = [(1, [0.5]), (2, [0.5]), (None, [0.5])]
    result = cluster_vectors(documents(spark, rows, SCHEMA), dimensions=1)
    assert (result.centroids, result.inertias) == ([[512]] * 3, [0] * 3)
    assert {row.cluster for row in result.assignments.collect()} == {0}


def test_raises_when_distances_could_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_vectors(documents(spark, [(1, [1e30])], SCHEMA), dimensions=1)


def test_job_matches_reference_k_means_on_sample_data(spark, sample_dir):
    rows, centres = reference_k_means(read_rows(sample_dir, "embeddings"), 8, 64)
    inertias = [
        sum(row[2] for row in rows if row[1] == cluster) for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centre))) for centre in centres]
    result = jobs.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in rows
    ]
    assert_same_rows(result.collect(), expected)


def test_cluster_sums_use_codegen_and_shuffle_only_partial_sums(spark, capsys):
    points = stage_table(
        centroids.quantise_vectors(documents(spark, [(1, [0.5] * 64)], SCHEMA))
    )
    sums = centroids.compute_cluster_sums(points, [[0] * 64, [1] * 64], 64)
    sums.collect()
    sums.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert re.search(r"Exchange .*\n.*\*\(\d\) HashAggregate.*partial_sum", plan)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Join", plan)
