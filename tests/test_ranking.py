"""Test running totals, cutoffs and reports against brute-force and hand-computed results."""

from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymark.operators import frames, metrics, ranking, running
from staymark.operators.frames import lookup_join, small_table
from staymark.operators.running import range_slices
from tests.support import assert_same_rows

SCORED = [
    (1, 1, 0.9),
    (2, 0, 0.8),
    (3, 1, 0.7),
    (4, 1, 0.6),
    (5, 0, 0.6),
    (6, 0, 0.4),
    (7, 1, 0.3),
    (8, 0, 0.1),
]


@pytest.fixture
def scored(spark):
    return small_table(spark, SCORED, "member_id long, churn int, score double")


@pytest.mark.usefixtures("cluster_like")
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 1), st.integers(0, 4)), min_size=30
    )
)
def test_precision_curve_matches_brute_force(spark, samples):
    rows = [
        (group, i, score / 4, churn) for i, (group, churn, score) in enumerate(samples)
    ]
    scores_df = small_table(
        spark, rows, "config_id int, member_id long, score double, churn int"
    )
    curve = ranking.precision_curve(scores_df, ["config_id"])

    expected = []
    for group in range(3):
        ranked = sorted((-score, i, churn) for g, i, score, churn in rows if g == group)
        positives = accumulate(churn for _, _, churn in ranked)
        expected += [
            (ranked[index][1], index + 1, hits) for index, hits in enumerate(positives)
        ]
    assert_same_rows(
        curve.select("member_id", "top_n", "cumulative_positives").collect(), expected
    )


@pytest.mark.usefixtures("cluster_like")
def test_tied_scores_are_balanced_across_slices(spark):
    tied_df = spark.range(50_000).select(
        F.col("id").alias("member_id"), F.lit(0.5).alias("score")
    )
    sliced_df, num_slices = range_slices(tied_df.coalesce(1), ranking.risk_order())
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    assert len(slice_sizes) == num_slices == 5
    assert max(slice_sizes.values()) < 15_000


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_TEXT_BYTES])
def test_high_slice_count_uses_bounded_two_level_sampling(
    spark, monkeypatch, broadcast_bytes
):
    original_cuts = running._cuts
    limit = 2 * 8 * running.SAMPLES_PER_SLICE

    def checked_cuts(parts):
        assert parts <= 8
        return F.when(F.count("*") <= limit, original_cuts(parts)).otherwise(
            F.raise_error("too large")
        )

    for name, value in {"_cuts": checked_cuts, "MAX_PARTS": 8}.items():
        monkeypatch.setattr(running, name, value)
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 500)
    monkeypatch.setattr(frames, "MAX_BROADCAST_TEXT_BYTES", broadcast_bytes)
    permuted_df = spark.range(30_000).select(
        (F.col("id") * 7919 % 30_000).alias("number")
    )

    sliced_df, num_slices = range_slices(permuted_df, ["number"])
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    assert len(slice_sizes) == num_slices == 64
    assert max(slice_sizes.values()) < 2 * 500
    ranked_df = running.with_position(permuted_df, ["number"], "rank")
    assert ranked_df.filter("rank = number + 1").count() == 30_000


def test_slice_count_depends_on_row_count_not_partition_count(spark):
    assert range_slices(spark.range(1_000, numPartitions=100), ["id"])[1] == 8


def test_lookup_join_uses_salting_above_broadcast_limit(spark, scored, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 1)
    lookup = small_table(
        spark, [(0.6, "hot"), (0.9, "cold")], "score double, name string"
    )
    salted = lookup_join(
        scored, lookup, ["score"], "member_id", how="left", max_broadcast_rows=0
    )
    assert_same_rows(salted.collect(), scored.join(lookup, "score", "left").collect())


def test_best_cutoffs(scored):
    cutoffs = ranking.best_cutoffs(
        ranking.precision_curve(scored), [0.1, 0.5, 1.0, 1.5]
    )
    columns = [
        "min_recall",
        "best_top_n",
        "best_precision",
        "threshold",
        "flagged",
        "roc_auc",
    ]
    assert_same_rows(
        cutoffs.select(columns).collect(),
        [
            (0.1, 1, 1.0, 0.9, 1, 21 / 32),
            (0.5, 4, 3 / 4, 0.6, 5, 21 / 32),
            (1.0, 7, 4 / 7, 0.3, 7, 21 / 32),
            (1.5, 1, 1.0, 0.9, 1, 21 / 32),
        ],
    )


def test_best_cutoffs_selects_smallest_top_n_without_positives(scored):
    curve = ranking.precision_curve(scored.withColumn("churn", F.lit(0)))
    cutoff = ranking.best_cutoffs(curve).first()
    assert (cutoff.best_top_n, cutoff.threshold, cutoff.roc_auc) == (1, 0.9, None)


def test_empty_outreach_list_has_null_precision(scored):
    assert ranking.outreach_list(scored, 0.95).isEmpty()
    assert scored.agg(*metrics.list_outcome(metrics.is_flagged(0.95))).first() == (
        0,
        None,
    )
