"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymark.operators import metrics, sketches
from staymark.plans import estimates
from staymark.plans.evaluation_sql import rank_sum_auc
from staymark.plans.features_sql import TOPIC, TRAINING_FEATURE_TABLE, feature_values
from staymark.sources.schemas import LOG_TIME_COLUMNS
from tests.support import read_pandas, run_sql, run_sql_to_pandas


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_position(values, estimate, target_rank, tolerance):
    """Assert that ``estimate`` is in ``values`` at an ascending rank near ``target_rank``."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def assert_bounds_contain(bounds, exact):
    if exact is None:
        assert (bounds.roc_auc, bounds.auc_low, bounds.auc_high) == (None, None, None)
    else:
        assert 0 <= bounds.auc_low <= bounds.roc_auc <= bounds.auc_high <= 1
        assert bounds.auc_low - 1e-9 <= exact <= bounds.auc_high + 1e-9
        assert bounds.auc_high - bounds.auc_low <= 0.004


def test_topic_reach(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        WITH visits AS (SELECT *, {TOPIC} AS topic FROM web_visits WHERE event_ts IS NOT NULL)
        SELECT topic, date_trunc('week', event_ts)::DATE, count(*), count(DISTINCT member_id),
               count(DISTINCT url), any_value(overall)
        FROM (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY topic) AS overall FROM visits)
        GROUP BY ALL
        """,
    )
    estimated = estimates.approx_topic_reach(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_heavy_hitters(spark, data_dir):
    heavy_hitters = estimates.approx_heavy_members(spark, data_dir).collect()
    for log_name in [
        prefix + log for prefix in ("", "test_") for log in LOG_TIME_COLUMNS
    ]:
        row_counts = read_pandas(data_dir, log_name).member_id.value_counts()
        actual = {
            row.member_id: row for row in heavy_hitters if row.log_name == log_name
        }
        assert set(row_counts[row_counts >= 0.01 * row_counts.sum()].index) <= set(
            actual
        )
        for member_id, row in actual.items():
            assert row.log_rows == row_counts.sum()
            assert row_counts[member_id] >= 0.008 * row.log_rows
            assert (
                abs(row.estimated_rows - row_counts[member_id]) <= 0.001 * row.log_rows
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    member = (
        F.when(F.col("id") < 3000, -1)
        .when(F.col("id") % 130 == 0, -2)
        .otherwise(F.col("id"))
    )
    log_df = spark.range(300_000, numPartitions=7).select(member.alias("member_id"))
    [heavy_hitter] = sketches.find_heavy_hitters({"log": log_df}, 0.01).collect()
    assert heavy_hitter.member_id == -1
    assert heavy_hitter.estimated_rows == pytest.approx(3000, abs=300)


def test_sweep_auc(spark, data_dir):
    _, exact = run_sql(data_dir, rank_sum_auc("FROM sweep_scores", "config_id"))
    estimated = estimates.approx_sweep_auc(spark, data_dir).collect()
    for bounds, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert bounds[:3] == expected[:3]
        assert_bounds_contain(bounds, expected[3])


def test_auc_bounds_hold_for_clustered_and_tied_scores(spark):
    churn = (F.rand(1) < 0.2).cast("int")
    clustered_score = 0.5 + (F.rand(2) + F.col("churn") * 0.3 - 0.6) * 1e-9
    scores_df = (
        spark.range(60_000)
        .select(
            F.lit(1).alias("config_id"),
            F.col("id").alias("member_id"),
            churn.alias("churn"),
        )
        .withColumn(
            "score", F.when(F.col("member_id") % 3 == 0, 0.5).otherwise(clustered_score)
        )
    )
    bounds = sketches.bounded_auc(scores_df, ["config_id"]).first()
    assert_bounds_contain(bounds, metrics.roc_auc(scores_df).first().roc_auc)


def test_feature_quantiles(spark, data_dir):
    values = run_sql_to_pandas(data_dir, feature_values(TRAINING_FEATURE_TABLE))
    quantiles = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * values.feature.nunique()
    for row in quantiles:
        exact = values[values.feature == row.feature].value
        assert (row.members, row.min_value, row.max_value) == (
            len(exact),
            exact.min(),
            exact.max(),
        )
        target_rank = len(exact) * row.pct / 100
        assert_near_position(exact, row.estimate, target_rank, 0.002 * len(exact) + 1)


def test_budget_thresholds(spark, data_dir):
    scores = read_pandas(data_dir, "member_scores").score.dropna()
    budgets = estimates.approx_budget_thresholds(spark, data_dir).collect()
    assert len(budgets) == (7 if len(scores) else 0)
    for row in budgets:
        assert (row.members, row.outreach_size) == (
            len(scores),
            (scores >= row.threshold).sum(),
        )
        target_rank = len(scores) * row.budget_pct / 100
        assert_near_position(
            -scores, -row.threshold, target_rank, 0.001 * len(scores) + 2
        )
